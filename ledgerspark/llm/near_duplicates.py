"""Group documents whose word shingles overlap, by an LSH forest and an exact check.

Every text gets a MinHash signature. The signatures are sorted in several orders,
each a tree of the forest: texts that share the beginning of their path lie next to
each other. Where many do, neighbours by the longest common prefix are compared,
which is a deeper cut of the tree; where few do, all of them. Likely matches form
families, and inside a family the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm import shingles
from ledgerspark.llm.arrow import slices, whole_runs
from ledgerspark.llm.components import components
from ledgerspark.llm.tables import whole_text, written

# Texts as alike as 0.75 share the first values of a path in some tree with all but
# 2 in a million; in sketches of 64 values they agree on half with all but 1 in 10,000.
TREES, FIRST = 24, 3
SKETCH, LIKELY = 64, 0.5
# Neighbours in sorted order that are compared with one another.
REGION = 2048
# Shingles that one task compares exactly.
FAMILY = 1_000_000


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingles.shingle_sets(*shingles.words(batch["text"]), words)
            digests = np.array([shingles.mix(np.array([s.sum(dtype=np.uint64)]))[0] for s in sets], np.uint64)
            values = shingles.signatures(sets, TREES * FIRST)
            tree = shingles.mix(values.reshape(len(sets), TREES, FIRST).astype(np.uint64)
                                + np.arange(1, TREES + 1, dtype=np.uint64)[:, None] * np.uint64(2**33))
            keys = shingles.mix((tree * np.arange(1, FIRST * 2, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64))
            known = np.array([len(s) > 0 for s in sets])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["text_key"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests.view(np.int64), mask=~known),
                pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), TREES).cast(pa.list_(pa.int64())),
                shingles.binary_column(list(values.astype(np.uint8)))],
                ["doc_id", "text_key", "n_shingles", "node", "keys", "sketch"])
    return run


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between rows that share a key and most of their path; rows come sorted."""
    def links(rows: pd.DataFrame) -> pa.RecordBatch:
        key, node = rows["key"].to_numpy(), rows["node"].to_numpy()
        paths = np.frombuffer(b"".join(rows["path"]), np.uint8).reshape(-1, SKETCH)
        edges = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        edges = np.append(edges, len(key))
        found = []
        for start, end in zip(edges[:-1], edges[1:]):
            if end - start < 2:
                continue
            # Windows overlap by half, so that close neighbours always meet.
            for a in range(start, max(start + 1, end - REGION // 2), REGION // 2):
                left = np.arange(a, min(a + REGION, end))
                while len(left) > 1:  # everything that one text reaches, step by step
                    root, reached, left = left[0], [left[0]], left[1:]
                    while reached and len(left):
                        near = (paths[left] == paths[reached.pop()]).mean(axis=1) >= LIKELY
                        found += [(node[root], node[i]) for i in left[near]]
                        reached += list(left[near])
                        left = left[~near]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    for rows in whole_runs(batches, "key", 16 * REGION, slice(-REGION // 2, None)):
        yield links(rows)


def _confirm(words: int, similar: float):
    def run(group: pa.Table) -> pa.Table:
        texts = group["text"].combine_chunks()
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
        sets = []
        for start in range(0, len(texts), 256):
            sets += shingles.shingle_sets(*shingles.words(texts.slice(start, 256)), words)
        node = group["node"].to_numpy()
        size = np.array(list(map(len, sets)))
        distinct, ids = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(size) - size
        label, mark = np.arange(len(sets)), np.zeros(len(distinct), bool)
        for i in range(len(sets)):
            if (label == label[i]).all():
                break
            own = ids[starts[i]:starts[i] + size[i]]
            mark[own] = True
            shared = np.add.reduceat(mark[ids], starts, dtype=np.int64)
            mark[own] = False
            alike = np.unique(label[shared >= similar * (size + size[i] - shared) - 1e-9])
            if len(alike) > 1:
                label[np.isin(label, alike)] = alike[0]
        return pa.table({"a": node, "b": node[label]})
    return run


def near_duplicates(docs: DataFrame, words: int = 5, similar: float = 0.75) -> DataFrame:
    """Which texts of ``docs`` (``doc_id``, ``text``) are near copies of each other.

    Texts are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``similar``; a shorter text has its whole sequence as its
    one shingle. Returns one row per row of ``docs``: ``doc_id, text_key`` (a digest
    of the text), ``n_shingles`` and ``group_id``, equal for all texts that links
    connect. Equal texts are always linked. A missing text or one without words is
    linked with nothing and has no ``group_id``. Other columns are ignored.
    """
    rows = written(docs.select("doc_id", "text", F.md5(whole_text()).alias("text_key")).mapInArrow(
        _describe(words), "doc_id long, text_key string, n_shingles long, node long, keys array<long>, sketch binary"),
        "signatures")
    nodes = rows.where("node is not null").dropDuplicates(["node"])
    trees = nodes.select("node", "sketch", F.posexplode("keys").alias("tree", "key"))
    # Each tree reads the signature from a place of its own.
    at = (F.col("tree") + 1) * FIRST
    turned = F.substring(F.concat("sketch", "sketch"), at + 1, F.lit(SKETCH))
    forest = trees.select("key", turned.alias("path"), "node").repartitionByRange("key", "path")
    likely = forest.sortWithinPartitions("key", "path").mapInArrow(_likely_links, "a long, b long")
    families = components(likely)

    members = written(families.join(nodes.select("node", "doc_id", "text_key", "n_shingles"), "node"), "families")
    tasks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / FAMILY).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A large family is compared block by block, every block with every other.
    placed = members.join(tasks, "component").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "text_key", F.coalesce("doc_id", F.lit(-1)).alias("doc"), "component",
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    texts = docs.select("text", F.md5(whole_text()).alias("text_key"), F.coalesce("doc_id", F.lit(-1)).alias("doc"))
    exact = (texts.join(placed, ["text_key", "doc"]).groupBy("component", "i", "j")
             .applyInArrow(_confirm(words, similar), "a long, b long"))
    groups = components(exact).select("node", F.col("component").alias("group_id"))
    return rows.select("doc_id", "text_key", "n_shingles", "node").join(groups, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("group_id", "node").alias("group_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the smallest id.

    Rows without an id give way to others. Texts without words are all kept.
    """
    group = written(near_duplicates(docs), "groups").where("group_id is not null")
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    best = group.groupBy("group_id").agg(F.min(order).alias("best")).select("best.id", "best.key")
    rows = docs.select(F.struct("*").alias("row"), F.md5(whole_text()).alias("text_key"), F.col("doc_id").alias("row_id"))
    words = whole_text("row.text").rlike(r"[^\x20\t-\r]")
    kept = (rows.where(words).join(best, (F.col("text_key") == F.col("key")) & F.col("row_id").eqNullSafe(F.col("id")))
            .dropDuplicates(["text_key", "row_id"]))
    return kept.select("row.*").unionByName(rows.where(~words).select("row.*"))
