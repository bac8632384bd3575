"""Pack tokenised documents into training sequences of fixed capacity.

Sum-of-squares packing: each piece goes to the open sequence whose choice leaves
the sum of squared counts of open sequences per residual gap smallest. That keeps
many different gaps open, so that later pieces fit exactly.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.arrow import chunks, slices
from ledgerspark.llm.byte_bpe import SPLIT, byte_characters, read_file
from ledgerspark.llm.tables import written

# Pieces that one task packs. More blocks cost at most one open sequence each.
BLOCK = 50_000


@lru_cache(maxsize=2)
def _encoder(tokenizer: bytes) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a byte-level ``tokenizers`` file."""
    spec = json.loads(tokenizer)
    byte = {c: b for b, c in enumerate(byte_characters())}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Every whole text of ``docs`` (``doc_id``, ``text``) as pieces of token ids.

    A document is its ids and then ``end``. Only one longer than ``capacity`` is
    cut; all its pieces but the first are full. Returns ``doc_id, piece, start,
    length, ids`` (little-endian unsigned 32-bit). A missing text counts as empty:
    one piece of one token. Repeated rows give their pieces again; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.concatenate([*[np.array(encoder.encode_ordinary(c), "<u4")
                                        for c in chunks(text or "")], np.array([end], "<u4")])
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                rows += [(doc_id, i, a, b - a, ids[a:b].tobytes())
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of each piece; longest pieces go first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open sequences per gap
    open_, used = [[] for _ in range(capacity + 1)], 0
    for i in np.argsort(-lengths, kind="stable"):
        size = lengths[i]
        # Change of the sum of squares when a gap shrinks by this piece; a gap that closes leaves it.
        change = 2 * count[:capacity + 1 - size] - 2 * count[size:] + 2
        change[0] = 1 - 2 * count[size]
        change[count[size:] == 0] = np.iinfo(np.int64).max
        gap = size + int(change.argmin())
        if count[gap]:
            count[gap] -= 1
            sequence[i] = open_[gap].pop()
        else:
            gap, sequence[i], used = capacity, used, used + 1
        offset[i] = capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_[gap - size].append(sequence[i])
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (``length``).

    Full pieces are sequences of their own. The others are dealt out evenly to
    blocks of about ``BLOCK`` pieces, however often a document repeats.
    """
    stored = written(pieces, "pieces").withColumn("row", F.monotonically_increasing_id())
    rest = stored.where(F.col("length") < capacity)
    blocks = max(1, rest.count() // BLOCK)
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("row", ignore_index=True)
        sequence, offset = best_fit(block["length"].to_numpy(), capacity)
        return block.assign(sequence_id=sequence + (key[0] << 32), offset=offset)[schema.names]

    placed = (rest.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
              .groupBy("block").applyInPandas(place, schema))
    full = stored.where(F.col("length") == capacity).select(
        *pieces.columns, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(full)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids (``sequence_id, ids``), from pieces that kept their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids"))
