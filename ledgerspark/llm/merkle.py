"""A manifest of hashes that proves what a dataset holds.

Every row is a leaf. Within a group, three neighbours at a time are hashed into their
parent until one node is left, the group's root; the groups' roots make a tree of their
own. A leaf's witness is the list of hashes that lead from it to the root.

Leaves are numbered along a total order and appended in aligned blocks, each in one
stream. An append hashes a parent as soon as its last child is there, and adds to the
witness of every leaf below a child the hashes of its siblings. A finished block is a
single node, so the blocks' roots are appended in the same way, and what their
witnesses gain extends those of all leaves below them. No task holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerspark.llm.tables import written

FANOUT = 3
BLOCK = FANOUT ** 8  # nodes appended in one stream

HANDED = ["subroot", "group_place", "group_total"]


def row_hash(*columns: Column) -> Column:
    """SHA-256 over the lengths and values of some columns, told apart from missing ones."""
    def part(c: Column) -> Column:
        text = c.cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
    return F.sha2(F.concat(*map(part, columns)), 256)


def _hash(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def siblings(place: int, total: int) -> list[tuple[int, int]]:
    """For every level above a leaf: its place in its run of children, and the length of the run."""
    out = []
    while total > 1:
        out.append((place % FANOUT, min(FANOUT, total - place // FANOUT * FANOUT)))
        place, total = place // FANOUT, -(-total // FANOUT)
    return out


def fold(leaf: str, witness: str, steps: list[tuple[int, int]]) -> str:
    """The root that a leaf and the hashes on its way lead to."""
    at = 0
    for place, length in steps:
        others = [witness[at + 64 * i:at + 64 * (i + 1)] for i in range(length - 1)]
        at += 64 * (length - 1)
        leaf = _hash([*others[:place], leaf, *others[place:]])
    return leaf


class Appender:
    """Appends nodes to an aligned part of a tree and extends the witnesses below."""

    def __init__(self, total: int, block: int = BLOCK):
        self.most = min(total, block)   # nodes of the whole tree, or of one block of it
        self.open: list[list] = []      # by level: waiting children, as (hash, first leaf, end)
        self.witnesses: list[list[str]] = []

    def append(self, node: str) -> None:
        self.witnesses.append([])
        self._add(0, (node, len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, child: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(child)
        if len(self.open[level]) == FANOUT:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        for child, first, end in run:
            others = [node for node, start, _ in run if start != first]
            for leaf in range(first, end):
                self.witnesses[leaf] += others
        self._add(level + 1, (_hash([node for node, _, _ in run]), run[0][1], run[-1][2]))

    def finish(self) -> str:
        """Close what is open, up to the top of the block or tree; returns its hash."""
        level, left = 0, self.most
        while left > 1:
            if level < len(self.open) and self.open[level]:
                self._close(level)
            level, left = level + 1, -(-left // FANOUT)
        return self.open[level][0][0]


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0) and ``total`` within their ``grp``, in the given order.

    The rows are dealt out by ranges of group and order, so that a large group fills
    many tasks; only the numbers of rows of each group in each task are added up.
    """
    first = [F.col(c).asc_nulls_first() for c in ("grp", *order)]
    number = F.monotonically_increasing_id()
    dealt = written(rows.repartitionByRange(*first).sortWithinPartitions(*first)
                    .withColumn("_nr", number).withColumn("_task", F.shiftright(number, 33)), "leaves")
    counts = dealt.groupBy(F.col("grp").alias("_grp"), F.col("_task").alias("_in")).agg(
        F.min("_nr").alias("_least"), F.count("*").alias("_rows"))
    whole = W.partitionBy("_grp")
    before = F.sum("_rows").over(whole.orderBy("_in").rowsBetween(W.unboundedPreceding, -1))
    starts = counts.select("_grp", "_in", F.sum("_rows").over(whole).alias("total"),
                           (F.coalesce(before, F.lit(0)) - F.col("_least")).alias("_shift"))
    joined = dealt.join(starts, (F.col("_task") == F.col("_in")) & F.col("grp").eqNullSafe(F.col("_grp")))
    return joined.select(*rows.columns, (F.col("_nr") + F.col("_shift")).alias("place"), "total")


def _appended(nodes: DataFrame, size: int) -> DataFrame:
    """``nodes`` with the ``witness`` of each within its block, and the block's hash as ``top``."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, held = None, []

        def done() -> pa.RecordBatch:
            top = tree.finish()
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            witnesses = pa.array(["".join(w) for w in tree.witnesses], pa.string())
            return pa.RecordBatch.from_arrays([*rows.columns, witnesses, pa.array([top] * rows.num_rows, pa.string())],
                                              names=[*rows.schema.names, "witness", "top"])

        for batch in batches:
            starts = np.flatnonzero(batch["place"].to_numpy() % size == 0)
            for start, end in pairwise(sorted({0, *starts.tolist(), batch.num_rows})):
                part = batch.slice(start, end - start)
                if part["place"][0].as_py() % size == 0:
                    if held:
                        yield done()
                    tree, held = Appender(part["total"][0].as_py(), size), []
                for node in part["node"].to_pylist():
                    tree.append(node)
                held.append(part)
        if held:
            yield done()

    spread = nodes.repartition("grp", F.floor(F.col("place") / size)).sortWithinPartitions("grp", "place")
    return spread.mapInArrow(blocks, StructType([*spread.schema, *(StructField(c, StringType()) for c in ("witness", "top"))]))


def _grown(nodes: DataFrame, size: int, largest: int,
           above: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``nodes`` of trees of up to ``largest`` nodes with their whole ``witness`` and ``root``.

    ``above`` takes the finished trees (``grp, node``) and returns them as nodes of the
    tree over them; their columns ``subroot``, ``group_place`` and ``group_total`` are handed down.
    """
    rows = written(_appended(nodes, size), "witnesses")
    block = F.floor(F.col("place") / size)
    tops = rows.where(F.col("place") % size == 0).select(
        "grp", block.alias("place"), F.ceil(F.col("total") / size).cast("long").alias("total"), F.col("top").alias("node"))
    if largest > size:
        upper = _grown(tops, size, -(-largest // size), above)
    elif above:
        upper = above(tops.select("grp", "node"))
    else:
        return rows.withColumnRenamed("top", "root")
    handed = ["root", *(c for c in HANDED if c in upper.columns)]
    upper = upper.select(F.col("grp").alias("_grp"), F.col("place").alias("_place"), F.col("witness").alias("_more"),
                         *handed)
    joined = rows.join(upper, F.col("grp").eqNullSafe(F.col("_grp")) & (block == F.col("_place")))
    return joined.select(*nodes.columns, F.concat("witness", "_more").alias("witness"), *handed)


def _over_groups(tops: DataFrame, size: int) -> DataFrame:
    """The tree whose leaves are the groups' roots, in the order of the groups."""
    groups = _numbered(tops.select(F.lit(None).cast("string").alias("grp"), F.col("grp").alias("member"), "node"), ["member"])
    return _grown(groups, size, tops.count()).select(
        F.col("member").alias("grp"), F.lit(0).cast("long").alias("place"), "witness", "root",
        F.col("node").alias("subroot"), F.col("place").alias("group_place"), F.col("total").alias("group_total"))


def manifest(leaves: DataFrame, order: list[str], size: int = BLOCK) -> DataFrame:
    """Every leaf with its witness and the roots that it leads to.

    ``leaves`` has ``grp`` (a text or null, the smallest), ``node`` (the row's hash) and
    any further columns; ``order`` names those that sort the leaves of a group, null
    first. Rows that are equal in them follow each other by hash. Adds ``place`` and
    ``total`` within the group, ``group_place`` and ``group_total`` of the group among
    all, ``witness`` (the siblings' hashes on the way up, joined), ``subroot`` and ``root``.
    Blocks of ``size`` nodes, a power of three, are appended at a time. An empty table
    has no leaves and no root.
    """
    nodes = _numbered(leaves, [*order, "node"])
    largest = nodes.agg(F.max("total")).first()[0] or 0
    return _grown(nodes, size, largest, lambda tops: _over_groups(tops, size))


@F.pandas_udf(StringType())
def folded_root(leaf: pd.Series, witness: pd.Series, place: pd.Series, total: pd.Series,
                group_place: pd.Series, group_total: pd.Series) -> pd.Series:
    """The root that a leaf's hash and a witness of :func:`manifest` lead to."""
    rows = zip(leaf, witness, place, total, group_place, group_total)
    return pd.Series([fold(node, way, siblings(p, n) + siblings(g, m)) for node, way, p, n, g, m in rows], dtype=object)
