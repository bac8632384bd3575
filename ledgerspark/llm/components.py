"""Connected components of a link table, however large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import written


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of ``a`` to the smallest of them all."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a long, b long``).

    A component is named by its smallest node. Links may repeat, run either way or
    join a node to itself. Each round hangs neighbours on their smallest neighbour,
    first from below and then from above, until every link leads to its root; the
    number of rounds grows with the logarithm of the component's size.
    """
    nodes = links.select("a").union(links.select("b")).distinct()
    edges, before = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                            .where("a != b").distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        small = _to_smallest(large)
        edges = written(small.select(F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                                                       F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
                        .select("e.*").where("a != b").distinct(), "links")
    return nodes.join(edges, "a", "left").select(
        F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))
