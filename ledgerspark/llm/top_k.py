"""Exact nearest vectors by inner product, with two cover trees searched together.

Queries and candidates are dealt out in blocks. Each pair of blocks builds a tree
over its queries and one over its candidates. A pair of nodes is skipped when even
its best possible score, by the covering radii, is below the worst k-th score that
the node's queries already have.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Vectors of one block; its trees fit in a few megabytes.
BLOCK = 20_000
LEAF, FANOUT = 64, 16
# Candidates compared with the queries of one leaf at a time.
TOGETHER = 4096
NONE = np.iinfo(np.int64)


class Node:
    """Points around a centre; ``radius`` covers them all, ``children`` split them."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        own = points[rows]
        same = (own == own[0]).all()
        self.rows, self.children = rows, []
        self.centre = own[0] if same else own.mean(axis=0)
        self.norm = float(np.linalg.norm(self.centre))
        nearest = np.linalg.norm(own - self.centre, axis=1)
        self.radius = 0.0 if same else float(nearest.max())
        if same or len(rows) <= LEAF:
            return
        # Farthest-first centres: far apart, and together they cover the node ever closer.
        owner = np.zeros(len(rows), int)
        for i in range(FANOUT):
            away = np.linalg.norm(own - own[nearest.argmax()], axis=1)
            closer = away < nearest if i else np.ones(len(rows), bool)
            owner[closer], nearest = i, np.where(closer, away, nearest)
            if i and nearest.max() <= self.radius / 4:
                break
        self.children = [Node(points, rows[owner == i]) for i in np.unique(owner)]


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + count[i] - 1`` for every i, one range after another."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class Tree:
    """A root and all nodes below it side by side, so that many are held against a query node at once."""

    def __init__(self, points: np.ndarray):
        self.nodes, first = [Node(points, np.arange(len(points)))], []
        for node in self.nodes:  # grows on the way: each node's children follow one another
            first.append(len(self.nodes))
            self.nodes += node.children
        self.first, self.count = np.array(first), np.array([len(n.children) for n in self.nodes])
        self.centres = np.stack([n.centre for n in self.nodes])
        self.norms, self.radii = (np.array([getattr(n, a) for n in self.nodes]) for a in ("norm", "radius"))

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return _ranges(self.first[nodes], self.count[nodes])

    def bounds(self, nodes: np.ndarray, query: Node) -> np.ndarray:
        """For each node, a number that no inner product of its points and those of ``query`` exceeds."""
        norms, radii = self.norms[nodes], self.radii[nodes]
        top = self.centres[nodes] @ query.centre + query.radius * norms + radii * query.norm + radii * query.radius
        return top + 1e-9 * np.abs(top) + 1e-6


class Search:
    """The best ``k`` candidates of every query of one block pair."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray,
                 points: np.ndarray, ids: np.ndarray, k: int):
        self.k, self.query_ids, self.ids = k, query_ids, ids
        # So many rows hold the k best of a query even when its own are among them.
        self.enough = k + int(np.unique(ids, return_counts=True)[1].max())
        # Floating point is faster, and exact while every sum fits its digits.
        largest = float(max(np.abs(queries).max(), np.abs(points).max())) ** 2 * queries.shape[1]
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        self.queries, self.points = queries.astype(kind), points.astype(kind)
        self.scores = np.full((len(queries), k), NONE.min)
        self.found = np.full((len(queries), k), NONE.max)
        self.tree = Tree(points.astype(float))
        members = [self.members(n) for n in self.tree.nodes]
        self.rows, self.size = np.concatenate(members), np.array([len(m) for m in members])
        self.begin = np.cumsum(self.size) - self.size
        self.visit(Node(queries.astype(float), np.arange(len(queries))))

    def visit(self, query: Node) -> None:
        """Search the candidates for every leaf of queries below ``query``."""
        for child in query.children:
            self.visit(child)
        if query.children:
            return
        tree, near = self.tree, np.zeros(1, int)
        # The most promising candidates come first: their scores rule out most others.
        while tree.count[near[0]] and len(tree.nodes[near[0]].rows) > TOGETHER // 4:
            below = tree.children(near)
            near = below[[tree.bounds(below, query).argmax()]]
        self.compare(query.rows, tree.nodes[near[0]].rows)
        nodes, leaves, tops = np.zeros(1, int), [], []
        while len(nodes):
            bounds = tree.bounds(nodes, query)
            open_ = (bounds >= self.scores[query.rows, -1].min()) & (nodes != near[0])
            nodes, bounds = nodes[open_], bounds[open_]
            leaf = tree.count[nodes] == 0
            leaves.append(nodes[leaf])
            tops.append(bounds[leaf])
            nodes = tree.children(nodes[~leaf])
        leaves, tops = np.concatenate(leaves), np.concatenate(tops)
        order = np.argsort(-tops, kind="stable")
        leaves, tops = leaves[order], tops[order]
        part = np.cumsum(self.size[leaves]) // TOGETHER
        for begin in np.flatnonzero(np.diff(part, prepend=-1)):
            if tops[begin] < self.scores[query.rows, -1].min():
                break
            some = leaves[begin:np.searchsorted(part, part[begin], "right")]
            self.compare(query.rows, self.rows[_ranges(self.begin[some], self.size[some])])

    def members(self, node: Node) -> np.ndarray:
        """The rows of a leaf that can be among the best; none of an inner node."""
        if node.children:
            return node.rows[:0]
        if not node.radius:  # equal vectors: the smallest ids win, one may be the query's own
            return node.rows[np.argsort(self.ids[node.rows], kind="stable")[:self.k + 1]]
        return node.rows

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        """Let the points of ``rows`` compete for the best places of ``queries``."""
        score = self.queries[queries] @ self.points[rows].T
        least = self.scores[queries, -1]
        if (least == NONE.min).any() and len(rows) > self.enough:
            place = len(rows) - self.enough
            least = np.maximum(least, np.partition(score, place, axis=1)[:, place].astype(np.int64))
        # No score is as low as the value of an empty place, which any type may round.
        query, at = np.nonzero(score >= least.astype(score.dtype)[:, None])
        ids = self.ids[rows[at]]
        other = ids != self.query_ids[queries[query]]
        query, at, ids = query[other], at[other], ids[other]
        touched = np.unique(query)
        if not len(touched):
            return
        held = np.repeat(touched, self.k)
        query = np.concatenate([held, query])
        ids = np.concatenate([self.found[queries[touched]].ravel(), ids])
        score = np.concatenate([self.scores[queries[touched]].ravel(), score[query[len(held):], at].astype(np.int64)])
        order = np.lexsort((ids, ~score, query))
        begin = np.searchsorted(query[order], touched)
        best = order[begin[:, None] + np.arange(self.k)]
        self.scores[queries[touched]], self.found[queries[touched]] = score[best], ids[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables have ``vec_id long`` and ``vector array<long>``. Returns ``query_id,
    rank, vec_id, score``; ties go to the smaller id, and a query with fewer
    candidates gets them all. A query's own id is no candidate. Rows repeated with
    the same id and vector count once. Rows without an id, a vector or one of its
    components take no part; vectors meet only those of their own length.
    """
    usable = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0)
    vectors, queries = (t.select("vec_id", "vector").where(usable) for t in (vectors, queries))
    blocks, groups = (max(1, -(-t.count() // BLOCK)) for t in (vectors, queries))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    home = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    both = (queries.select("*", F.lit(True).alias("is_query"), home(groups).alias("of"), numbers(blocks).alias("among"))
            .unionByName(vectors.select("*", F.lit(False).alias("is_query"), home(blocks).alias("among"),
                                        numbers(groups).alias("of"))))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for _, side in sorted(block.groupby("is_query")):
            side = side.loc[~side.assign(v=side["vector"].map(bytes)).duplicated(["vec_id", "v"])]
            sides.append((np.stack(side["vector"]), side["vec_id"].to_numpy()))
        if len(sides) < 2:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        found = Search(*sides[1], *sides[0], k)
        out = pd.DataFrame({"query_id": np.repeat(found.query_ids, k), "vec_id": found.found.ravel(),
                            "score": found.scores.ravel()})
        return out[out["vec_id"] != NONE.max]

    partial = (both.withColumn("length", F.size("vector")).groupBy("of", "among", "length")
               .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
