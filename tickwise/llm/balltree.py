"""Exact top-k search by inner product with ball trees.

Vectors are dealt into shards of bounded size, each searched through a ball tree:
a ball around center c with radius r holds no vector whose product with q exceeds
q.c + |q| r.  Balls are visited in order of that bound and skipped once it is below
the k-th best score so far.  Each query first searches one shard; the score it
finds there then prunes all the others."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import saved

LEAF = 128
SHARD_ROWS = 16_384
QUERY_ROWS = 1_024
FOUND = "query_id long, vec_id long, score double"
NONE = np.iinfo(np.int64).max


class BallTree:
    """A ball tree over the rows of `points`, with `ids` to name them."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf: int = LEAF):
        self.points, self.ids = points.copy(), ids.copy()
        self.center: list[np.ndarray] = []
        self.radius: list[float] = []
        self.span: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        self._build(0, len(points), leaf)
        self.centers, self.radii = np.array(self.center), np.array(self.radius)

    def _build(self, lo: int, hi: int, leaf: int) -> int:
        part, node = self.points[lo:hi], len(self.center)
        center = part.mean(axis=0)
        away = ((part - center) ** 2).sum(axis=1)
        self.center.append(center)
        self.radius.append(float(np.sqrt(away.max())))
        self.span.append((lo, hi))
        self.children.append(None)
        if hi - lo > leaf and away.max() > 0:
            one = part[away.argmax()]
            other = part[((part - one) ** 2).sum(axis=1).argmax()]
            order = np.argsort(part @ (one - other), kind="stable")
            self.points[lo:hi], self.ids[lo:hi] = part[order], self.ids[lo:hi][order]
            middle = (lo + hi) // 2
            self.children[node] = (self._build(lo, middle, leaf), self._build(middle, hi, leaf))
        return node

    def bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Highest possible product of each query with any vector in its node."""
        length = np.sqrt((queries ** 2).sum(axis=1))
        top = (queries * self.centers[nodes]).sum(axis=1) + length * self.radii[nodes]
        return top + 1e-9 * (np.abs(top) + length * self.radii[nodes]) + 1e-9


class _Best:
    """The k best scores of each query so far, with ids; ties go to smaller ids."""

    def __init__(self, query_ids: np.ndarray, k: int, floor: np.ndarray):
        self.query_ids, self.floor = query_ids, floor
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.ids = np.full((len(query_ids), k), NONE)

    def kth(self) -> np.ndarray:
        return np.maximum(self.scores[:, -1], self.floor)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.where(ids[None, :] == self.query_ids[rows][:, None], -np.inf, scores)
        useful = scores.max(axis=1) >= self.kth()[rows]
        rows, scores = rows[useful], scores[useful]
        if len(rows):
            both = np.hstack([self.scores[rows], scores])
            names = np.hstack([self.ids[rows], np.broadcast_to(ids, scores.shape)])
            order = np.lexsort((names, -both), axis=-1)[:, :self.scores.shape[1]]
            self.scores[rows] = np.take_along_axis(both, order, 1)
            self.ids[rows] = np.take_along_axis(names, order, 1)


def search(tree: BallTree, queries: np.ndarray, best: _Best) -> None:
    """Bring the vectors of `tree` into `best`."""

    def visit(rows: np.ndarray, nodes: np.ndarray) -> None:
        order = np.argsort(nodes, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(nodes[order])) + 1):
            lo, hi = tree.span[nodes[part[0]]]
            best.add(rows[part], queries[rows[part]] @ tree.points[lo:hi].T, tree.ids[lo:hi])

    # Walk down once along the highest bounds, so that most balls can be skipped later.
    rows, nodes = np.arange(len(queries)), np.zeros(len(queries), int)
    first = nodes.copy()
    split = np.array([c or (-1, -1) for c in tree.children])
    while (inner := split[first, 0] >= 0).any():
        left, right = split[first[inner]].T
        q = queries[inner]
        first[inner] = np.where(tree.bounds(q, left) >= tree.bounds(q, right), left, right)
    visit(rows, first)
    # Then open every ball that can still hold a better vector, leaf balls by bound.
    leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(rows):
        top = tree.bounds(queries[rows], nodes)
        open_ = top >= best.kth()[rows]
        rows, nodes, top = rows[open_], nodes[open_], top[open_]
        end = split[nodes, 0] < 0
        leaves.append((rows[end], nodes[end], top[end]))
        rows, nodes = np.repeat(rows[~end], 2), split[nodes[~end]].ravel()
    rows, nodes, top = (np.concatenate(x) for x in zip(*leaves))
    new = nodes != first[rows]
    rows, nodes, top = rows[new], nodes[new], top[new]
    order = np.lexsort((-top, rows))
    rows, nodes, top = rows[order], nodes[order], top[order]
    turn = np.arange(len(rows)) - np.searchsorted(rows, rows)
    for wave in range(int(turn.max()) + 1 if len(turn) else 0):
        now = (turn == wave) & (top >= best.kth()[rows])
        if now.any():
            visit(rows[now], nodes[now])


def _search_group(k: int):
    def run(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if points.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = BallTree(np.stack(points["vec"].to_numpy()), points["vec_id"].to_numpy())
        q = np.stack(queries["vec"].to_numpy())
        best = _Best(queries["query_id"].to_numpy(), k, queries["floor"].to_numpy())
        search(tree, q, best)
        found = best.ids != NONE
        at = np.nonzero(found)[0]
        return pd.DataFrame({"query_id": best.query_ids[at], "vec_id": best.ids[found], "score": best.scores[found]})
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, ident: str = "vec_id", vec: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner product for each query, exactly:
    query_id, rank (from 1), vec_id, score (double).

    Both tables have the columns `ident` (not null) and `vec` (array<double>).  A
    vector with the query's own id is no candidate.  Ties go to the smaller id; a
    query with fewer than k candidates gets them all.  Vectors that are null or hold
    a null, NaN or infinite component take no part, and vectors of different lengths
    never meet.  Scores are exact while products stay below 2^53.
    """
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))

    def usable(df: DataFrame, name: str) -> DataFrame:
        return (df.select(F.col(ident).cast("long").alias(name), F.col(vec).cast("array<double>").alias("vec"))
                .where(F.col(name).isNotNull() & (F.size("vec") > 0) & finite).withColumn("dim", F.size("vec")))

    points, asked = saved(usable(vectors, "vec_id")), saved(usable(queries, "query_id"))
    shards, blocks = points.count() // SHARD_ROWS + 1, asked.count() // QUERY_ROWS + 1
    points = points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    home = F.pmod(F.col("block"), F.lit(shards))
    keys = ["dim", "shard", "block"]

    def run(queries: DataFrame, blocks_of_shard: Column) -> DataFrame:
        left = points.withColumn("block", F.explode(blocks_of_shard)).groupBy(*keys)
        return left.cogroup(queries.groupBy(*keys)).applyInPandas(_search_group(k), FOUND)

    every = F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")
    at_home = F.filter(every, lambda b: F.pmod(b, F.lit(shards)) == F.col("shard"))
    elsewhere = F.filter(every, lambda b: F.pmod(b, F.lit(shards)) != F.col("shard"))
    near = saved(run(asked.withColumn("shard", home).withColumn("floor", F.lit(float("-inf"))), at_home))
    floors = near.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(float("-inf"))).alias("floor"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"), lambda s: s != home)
    rest = run(asked.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
               .withColumn("shard", F.explode(others)), elsewhere)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.unionByName(rest).withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
