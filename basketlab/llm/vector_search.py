"""Exact search for the vectors with the largest inner products.

Vectors are dealt over shards, and each shard is searched through a KD-tree:
the vectors are split at the median of their widest dimension until few are
left, and every node keeps the tightest box around its vectors. The box bounds
the inner product of anything inside with a query. A search opens the most
promising node first and stops as soon as the best bound left is below the
k-th score found. Queries first search one shard each; the k-th score from
there travels with them to all others, which it lets them skip in large part.

Queries come in blocks and shards have a fixed size, so that a task holds one
of each. Scores are integers: components are scaled and rounded down first.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.session import materialize

SHARD = 8192
BLOCK = 2048
LEAF = 256
LEAST = -(1 << 63)
FOUND = "query_id long, vec_id long, score long"


class Tree:
    """A KD-tree of integer vectors: for each node its members' range, box and children."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.arange(len(ids))
        self.range, self.children, low, high = [], [], [], []

        def grow(start: int, end: int) -> int:
            node, part = len(self.range), points[order[start:end]]
            self.range.append((start, end))
            self.children.append(())
            low.append(part.min(0))
            high.append(part.max(0))
            widest = int(np.argmax(high[node] - low[node]))
            if end - start > LEAF and high[node][widest] > low[node][widest]:
                half = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(part[:, widest], half)]
                self.children[node] = (grow(start, start + half), grow(start + half, end))
            return node

        grow(0, len(ids))
        self.ids, self.points = ids[order], points[order]
        self.low, self.high = np.array(low), np.array(high)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, least: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each query up to ``k`` (score, -id), best first, that reach the score ``least`` known from elsewhere."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        found = []
        for query, me, floor, bound in zip(queries, own, least.tolist(), bounds.tolist(), strict=True):
            best: list[tuple[int, int]] = []
            open_ = [(-bound[0], 0)]
            while open_ and -open_[0][0] >= floor:
                _, node = heapq.heappop(open_)
                if self.children[node]:
                    for child in self.children[node]:
                        if bound[child] >= floor:
                            heapq.heappush(open_, (-bound[child], child))
                    continue
                start, end = self.range[node]
                scores = self.points[start:end] @ query
                for i in np.flatnonzero(scores >= floor).tolist():
                    hit = int(scores[i]), -int(self.ids[start + i])
                    if hit[1] == -me:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, hit)
                    elif hit > best[0]:
                        heapq.heapreplace(best, hit)
                    if len(best) == k:
                        floor = max(floor, best[0][0])
            found.append(sorted(best, reverse=True))
        return found


def whole(vector: Column, scale: int) -> Column:
    """Components times ``scale`` rounded down; null for vectors that are null, empty or not finite throughout."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(values: pd.Series) -> np.ndarray:
    """Vectors as rows; as floating point where that is exact for every inner product, which is faster."""
    rows = np.stack(values.to_list()).astype(np.int64)
    return rows.astype(np.float64) if len(rows[0]) * int(np.abs(rows).max()) ** 2 < 1 << 52 else rows


def _search(k: int):
    def run(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(shard):
            points = _matrix(pd.concat([shard["vector"], asked["vector"]]))
            tree = Tree(shard["id"].to_numpy(), points[:len(shard)])
            hits = tree.search(points[len(shard):], asked["id"].to_numpy(), k, asked["least"].to_numpy())
            out = [(me, -other, score) for me, found in zip(asked["id"], hits, strict=True) for score, other in found]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"], dtype=np.int64)

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` rows of ``vectors`` with the highest scores.

    Equal scores go to the smaller id, and a query never finds rows of its own
    id. Vectors that are null, empty or hold a null or non-finite component
    take no part, nor do rows without an id; only vectors of one length are
    compared. Rows that share an id count each. Scores must fit 64 bits.
    """
    def ready(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("id"), whole(F.col(vector), scale).alias("vector")).filter(
            "id is not null and vector is not null").withColumn("size", F.size("vector"))

    points, asked = ready(vectors), ready(queries).dropDuplicates(["id", "vector"])
    shards = max(1, math.ceil(points.count() / SHARD))
    blocks = max(1, math.ceil(asked.count() / BLOCK))
    points = points.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))

    def pass_(ask: DataFrame, meets: Column) -> DataFrame:
        """Every block of ``ask`` against the shards that it ``meets``."""
        keys = ["size", "shard", "block"]
        dealt = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))).filter(meets)
        return ask.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(_search(k), FOUND)

    home = F.pmod(F.col("block"), F.lit(shards))
    first = materialize(pass_(asked.withColumns({"shard": home, "least": F.lit(LEAST)}), F.col("shard") == home))
    if shards == 1:
        return _best(first, k).select("query_id", "rank", "vec_id", "score")
    kth = first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("n")).filter(F.col("n") >= k)
    told = asked.join(kth, asked["id"] == kth["query_id"], "left").select(
        "id", "vector", "size", "block", F.coalesce("kth", F.lit(LEAST)).alias("least"))
    others = told.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))).filter(F.col("shard") != home)
    rest = pass_(others, F.col("shard") != home)
    return _best(first.union(rest), k).select("query_id", "rank", "vec_id", "score")
