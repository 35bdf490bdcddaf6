"""Hard negatives for contrastive training: near misses of another label.

An anchor's positives are the rows of its label with the highest inner
products. Its negatives for one positive are the best rows of other labels
whose score lies in a window below the positive's: close enough to teach
something, and not so close that they may be unlabelled positives.

Scores are not worked out for every pair. The anchors of a block are joined by
a minimum spanning tree. By the Cauchy-Schwarz inequality, a row's score with a
child anchor differs from its score with the parent by at most the length of
the edge times the norm of the row. Walking down the tree, each row so carries
a lowest and a highest possible score, and only rows whose range meets what is
asked for are scored anew. Where anchors lie far apart, all are.

Anchors are sorted by the signs of their components and cut into blocks, which
puts neighbours together. Rows are dealt over shards. A task takes one block
and one shard, and returns a few rows for each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.ranking import global_rank
from basketlab.llm.vector_search import whole
from basketlab.session import materialize

BLOCK = 8192
SHARD = 16384
KEYS = ["size", "block", "shard"]
TREE = "id long, label long, vector array<long>, size int, block long, place long, parent long, edge double, leaf boolean, last boolean"
HITS = "anchor_id long, id long, score long"
PAIRS = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def matrix(vectors: pd.Series) -> np.ndarray:
    """Integer vectors as rows; as floating point, which is faster, where all their inner products are exact in it."""
    rows = np.stack(vectors.to_list()).astype(np.int64)
    return rows.astype(np.float64) if rows.shape[1] * float(np.abs(rows).max()) ** 2 < 1 << 52 else rows


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's parent in a minimum spanning tree and the distance to it; the first point is the root (-1, 0)."""
    points = points.astype(np.float64)
    square = (points ** 2).sum(1)
    parent, edge = np.full(len(points), -1), np.zeros(len(points))
    nearest, gap, last = np.zeros(len(points), np.int64), np.full(len(points), np.inf), 0
    gap[0] = -1  # in the tree
    for _ in range(len(points) - 1):
        away = np.maximum(square + square[last] - 2 * (points @ points[last]), 0)
        closer = away < gap
        gap[closer], nearest[closer] = away[closer], last
        last = int(np.argmin(np.where(gap < 0, np.inf, gap)))
        parent[last], gap[last] = nearest[last], -1
        edge[last] = np.linalg.norm(points[last] - points[parent[last]])
    return parent, edge


def walk(parent: np.ndarray) -> list[tuple[int, bool, bool]]:
    """(point, has no children, is its parent's last child), parents first.

    A point's largest branch comes last, and the point is not needed after that has begun. So at most as many
    points are needed at once as their number can be halved.
    """
    branches: list[list[int]] = [[] for _ in parent]
    for point, above in enumerate(parent.tolist()):
        if above >= 0:
            branches[above].append(point)
    order = [0]
    for point in order:
        order += branches[point]
    size = np.ones(len(parent), np.int64)
    for point in reversed(order[1:]):
        size[parent[point]] += size[point]
    out, open_ = [], [(0, True)]
    while open_:
        point, last = open_.pop()
        out.append((point, not branches[point], last))
        below = sorted(branches[point], key=size.__getitem__, reverse=True)
        open_ += [(child, i == 0) for i, child in enumerate(below)]
    return out


def _joined(anchors: pd.DataFrame) -> pd.DataFrame:
    """The anchors of a block in the order of the walk over their tree."""
    anchors = anchors.sort_values("id", ignore_index=True)
    parent, edge = spanning_tree(matrix(anchors["vector"]))
    order = walk(parent)
    points = np.array([point for point, _, _ in order])
    place = np.empty(len(points), np.int64)
    place[points] = np.arange(len(points))
    out = anchors.iloc[points].reset_index(drop=True)
    above = parent[points]
    return out.assign(place=np.arange(len(points)), parent=np.where(above < 0, -1, place[above]), edge=edge[points],
                      leaf=[leaf for _, leaf, _ in order], last=[last for _, _, last in order])


def scored(anchors: pd.DataFrame, vectors: np.ndarray, points: np.ndarray,
           wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, points, their scores) for each anchor, with the points that ``wanted`` picks by their ranges of scores."""
    norms = np.sqrt((points.astype(np.float64) ** 2).sum(1))
    rounding = 1e-9 * norms * (1 + np.sqrt((vectors.astype(np.float64) ** 2).sum(1).max(initial=0)))
    ranges: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    walked = zip(*(anchors[c].tolist() for c in ("place", "parent", "edge", "leaf", "last")), strict=True)
    for i, (place, parent, edge, leaf, last) in enumerate(walked):
        if parent < 0:
            low, high = np.full(len(points), -np.inf), np.full(len(points), np.inf)
        else:
            low, high = ranges.pop(parent) if last else ranges[parent]
            reach = edge * norms + rounding
            low, high = low - reach, high + reach
        ask = np.flatnonzero(wanted(i, low, high))
        # Picking out rows costs more than scoring a few too many.
        scores = points[ask] @ vectors[i] if 4 * len(ask) < len(points) else (points @ vectors[i])[ask]
        if not leaf:
            low[ask] = high[ask] = scores
            ranges[place] = low, high
        yield i, ask, scores.astype(np.int64)


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, earlier ones first among equals."""
    if len(scores) > k:
        among = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return among[np.argsort(-scores[among], kind="stable")][:k]
    return np.argsort(-scores, kind="stable")


def _positives(k: int):
    def run(anchors: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(shard):
            anchors, shard = anchors.sort_values("place"), shard.sort_values("id")
            both = matrix(pd.concat([anchors["vector"], shard["vector"]]))
            ids, labels = shard["id"].to_numpy(), shard["label"].to_numpy()
            own, own_label = anchors["id"].tolist(), anchors["label"].tolist()

            def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                fits = (labels == own_label[i]) & (ids != own[i])
                sure = low[fits]  # k rows score at least this much
                return fits & (high >= np.partition(sure, len(sure) - k)[len(sure) - k]) if len(sure) > k else fits

            for i, at, scores in scored(anchors, both[:len(anchors)], both[len(anchors):], wanted):
                best = _first(scores, k)
                out += zip([own[i]] * len(best), ids[at[best]].tolist(), scores[best].tolist(), strict=True)
        return pd.DataFrame(out, columns=["anchor_id", "id", "score"], dtype=np.int64)

    return run


def _negatives(k: int, least: int, most: int):
    def run(anchors: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(shard):
            anchors, shard = anchors.sort_values("place"), shard.sort_values("id")
            both = matrix(pd.concat([anchors["vector"], shard["vector"]]))
            ids, labels = shard["id"].to_numpy(), shard["label"].to_numpy()
            own, own_label = anchors["id"].tolist(), anchors["label"].tolist()
            positives = [[(p["id"], p["score"]) for p in found] for found in anchors["positives"]]

            def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                asked = np.array([score for _, score in positives[i]], np.float64)
                if not len(asked):
                    return np.zeros(len(ids), bool)
                # One unit of leeway keeps rounding from closing a window.
                return (labels != own_label[i]) & (high >= asked.min() * least / 100 - 1) & (low <= asked.max() * most / 100 + 1)

            for i, at, scores in scored(anchors, both[:len(anchors)], both[len(anchors):], wanted):
                for positive, score in positives[i]:
                    inside = np.flatnonzero((100 * scores >= least * score) & (100 * scores <= most * score))
                    for n in inside[_first(scores[inside], k)].tolist():
                        out.append((own[i], positive, score, int(ids[at[n]]), int(scores[n])))
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
                            dtype=np.int64)

    return run


def _numbers(n: int):
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
         scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` holds, in the column ``key``, the ids of those rows of
    ``vectors`` that are anchors. Each anchor's ``positives`` best other rows
    of its label are its positives. For each, the ``negatives`` best rows of
    other labels follow whose score is between ``least`` and ``most`` percent
    of the positive's, both included; a positive without any has no row. A
    score is the inner product of components times ``scale``, rounded down.
    Higher scores come first, then smaller ids.

    Rows take no part without an id or label, or with a vector that is null,
    empty or holds a null or non-finite component; only vectors of one length
    are compared. Of rows that share an id, the one with the smallest label
    and vector counts. Other columns are ignored. An empty table gives an
    empty result. A hundred times any score must fit 64 bits.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          whole(F.col(vector), scale).alias("vector")).dropna()
    rows = materialize(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "id", "row.*", F.size("row.vector").alias("size")))
    asked = rows.join(anchors.select(F.col(key).cast("long").alias("id")).distinct(), "id", "left_semi")
    n_shards = max(1, math.ceil(rows.count() / SHARD))
    signs = F.transform("vector", lambda x: x > 0)
    placed = global_rank(asked.withColumn("signs", signs), [F.col("size"), F.col("signs"), F.col("id")], "position")
    placed = placed.select("id", "label", "vector", "size", F.expr(f"(position - 1) div {BLOCK}").alias("block"))
    trees = materialize(placed.groupBy("size", "block").applyInPandas(_joined, TREE))
    n_blocks = max(1, math.ceil(trees.count() / BLOCK))
    shards = rows.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(n_shards)), "block": _numbers(n_blocks)})

    found = trees.withColumn("shard", _numbers(n_shards)).groupBy(*KEYS).cogroup(shards.groupBy(*KEYS)).applyInPandas(
        _positives(positives), HITS)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = found.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score")).alias("positives"))
    told = materialize(trees.join(best.withColumnRenamed("anchor_id", "id"), "id", "left").withColumn(
        "positives", F.coalesce("positives", F.expr("cast(array() as array<struct<id: bigint, score: bigint>>)"))))

    near = told.withColumn("shard", _numbers(n_shards)).groupBy(*KEYS).cogroup(shards.groupBy(*KEYS)).applyInPandas(
        _negatives(negatives, least, most), PAIRS)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
