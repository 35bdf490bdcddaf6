"""Coupon-list rankers and list fusion.

Heuristic rankers are column expressions over the response signals followed
by a per-event top-k. Fusion methods number each input ranking inside the
event with ``row_number`` windows that share one partitioning by event, then
combine the positions arithmetically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.ranking import minmax_by_group, stable, top_k

EVENT, ITEM = "event_id", "product_id"

# The standard heuristic: repeat .45, cadence .25, category .20, global .10.
STANDARD_WEIGHTS = {"repeat_signal": 0.45, "cadence_signal": 0.25, "category_signal": 0.20,
                    "global_signal": 0.10}

# With an outside model's lists as base signal.
BASE_LIST_WEIGHTS = {"base_signal": 0.25, "repeat_signal": 0.25, "cadence_signal": 0.20, "category_signal": 0.15,
                     "global_signal": 0.15}


def weighted_score(weights: Mapping[str, float]):
    """Dot product of the named signals with the weights; a null signal counts as 0."""
    expr = F.lit(0.0)
    for name, w in weights.items():
        if w:
            expr = expr + F.lit(float(w)) * F.coalesce(F.col(name), F.lit(0.0))
    return expr


def weighted_ranker(features: DataFrame, weights: Mapping[str, float] = STANDARD_WEIGHTS,
                    k: int | None = 20, group: str = EVENT) -> DataFrame:
    """Score every candidate by the weighted signals and keep the top k per event."""
    scored = features.withColumn("score", weighted_score(weights))
    return top_k(scored, group, [stable("score").desc(), F.col(ITEM).asc()], k)


def minmax_by_event(df: DataFrame, score: str = "score", out: str = "norm_score",
                    constant: float = 0.0) -> DataFrame:
    """Per-event min-max normalisation; a constant event gets ``constant``."""
    return df.withColumn(out, minmax_by_group(score, EVENT, constant))


def score_blend(df: DataFrame, model: str, heuristic: str, weight: float,
                out: str = "blend_score") -> DataFrame:
    """w x norm(model) + (1 - w) x norm(heuristic), w clipped to [0, 1]."""
    w = min(1.0, max(0.0, float(weight)))
    return df.withColumn(
        out, F.lit(w) * minmax_by_group(model, EVENT) + F.lit(1 - w) * minmax_by_group(heuristic, EVENT))


def rank_fusion(df: DataFrame, rankings: Mapping[str, float], method: str = "rrf",
                c: float = 60.0, out: str = "fused") -> DataFrame:
    """Fuse per-event rankings of several score columns.

    ``rankings`` maps a score column to its weight. Each column is turned into
    a 1-based position (score desc, product id asc); ``rrf`` sums
    ``w / (c + rank)``, ``exp`` sums ``w * exp(-(rank - 1) / c)``.
    """
    fused = F.lit(0.0)
    for i, (col, w) in enumerate(rankings.items()):
        if not w:
            continue
        pos = f"_pos{i}"
        df = df.withColumn(pos, F.row_number().over(
            Window.partitionBy(EVENT).orderBy(stable(col).desc(), F.col(ITEM).asc())))
        if method == "rrf":
            fused = fused + F.lit(float(w)) / (F.lit(float(c)) + F.col(pos))
        elif method == "exp":
            fused = fused + F.lit(float(w)) * F.exp(-(F.col(pos) - 1) / F.lit(float(c)))
        else:
            raise ValueError(f"unknown fusion method {method!r}")
    out_df = df.withColumn(out, fused)
    return out_df.drop(*[c for c in out_df.columns if c.startswith("_pos")])


def tail_fusion(primary: DataFrame, secondary: DataFrame, keep: int | str = 8, k: int = 20,
                group: Sequence[str] = ()) -> DataFrame:
    """Primary head, then unused secondary items, then unused primary items.

    Inputs hold (event_id, product_id, rank). Only primary events appear; the
    output is renumbered 1..k with a ``source`` tag per row. ``keep`` is a
    number or the name of a column of ``primary`` (one keep per ``group``
    key, as in a search over keep values).
    """
    group = list(group)
    keys = [*group, EVENT]
    keep_col = F.col(keep) if isinstance(keep, str) else F.lit(int(keep))
    head = primary.filter(F.col("rank") <= keep_col).select(
        *keys, ITEM, F.lit(0).alias("tier"), "rank", F.lit("primary_head").alias("source"))
    tail = (secondary.join(primary.select(*keys).distinct(), keys, "left_semi")
            .select(*keys, ITEM, F.lit(1).alias("tier"), "rank", F.lit("secondary_tail").alias("source")))
    back = primary.filter(F.col("rank") > keep_col).select(
        *keys, ITEM, F.lit(2).alias("tier"), "rank", F.lit("primary_backfill").alias("source"))
    rows = head.unionByName(tail).unionByName(back)
    first = top_k(rows, [*keys, ITEM], [F.col("tier").asc(), F.col("rank").asc()], 1, "_first")
    ranked = top_k(first, keys, [F.col("tier").asc(), F.col("rank").asc()], k, "new_rank")
    return ranked.select(*keys, ITEM, F.col("new_rank").cast("int").alias("rank"), "source")


def reciprocal_rank_top(features: DataFrame, heuristic_weights: Mapping[str, float] = STANDARD_WEIGHTS,
                        c: float = 60.0, k: int = 20) -> DataFrame:
    """RRF of the weighted-ranker ranking and the global-popularity ranking, top k."""
    scored = features.withColumn("score", weighted_score(heuristic_weights))
    fused = rank_fusion(scored, {"score": 0.5, "global_signal": 0.5}, "rrf", c)
    return top_k(fused, EVENT, [stable("fused").desc(), F.col(ITEM).asc()], k)


def base_rank_top(candidates: DataFrame, based: DataFrame, k: int = 20) -> DataFrame:
    """Candidates and products of outside lists by their place there; the rest follow by product id.

    ``based`` holds (event_id, product_id, base_rank).
    """
    rows = candidates.select(EVENT, ITEM).join(based, [EVENT, ITEM], "full")
    return top_k(rows, EVENT, [F.col("base_rank").asc_nulls_last(), F.col(ITEM).asc()], k)
