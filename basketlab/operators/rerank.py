"""Business-aware re-ranking of candidate lists.

Both re-rankers add weighted business terms to a base score and re-sort each
list. The category-first bonus and category counts are window aggregates over
(list, category), so the whole re-rank is a handful of windows on one
partitioning by list key; no per-list loop is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.ranking import stable, top_k

USER, ITEM, EVENT = "household_id", "product_id", "event_id"


def promotion_rerank(candidates: DataFrame, item_terms: DataFrame, user_terms: DataFrame | None,
                     catalog: DataFrame, k: int = 10, alpha: float = 1.0, beta: float = 0.2,
                     gamma: float = 0.2, lam: float = 0.1, rho: float = 0.05) -> DataFrame:
    """final = alpha*score + beta*promotion + gamma*coupon - lam*cost + rho*bonus.

    ``candidates`` holds (household_id, product_id, score, rank);
    ``item_terms`` (product_id, promotion, cost); ``user_terms``
    (household_id, product_id, coupon). Missing values are 0. The bonus is 1
    for the first product of each category in base rank order; a product
    without a category is its own category. Ties: base score, then id.
    """
    cats = catalog.select(ITEM, "product_category")
    rows = (candidates.select(USER, ITEM, "score", "rank")
            .join(item_terms.select(ITEM, "promotion", "cost"), ITEM, "left")
            .join(cats, ITEM, "left"))
    if user_terms is not None:
        rows = rows.join(user_terms.select(USER, ITEM, "coupon"), [USER, ITEM], "left")
    else:
        rows = rows.withColumn("coupon", F.lit(0.0))
    group = F.coalesce(F.col("product_category"), F.concat(F.lit("\u0000"), F.col(ITEM).cast("string")))
    first = F.row_number().over(Window.partitionBy(USER, group).orderBy(F.col("rank").asc()))
    rows = rows.fillna(0.0, ["promotion", "cost", "coupon"]).withColumn(
        "bonus", (first == 1).cast("double"))
    final = (F.lit(alpha) * F.col("score") + F.lit(beta) * F.col("promotion")
             + F.lit(gamma) * F.col("coupon") - F.lit(lam) * F.col("cost") + F.lit(rho) * F.col("bonus"))
    ranked = top_k(rows.withColumn("final_score", final), USER,
                   [stable("final_score").desc(), stable("score").desc(), F.col(ITEM).asc()], k,
                   "new_rank")
    return ranked.select(USER, ITEM, "final_score", F.col("new_rank").cast("int").alias("rank"))
