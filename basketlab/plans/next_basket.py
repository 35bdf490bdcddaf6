"""Next-basket queries: candidate lists per household and their evaluation.

Each function takes a Spark session and a folder of raw tables and returns the
result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.functions.calendar import LAST_WEEK, TRAIN_LAST_WEEK
from basketlab.functions.ranking import stable
from basketlab.operators import factors, metrics, overlap, search
from basketlab.operators import next_basket as nb
from basketlab.operators.features import discount_cost, product_features
from basketlab.operators.similarity import cosine_neighbors
from basketlab.plans.context import RetailData
from basketlab.session import materialize
from basketlab.sources.sinks import job_folder, write_table


def interaction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household-product weights: summed quantity over train lines."""
    return RetailData(spark, data_dir).edges


def evaluation_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation truth pairs, flagged when the household is evaluated."""
    return nb.evaluation_population(RetailData(spark, data_dir).clean)


def popularity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k globally popular products each train household has not bought."""
    return nb.popularity(RetailData(spark, data_dir).edges, k)


def category_popularity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Popular products of the categories a household buys, backfilled globally."""
    d = RetailData(spark, data_dir)
    return nb.category_popularity(d.edges, d.train, d.products, k)


def personal_top_frequency(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Own purchase weight plus a recency bonus, filled from global popularity."""
    return nb.personal_top_frequency(RetailData(spark, data_dir).train, k)


def decayed_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket-recency-decayed purchase frequency per household and product."""
    return nb.decayed_frequency(RetailData(spark, data_dir).train)


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's 100 most cosine-similar products."""
    return nb.item_similarity(RetailData(spark, data_dir).edges)


def item_knn(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Unseen products scored by similarity to what the household bought."""
    d = RetailData(spark, data_dir)
    return nb.item_knn(d.edges, nb.item_similarity(d.edges), k)


def tifu_knn(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Decayed frequency blended with the 100 most similar households."""
    return nb.tifu_knn(nb.decayed_frequency(RetailData(spark, data_dir).train), k)


def upcf(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recency-aware user collaborative filtering."""
    return nb.upcf(RetailData(spark, data_dir).train, k)


def hybrid_lists(d: RetailData, depth: int = 50) -> list[tuple[DataFrame, float]]:
    """TIFU-kNN, personal frequency and item-kNN lists with the hybrid weights."""
    return [(nb.tifu_knn(nb.decayed_frequency(d.train), depth), 0.5),
            (nb.personal_top_frequency(d.train, depth), 0.4),
            (nb.item_knn(d.edges, nb.item_similarity(d.edges), depth), 0.1)]


def rank_ensemble(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Weighted reciprocal-rank sum of the three hybrid lists."""
    return nb.rank_ensemble(hybrid_lists(RetailData(spark, data_dir)), k)


def _truth(d: RetailData) -> DataFrame:
    return nb.evaluation_population(d.clean)


def recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall at 10 and 20 of personal-frequency lists on validation purchases."""
    d = RetailData(spark, data_dir)
    return metrics.recall_at_k(nb.personal_top_frequency(d.train, 20), _truth(d), [10, 20])


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary-gain NDCG at 10 and 20 of personal-frequency lists."""
    d = RetailData(spark, data_dir)
    return metrics.ndcg_at_k(nb.personal_top_frequency(d.train, 20), _truth(d), [10, 20])


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the train catalog listed in any top-10 personal-frequency list."""
    d = RetailData(spark, data_dir)
    return metrics.catalog_coverage(nb.personal_top_frequency(d.train, 10), d.train)


def category_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share of distinct categories in each top-10 personal-frequency list."""
    d = RetailData(spark, data_dir)
    return metrics.category_diversity(nb.personal_top_frequency(d.train, 10), d.catalog)


def novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean self-information of listed products by their share of train lines."""
    d = RetailData(spark, data_dir)
    return metrics.novelty(nb.personal_top_frequency(d.train, 10), d.train)


def business_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean net value of hit products in top-10 personal-frequency lists."""
    d = RetailData(spark, data_dir)
    values = (product_features(d.train, d.products).select("product_id", "mean_sales_train")
              .join(discount_cost(d.train, d.products).select("product_id", "discount_cost_estimate"),
                    "product_id", "full"))
    return metrics.business_utility(nb.personal_top_frequency(d.train, 10), values, _truth(d))


def model_lists(d: RetailData, depth: int) -> dict[str, DataFrame]:
    """Every next-basket model at ``depth`` ranks, keyed by model name.

    The decayed frequencies and item neighbours feed two models each, so
    they are materialised once.
    """
    pif = materialize(nb.decayed_frequency(d.train))
    sims = materialize(nb.item_similarity(d.edges))
    return {
        "popularity": nb.popularity(d.edges, depth),
        "category_popularity": nb.category_popularity(d.edges, d.train, d.products, depth),
        "personal_top_frequency": nb.personal_top_frequency(d.train, depth),
        "item_knn": nb.item_knn(d.edges, sims, depth),
        "tifu_knn": nb.tifu_knn(pif, depth),
        "upcf": nb.upcf(d.train, depth),
        "rank_ensemble": nb.rank_ensemble(
            [(nb.tifu_knn(pif, 50), 0.5), (nb.personal_top_frequency(d.train, 50), 0.4),
             (nb.item_knn(d.edges, sims, 50), 0.1)], depth),
    }


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, NDCG, coverage, diversity and novelty of every next-basket model."""
    d = RetailData(spark, data_dir)
    lists = model_lists(d, 20)
    union = None
    for name, df in lists.items():
        part = df.select(F.lit(name).alias("model_name"), "household_id", "product_id", "rank")
        union = part if union is None else union.unionByName(part)
    # five metrics read the lists: compute all seven models once
    return metrics.model_scorecard(materialize(union), _truth(d), d.train, d.catalog)


FAMILIES = ([("tifu_knn", {"n_neighbors": n}) for n in (50, 100, 200)]
            + [("upcf", {"recency": recency, "power": power, "asymmetry": 0.25}) for recency, power in (
                (5, 2), (3, 2), (1, 2), (5, 1), (1, 1))]
            + [("als", {"rank": 16, "reg": 0.05, "iterations": 3, "alpha": 10.0}),
               ("als", {"rank": 32, "reg": 0.05, "iterations": 5, "alpha": 20.0}),
               ("bpr", {"rank": 16, "learning_rate": 0.03, "reg": 0.01, "epochs": 3}),
               ("bpr", {"rank": 32, "learning_rate": 0.03, "reg": 0.01, "epochs": 5})])


def family_lists(d: RetailData, depth: int = 50) -> DataFrame:
    """(setting, household_id, product_id, rank) for every model setting in ``FAMILIES``, numbered from 1.

    Lists may hold products that the household has bought. Neighbours are searched once, for the largest number.
    """
    pif, edges = materialize(nb.decayed_frequency(d.train)), materialize(d.edges)
    most = max(given["n_neighbors"] for name, given in FAMILIES if name == "tifu_knn")
    near, bought, lists = materialize(cosine_neighbors(pif, nb.USER, nb.ITEM, "pif", most)), edges.limit(0), None
    for setting, (name, given) in enumerate(FAMILIES, 1):
        if name == "tifu_knn":
            found = nb.tifu_knn(pif, depth, **given, neighbors=near)
        elif name == "upcf" and given["power"] == 1:
            found = nb.upcf(d.train, depth, given["recency"], given["asymmetry"])
        elif name == "upcf":
            found = overlap.powered_upcf(d.train, depth, **given)
        elif name == "als":
            found = factors.recommend_unseen(*factors.als_factors(edges, **given), bought, depth)
        else:
            found = factors.recommend_unseen(*factors.bpr_factors(edges, **given)[:2], bought, depth)
        part = materialize(found.select(F.lit(setting).alias("setting"), "household_id", "product_id", "rank"))
        lists = part if lists is None else lists.unionByName(part)
    return lists


def candidate_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings of four next-basket models compared on validation weeks; the lists of each model's best are written."""
    d = RetailData(spark, data_dir)
    lists, truth = family_lists(d), materialize(_truth(d))
    recall = search.metric_wide(metrics.recall_at_k(lists, truth, [10, 20], ["setting"]), "setting", {"recall": "recall"}, [10, 20])
    ndcg = search.metric_wide(metrics.ndcg_at_k(lists, truth, [10, 20], ["setting"]), "setting", {"ndcg": "ndcg"}, [10, 20])
    names = spark.createDataFrame([(n, name) for n, (name, _) in enumerate(FAMILIES, 1)], "setting int, model_name string")
    best = Window.partitionBy("model_name").orderBy(stable("ndcg_10", 12).desc_nulls_last(), stable("recall_10", 12).desc_nulls_last(),
                                                    "setting")
    table = materialize(names.join(recall, "setting", "left").join(ndcg, "setting", "left").select(
        "setting", "model_name", "recall_10", "ndcg_10", "recall_20", "ndcg_20", (F.row_number().over(best) == 1).alias("chosen")))
    write_table(lists.join(table.filter("chosen").select("setting", "model_name"), "setting"),
                job_folder(spark, "candidate_model_search"), "lists", partition_by=["model_name"])
    return table


def promotion_rerank(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Personal-frequency lists (50 deep) re-ranked with promotion, coupon, cost and category terms.

    promotion = the product's best promotion score in validation weeks 41-46;
    coupon = the household-product best coupon score in those weeks; cost =
    the discount-cost estimate. Missing values count as 0.
    """
    from basketlab.operators import features as ft
    from basketlab.operators.rerank import promotion_rerank as rerank

    d = RetailData(spark, data_dir)
    in_valid = F.col("week").between(41, 46)
    promo = (ft.promotion_features(d.store_promotions, d.clean).filter(in_valid)
             .groupBy("product_id").agg(F.max("promotion_score").alias("promotion")))
    cost = discount_cost(d.train, d.products).select(
        "product_id", F.col("discount_cost_estimate").alias("cost"))
    item_terms = promo.join(cost, "product_id", "full")
    coupon = (ft.coupon_features(d.train, d.coupon_products, d.campaign_members, d.campaign_info,
                                 d.redemptions).filter(in_valid)
              .groupBy("household_id", "product_id").agg(F.max("coupon_score").alias("coupon")))
    return rerank(nb.personal_top_frequency(d.train, 50), item_terms, coupon, d.catalog, k)


def als(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Implicit ALS (64 factors, 20 iterations, alpha 20): top k unseen products per household."""
    d = RetailData(spark, data_dir)
    edges = materialize(d.edges)
    uf, itf = factors.als_factors(edges)
    return factors.recommend_unseen(uf, itf, edges, k)


def bpr(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """BPR factors (64 factors, 5 epochs): top k unseen products per household."""
    d = RetailData(spark, data_dir)
    edges = materialize(d.edges)
    uf, itf, _ = factors.bpr_factors(edges)
    return factors.recommend_unseen(uf, itf, edges, k)


def tifu_knn_grouped(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Grouped temporal item-frequency kNN: 7 basket groups, 300 Euclidean neighbours."""
    return nb.tifu_knn_grouped(RetailData(spark, data_dir).train, k)


def rolling_week_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of lists refitted before each validation and test week, scored on that week.

    The lists of each week see earlier lines only. One week is one step of a
    short fixed loop; its lists are written, and all are scored together.
    """
    d = RetailData(spark, data_dir)
    lists, truth = None, None
    for week in range(TRAIN_LAST_WEEK + 1, LAST_WEEK + 1):
        before = d.clean.filter(F.col("week") < week)
        models = {"personal_top_frequency": nb.personal_top_frequency(before, 20),
                  "tifu_knn": nb.tifu_knn(nb.decayed_frequency(before), 20)}
        bought = (d.clean.filter(F.col("week") == week).select("household_id", "product_id").distinct()
                  .join(before.select("household_id").distinct(), "household_id", "left_semi")
                  .withColumn("target_week", F.lit(week)))
        truth = bought if truth is None else truth.unionByName(bought)
        for name, df in models.items():
            part = materialize(df.select("household_id", "product_id", "rank").withColumns(
                {"model_name": F.lit(name), "target_week": F.lit(week)}))
            lists = part if lists is None else lists.unionByName(part)
    return metrics.weekly_backtest(lists, materialize(truth))
