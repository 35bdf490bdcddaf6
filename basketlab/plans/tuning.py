"""Validation searches: ensemble weight, signal weights, re-ranking weights, tail keep.

Each search scores every configuration in one plan (configurations exploded
onto the candidate rows, lists ranked per configuration, metrics grouped by
configuration) and returns one row per configuration with the winner
flagged. Only validation exposures or validation weeks are used to choose.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.functions.ranking import minmax_by_group, stable, top_k
from basketlab.operators import metrics, rankers, search
from basketlab.operators import next_basket as nb
from basketlab.operators.campaigns import base_list_products
from basketlab.plans import rankers as learned
from basketlab.plans.context import RetailData
from basketlab.plans.coupons import CouponData
from basketlab.session import materialize

EVENT, USER, ITEM = "event_id", "household_id", "product_id"


def two_list_ensemble(primary: DataFrame, secondary: DataFrame, weights: list[float],
                      k: int = 20) -> DataFrame:
    """For each w: score = w / primary rank + (1 - w) / secondary rank, top k per household.

    A list whose weight is 0 is skipped, so its products do not enter the
    list through it. Output: (w, household_id, product_id, score, rank).
    """
    both = (primary.select(USER, ITEM, F.col("rank").cast("double").alias("r1"))
            .join(secondary.select(USER, ITEM, F.col("rank").cast("double").alias("r2")),
                  [USER, ITEM], "full"))
    rows = both.select("*", F.explode(F.array(*[F.lit(float(w)) for w in weights])).alias("w"))
    w1, w2 = F.col("w"), F.lit(1.0) - F.col("w")
    use1 = (w1 > 0) & F.col("r1").isNotNull()
    use2 = (w2 > 0) & F.col("r2").isNotNull()
    score = (F.when(use1, w1 / F.col("r1")).otherwise(0.0)
             + F.when(use2, w2 / F.col("r2")).otherwise(0.0))
    scored = rows.filter(use1 | use2).withColumn("score", score)
    return top_k(scored, ["w", USER], [stable("score").desc(), F.col(ITEM).asc()], k).select(
        "w", USER, ITEM, "score", "rank")


def ensemble_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of TIFU-kNN against personal frequency (0 to 1 by 0.01), chosen on validation."""
    d = RetailData(spark, data_dir)
    tifu = nb.tifu_knn(nb.decayed_frequency(d.train), 50)
    personal = nb.personal_top_frequency(d.train, 50)
    weights = [i / 100 for i in range(101)]
    lists = two_list_ensemble(tifu, personal, weights, 20)
    truth = nb.evaluation_population(d.clean)
    rec = metrics.recall_at_k(lists, truth, [10], ["w"])
    nd = metrics.ndcg_at_k(lists, truth, [10, 20], ["w"])
    table = (search.metric_wide(nd, "w", {"ndcg": "ndcg"}, [10, 20])
             .join(search.metric_wide(rec, "w", {"recall": "recall"}, [10]), "w"))
    table = search.flag_best(table, [stable("ndcg_10", 12).desc(), stable("recall_10", 12).desc(),
                                     stable("ndcg_20", 12).desc(), F.col("w").asc()])
    return table.select("w", "ndcg_10", "recall_10", "ndcg_20", "chosen")


def _event_search_table(ranked: DataFrame, truth: DataFrame, events: DataFrame, key: str,
                        keys: Sequence[int]) -> DataFrame:
    m = metrics.event_metrics(ranked, truth, events, (10, 20), [key], keys)
    names = {"recall": "recall", "ndcg": "ndcg", "hit_rate_positive": "hit_rate_positive"}
    return search.metric_wide(m, key, names, [10, 20])


def signal_weight_search(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each signal alone and 60 random weight vectors, scored on validation exposures.

    The winner has the best positive-event hit rate at 10, then NDCG@10,
    then recall@10; ties go to the earlier vector.
    """
    d = CouponData(spark, data_dir)
    configs = search.signal_weight_grid(seed)
    valid = d.features_of("valid", responding=True)  # all measures below average over these
    rows = search.explode_configs(
        valid.select(EVENT, ITEM, *[F.coalesce(s, F.lit(0.0)).alias(s) for s in search.SIGNAL_NAMES]),
        [{f"w_{n}": c[n] for n in search.SIGNAL_NAMES} for c in configs])
    score = sum((F.col(f"w_{n}") * F.col(n) for n in search.SIGNAL_NAMES), F.lit(0.0))
    ranked = top_k(rows.withColumn("score", score), ["config_id", EVENT],
                   [stable("score").desc(), F.col(ITEM).asc()], 20)
    events = d.events.filter(F.col("split") == "valid")
    table = _event_search_table(ranked, d.truth, events, "config_id", range(len(configs)))
    weights = spark.createDataFrame(
        [(i, *[float(c[n]) for n in search.SIGNAL_NAMES]) for i, c in enumerate(configs)],
        ["config_id", *[f"w_{n}" for n in search.SIGNAL_NAMES]])
    table = search.flag_best(table.join(weights, "config_id"), [
        stable("hit_rate_positive_10", 12).desc(), stable("ndcg_10", 12).desc(),
        stable("recall_10", 12).desc(), F.col("config_id").asc()])
    return table.select("config_id", *[f"w_{n}" for n in search.SIGNAL_NAMES], "recall_10",
                        "ndcg_10", "hit_rate_positive_10", "recall_20", "ndcg_20", "chosen")


def rerank_terms(ranked: DataFrame, features: DataFrame, catalog: DataFrame,
                 score: str = "score") -> DataFrame:
    """Per listed row: min-max model score and global signal, discount signal, diversity.

    Min-max is per event (a constant event gives 0.5); diversity is
    ``1 - rows of the same category / list length``.
    """
    cats = catalog.select(ITEM, F.coalesce("product_category", F.lit("UNKNOWN")).alias("cat"))
    rows = (ranked.select(EVENT, ITEM, score, "rank")
            .join(features.select(EVENT, ITEM, "global_signal", "discount_signal"), [EVENT, ITEM], "left")
            .join(cats, ITEM, "left").withColumn("cat", F.coalesce("cat", F.lit("UNKNOWN")))
            .fillna(0.0, ["global_signal", "discount_signal"]))
    w_list, w_cat = Window.partitionBy(EVENT), Window.partitionBy(EVENT, "cat")
    return rows.select(
        EVENT, ITEM, "rank",
        minmax_by_group(score, EVENT, 0.5).alias("model_term"),
        minmax_by_group("global_signal", EVENT, 0.5).alias("promotion_term"),
        F.col("discount_signal").alias("cost_term"),
        (F.lit(1.0) - F.count(F.lit(1)).over(w_cat) / F.count(F.lit(1)).over(w_list))
        .alias("diversity_term"))


def rerank_with(terms: DataFrame, alpha: float = 1.0, group: list[str] | None = None) -> DataFrame:
    """Re-rank rows of ``rerank_terms`` with weights held in columns beta, gamma, lam, rho."""
    keys = [*(group or []), EVENT]
    final = (F.lit(alpha) * F.col("model_term") + F.col("beta") * F.col("promotion_term")
             + F.col("gamma") - F.col("lam") * F.col("cost_term")
             + F.col("rho") * F.col("diversity_term"))
    out = terms.withColumn("rerank_score", final).withColumnRenamed("rank", "prior_rank")
    return top_k(out, keys, [stable("rerank_score").desc(), F.col("prior_rank").asc()], None)


def rerank_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of re-ranking weights on validation weighted-ranker lists, by Recall@10.

    Weights are sized by how much their terms vary in these lists. All listed
    products carry a coupon, so the eligibility weight gamma stays 0.

    The first combination in grid order with the highest recall wins.
    """
    d = CouponData(spark, data_dir)
    valid_ranked = d.ranked.filter(F.col("split") == "valid")
    terms = rerank_terms(valid_ranked, valid_ranked, d.catalog)
    spread = terms.agg(*[F.coalesce(F.stddev_pop(term), F.lit(0.0)).alias(name) for name, term in (
        ("model", "model_term"), ("beta", "promotion_term"), ("lam", "cost_term"), ("rho", "diversity_term"))])
    configs = search.rerank_grid({**spread.first().asDict(), "gamma": 0.0})
    ranked = rerank_with(search.explode_configs(terms, configs), group=["config_id"])
    events = d.events.filter(F.col("split") == "valid")
    table = _event_search_table(ranked, d.truth, events, "config_id", range(len(configs)))
    grid = spark.createDataFrame([(i, c["beta"], c["gamma"], c["lam"], c["rho"])
                                  for i, c in enumerate(configs)],
                                 ["config_id", "beta", "gamma", "lam", "rho"])
    table = search.flag_best(table.join(grid, "config_id"),
                             [stable("recall_10", 12).desc(), F.col("config_id").asc()])
    return table.select("config_id", "beta", "gamma", "lam", "rho", "recall_10", "ndcg_10",
                        "hit_rate_positive_10", "recall_20", "ndcg_20", "chosen")


def keep_search(primary: DataFrame, secondary: DataFrame, truth: DataFrame, events: DataFrame,
                keeps: range = range(10, 16), k: int = 20, shown: int = 20) -> DataFrame:
    """Tail fusion at each keep value, scored on the events of ``primary``.

    The chosen one serves readers of the first ``shown`` products (10 or 20) best.
    """
    ks = [F.lit(int(x)) for x in keeps]
    p = primary.select(EVENT, ITEM, "rank", F.explode(F.array(*ks)).alias("keep"))
    s = secondary.select(EVENT, ITEM, "rank", F.explode(F.array(*ks)).alias("keep"))
    fused = rankers.tail_fusion(p, s, "keep", k, ["keep"])
    listed = events.join(primary.select(EVENT).distinct(), EVENT, "left_semi")
    m = metrics.event_metrics(fused, truth, listed, (10, 20), ["keep"], keeps)
    names = {"recall": "recall", "ndcg": "ndcg", "hit_rate_positive": "hit_rate_positive"}
    table = search.metric_wide(m, "keep", names, [10, 20])
    return best_keep(table, shown).select(
        F.col("keep").cast("int"), "recall_10", "ndcg_10", "hit_rate_positive_10", "recall_20",
        "ndcg_20", "hit_rate_positive_20", "chosen")


def best_keep(table: DataFrame, shown: int) -> DataFrame:
    """Flag the keep whose lists do best down to place ``shown``.

    Finding products and placing them well count alike: recall and NDCG are added. Among equals the longest head
    wins, as it changes the primary list least.
    """
    quality = F.col(f"recall_{shown}") + F.col(f"ndcg_{shown}")
    return search.flag_best(table, [stable(quality, 12).desc(), F.col("keep").desc()])


def tail_keep_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head length (10 to 15) of the weighted ranker before the RRF tail, chosen on validation."""
    d = CouponData(spark, data_dir)
    valid = d.features_of("valid")
    primary = rankers.weighted_ranker(valid, k=20)
    secondary = rankers.reciprocal_rank_top(valid)
    return keep_search(primary, secondary, d.truth, d.events.filter(F.col("split") == "valid"))


def combined_lists(rows: DataFrame, settings: Sequence[Mapping[str, float]], k: int = 20) -> DataFrame:
    """Top ``k`` per setting and exposure under each way of combining four scores.

    ``rows`` holds model, heuristic, base_signal and global_signal of every
    candidate; places by each of them are numbered once for all settings.
    """
    scores = {"model": "model_weight", "heuristic": "heuristic_weight", "base_signal": "base_weight",
              "global_signal": "global_weight"}
    event = Window.partitionBy(EVENT)
    placed = rows.select(
        EVENT, ITEM, *[minmax_by_group(c, EVENT).alias(f"{c}_scaled") for c in ("model", "heuristic")],
        *[F.row_number().over(event.orderBy(stable(c).desc(), F.col(ITEM).asc())).alias(f"{c}_place") for c in scores])
    each = search.explode_configs(placed, settings, "setting")
    blend = (F.col("model_weight") * F.col("model_scaled") + F.col("heuristic_weight") * F.col("heuristic_scaled"))
    reciprocal = sum((F.col(w) / (F.col("fade") + F.col(f"{c}_place")) for c, w in scores.items()), F.lit(0.0))
    exponential = sum((F.col(w) * F.exp(-(F.col(f"{c}_place") - 1) / F.col("fade")) for c, w in scores.items()),
                      F.lit(0.0))
    score = (F.when(F.col("method") == "blend", blend).when(F.col("method") == "reciprocal", reciprocal)
             .otherwise(exponential))
    return top_k(each.withColumn("score", score), ["setting", EVENT], [stable("score", 12).desc(), F.col(ITEM).asc()], k)


def blend_fusion_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """How to combine the boosted ranker with the heuristic, chosen on validation exposures.

    The best blend and the best fusion of places are marked: highest recall
    at 20, then more weight on the model, then the earlier setting.
    """
    d = learned.RankerData(spark, data_dir)
    valid = learned.score_split(d.labelled, learned.MODEL_FEATURES, "valid")
    events = d.events.filter(F.col("split") == "valid")
    based = base_list_products(events, d.coupon_products, d.base_ranks)
    rows = materialize(valid.withColumn("heuristic", learned.heuristic(valid)).drop("base_signal")
                       .join(based, [EVENT, ITEM], "left")
                       .select(EVENT, ITEM, F.col("score").alias("model"), "heuristic", "global_signal",
                               F.coalesce(F.lit(1.0) / F.col("base_rank"), F.lit(0.0)).alias("base_signal")))
    return combination_table(rows, d.truth, events)


def combination_table(rows: DataFrame, truth: DataFrame, events: DataFrame) -> DataFrame:
    """Quality of every combination setting on ``events``, with the best of each kind marked."""
    configs = search.combination_settings()
    settings = rows.sparkSession.createDataFrame([tuple(c.values()) for c in configs], list(configs[0]))
    table = _event_search_table(combined_lists(rows, configs), truth, events, "setting", [c["setting"] for c in configs])
    best = Window.partitionBy(F.col("method") == "blend").orderBy(
        stable("recall_20", 12).desc(), F.col("model_weight").desc(), F.col("setting").asc())
    return settings.join(table, "setting", "left").select(
        F.col("setting").cast("int"), "method", "model_weight", "recall_10", "ndcg_10", "recall_20",
        (F.row_number().over(best) == 1).alias("chosen"))
