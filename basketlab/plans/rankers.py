"""Learned coupon rankers: boosted trees, score blending and the category-embedding head model.

Rankers learn from graded labels of train exposures (pull-forward timing),
are checked on validation exposures, and are refit on train plus validation
before scoring test exposures. Both fits train side by side in the same
boosting jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.functions.ranking import minmax_by_group, stable, top_k
from basketlab.operators import boosting
from basketlab.operators import campaigns as cp
from basketlab.operators import category_profile, metrics, rankers, search
from basketlab.operators.boosting import BoostConfig
from basketlab.operators.embeddings import category_embeddings
from basketlab.plans.context import shared
from basketlab.plans.coupons import CouponData
from basketlab.session import materialize
from basketlab.sources.sinks import job_folder, write_table

EVENT, ITEM = "event_id", "product_id"

# The 14 model inputs: six signals, three log-scaled history numbers, two flags
# and the campaign type as three flags.
MODEL_FEATURES = cp.SIGNALS + [
    "history_rows_log", "days_since_last_log", "median_interval_log", "bought_before", "in_base",
    "type_a", "type_b", "type_c"]


# Settings to choose from, and ways to weigh pairs of candidates in training.
SETTINGS = [BoostConfig(trees=trees, learning_rate=rate, depth=depth) for trees, rate, depth in (
    (120, 0.03, 2), (180, 0.03, 2), (250, 0.03, 2), (120, 0.05, 3), (180, 0.05, 2), (250, 0.015, 3))]
OBJECTIVES = [(BoostConfig(trees=trees, objective=objective), positive_only) for objective, trees, positive_only in (
    ("pairwise", 180, False), ("pairwise", 250, False), ("map", 180, False), ("map", 250, False),
    ("ndcg", 180, True), ("ndcg", 250, True), ("pairwise", 180, True))]
SIMPLE_ENOUGH = 0.001  # recall given up for a simpler ranker


def model_features(features: DataFrame) -> DataFrame:
    """Add the model inputs to the event x candidate table (missing days count as 365)."""
    kind = F.upper(F.coalesce(F.col("campaign_type"), F.lit("")))
    return features.select(
        "*",
        F.log1p(F.coalesce(F.col("history_rows"), F.lit(0)).cast("double")).alias("history_rows_log"),
        F.log1p(F.coalesce(F.col("days_since_last"), F.lit(365.0))).alias("days_since_last_log"),
        F.log1p(F.coalesce(F.col("median_interval_days"), F.lit(365.0))).alias("median_interval_log"),
        (F.coalesce(F.col("history_rows"), F.lit(0)) > 0).cast("double").alias("bought_before"),
        (F.coalesce(F.col("base_signal"), F.lit(0.0)) > 0).cast("double").alias("in_base"),
        kind.contains("A").cast("double").alias("type_a"),
        kind.contains("B").cast("double").alias("type_b"),
        kind.contains("C").cast("double").alias("type_c"))


def heuristic(features: DataFrame) -> Column:
    return rankers.weighted_score(rankers.STANDARD_WEIGHTS)


class RankerData(CouponData):
    @cached_property
    def labelled(self) -> DataFrame:
        return model_features(cp.graded_labels(self.features, self.truth))

    @cached_property
    def inputs(self) -> DataFrame:
        """What rankers train on and score, written once: event, product, split, label, base score and model inputs."""
        return shared(self.spark, self.data_dir, "ranker_inputs", lambda: self.labelled.select(
            EVENT, ITEM, "split", "label", heuristic(self.labelled).alias("_base"), *MODEL_FEATURES))


def fit_and_score(labelled: DataFrame, feature_cols: list[str],
                  config: boosting.BoostConfig | None = None) -> tuple[DataFrame, DataFrame]:
    """Train on train exposures and on train + validation; return (valid scored, test scored).

    Boosting starts from the standard weighted score of each candidate, so
    the trees learn corrections to the heuristic ranking.
    """
    base = heuristic(labelled)
    rows = labelled.withColumn("_base", base)
    train = (rows.filter(F.col("split") == "train").withColumn("fit", F.lit("train"))
             .unionByName(rows.filter(F.col("split").isin("train", "valid"))
                          .withColumn("fit", F.lit("refit"))))
    model = boosting.fit_lambdamart(
        train.select("fit", EVENT, ITEM, "label", "_base", *feature_cols), feature_cols, config,
        base=F.col("_base"))
    valid = model.score(rows.filter(F.col("split") == "valid"), "train", F.col("_base"))
    test = model.score(rows.filter(F.col("split") == "test"), "refit", F.col("_base"))
    return valid, test


def score_split(labelled: DataFrame, feature_cols: list[str], split: str,
                config: boosting.BoostConfig | None = None) -> DataFrame:
    """The exposures of one split scored by a ranker that has learned from the splits before it, as ``fit_and_score`` does."""
    rows = labelled.withColumn("_base", heuristic(labelled))
    earlier = rows.filter(F.col("split").isin(*{"valid": ["train"], "test": ["train", "valid"]}[split]))
    model = boosting.fit_lambdamart(earlier.withColumn("fit", F.lit(split)), feature_cols, config, F.col("_base"))
    asked = rows.filter(F.col("split") == split)
    return model.score(asked, split, F.col("_base")) if model.trees else asked.withColumn("score", F.col("_base"))


def top_list(scored: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k(scored, EVENT, [stable("score").desc(), F.col(ITEM).asc()], k)
    return ranked.select(EVENT, ITEM, "score", F.col("rank").cast("int"))


def grown(rows: DataFrame, configs: Sequence[BoostConfig]) -> list[boosting.BoostedModel]:
    """A ranker for each setting, fitted on ``rows`` as ``RankerData.inputs`` has them.

    Settings that differ in the number of trees alone share their first trees, which are grown once.
    """
    kinds = {replace(c, trees=0): max(o.trees for o in configs if replace(o, trees=0) == replace(c, trees=0)) for c in configs}
    models = boosting.fit_rankers(rows.withColumn("fit", F.lit("all")), MODEL_FEATURES,
                                  [replace(c, trees=n) for c, n in kinds.items()], F.col("_base"))
    by_kind = dict(zip(kinds, models, strict=True))
    return [by_kind[replace(c, trees=0)].first(c.trees) for c in configs]


def validated(d: RankerData, models: Sequence[boosting.BoostedModel]) -> DataFrame:
    """(setting, recall_10, ndcg_10, recall_20) of each model's lists for validation exposures, numbered from 1."""
    valid, lists = d.inputs.filter(F.col("split") == "valid"), None
    for n, model in enumerate(models, 1):
        scored = model.score(valid, "all", F.col("_base")) if model.trees else valid.withColumn("score", F.col("_base"))
        part = top_list(scored).withColumn("setting", F.lit(n))
        lists = part if lists is None else lists.unionByName(part)
    events = d.events.filter(F.col("split") == "valid")
    found = metrics.event_metrics(materialize(lists), d.truth, events, (10, 20), ["setting"],
                                  range(1, len(models) + 1))
    return search.metric_wide(found, "setting", {"recall": "recall", "ndcg": "ndcg"}, [10, 20]).select(
        "setting", "recall_10", "ndcg_10", "recall_20")


def compared_settings(d: RankerData) -> DataFrame:
    """The settings' quality on validation exposures, their order by it, and the one to use.

    That is the simplest (least depth, trees and learning rate) of those whose recall at 20 is close to the best.
    """
    table = validated(d, grown(d.inputs.filter(F.col("split") == "train"), SETTINGS))
    settings = d.spark.createDataFrame([(n, c.trees, c.learning_rate, c.depth) for n, c in enumerate(SETTINGS, 1)],
                                       "setting int, trees int, learning_rate double, depth int")
    every, simple = Window.partitionBy(F.lit(0)), [F.col(c) for c in ("depth", "trees", "learning_rate")]
    recall = F.coalesce(stable("recall_20", 12), F.lit(0.0))
    rows = settings.join(table, "setting", "left").withColumn("_close", F.max(recall).over(every) - recall <= SIMPLE_ENOUGH + 1e-12)
    order = [stable(c, 12).desc_nulls_last() for c in ("recall_20", "ndcg_10", "recall_10")]
    return rows.select(
        *settings.columns, "recall_10", "ndcg_10", "recall_20",
        (F.row_number().over(every.orderBy(F.desc("_close"), *simple)) == 1).alias("chosen"),
        F.row_number().over(every.orderBy(*order, *simple)).alias("place"))


def _refitted(d: RankerData, settings: Sequence[int]) -> tuple[list[boosting.BoostedModel], DataFrame]:
    """The rankers of some settings fitted on train and validation exposures, and the test candidates."""
    models = grown(d.inputs.filter(F.col("split").isin("train", "valid")), [SETTINGS[n - 1] for n in settings])
    return models, d.inputs.filter(F.col("split") == "test")


def ranker_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six boosted rankers compared on validation exposures; the chosen one is refitted and its test lists are written."""
    d = RankerData(spark, data_dir)
    table = shared(spark, data_dir, "ranker_settings", lambda: compared_settings(d))
    (model,), test = _refitted(d, [table.filter("chosen").first()["setting"]])
    lists = top_list(model.score(test, "all", F.col("_base")) if model.trees else test.withColumn("score", F.col("_base")))
    write_table(lists, job_folder(spark, "ranker_selection"), "test_lists")
    return table


def ranker_ensemble(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` per test exposure by the mean scaled score of the two best rankers.

    How much each model input counts, as its mean share of what the members' splits gained, is written beside the lists.
    """
    d = RankerData(spark, data_dir)
    table = shared(spark, data_dir, "ranker_settings", lambda: compared_settings(d))
    models, scored = _refitted(d, [r["setting"] for r in table.filter("place <= 2").orderBy("place").collect()])
    names = [f"_score_{n}" for n in range(len(models))]
    for name, model in zip(names, models, strict=True):
        scored = model.score(scored, "all", F.col("_base"), name) if model.trees else scored.withColumn(name, F.col("_base"))
    scaled = [minmax_by_group(name, EVENT) for name in names]
    lists = top_list(scored.withColumn("score", sum(scaled[1:], scaled[0]) / len(scaled)), k)
    folder = job_folder(spark, "ranker_ensemble")
    write_table(importances(spark, models), folder, "feature_importance")
    _, path = write_table(lists, folder, "test_lists")
    return spark.read.parquet(path).select(EVENT, "rank", ITEM, "score")


def importances(spark: SparkSession, models: Sequence[boosting.BoostedModel]) -> DataFrame:
    """(feature, importance, gain): mean share of each member's total gain, and mean gain."""
    gains = [m.importance("all") if m.trees else dict.fromkeys(m.features, 0.0) for m in models]
    shares = [{f: g / (sum(gain.values()) or 1.0) for f, g in gain.items()} for gain in gains]
    return spark.createDataFrame([(f, sum(s[f] for s in shares) / len(models), sum(g[f] for g in gains) / len(models))
                                  for f in models[0].features], "feature string, importance double, gain double")


def ranker_objectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted rankers that learn from pairs in different ways, compared on validation exposures.

    Some learn from exposures with a positive label only; where no exposure has one, from all.
    """
    d = RankerData(spark, data_dir)
    train = d.inputs.filter(F.col("split") == "train")
    positive = train.join(train.filter("label > 0").select(EVENT).distinct(), EVENT, "left_semi")
    models: dict[int, boosting.BoostedModel] = {}
    for only in (False, True):
        asked = [n for n, (_, positive_only) in enumerate(OBJECTIVES) if positive_only == only]
        rows = positive if only and not positive.isEmpty() else train
        models |= zip(asked, grown(rows, [OBJECTIVES[n][0] for n in asked]), strict=True)
    settings = spark.createDataFrame([(n, c.objective, c.trees, only) for n, (c, only) in enumerate(OBJECTIVES, 1)],
                                     "setting int, objective string, trees int, positive_only boolean")
    return settings.join(validated(d, [models[n] for n in range(len(OBJECTIVES))]), "setting", "left").select(
        *settings.columns, "recall_10", "ndcg_10", "recall_20")


def boosted_ranker(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """LambdaMART (120 trees, rate 0.03, depth 2) top 20 per test exposure."""
    d = RankerData(spark, data_dir)
    return top_list(score_split(d.labelled, MODEL_FEATURES, "test"), k)


def score_blend(spark: SparkSession, data_dir: str, weight: float = 0.5, k: int = 20) -> DataFrame:
    """Per test exposure: w x min-max boosted score + (1 - w) x min-max heuristic score, top 20."""
    d = RankerData(spark, data_dir)
    test = score_split(d.labelled, MODEL_FEATURES, "test")
    w = min(1.0, max(0.0, float(weight)))
    blended = (test.withColumn("heuristic", heuristic(test))
               .withColumn("model_norm", minmax_by_group("score", EVENT))
               .withColumn("heuristic_norm", minmax_by_group("heuristic", EVENT))
               .withColumn("blend_score", F.lit(w) * F.col("model_norm")
                           + F.lit(1.0 - w) * F.col("heuristic_norm")))
    ranked = top_k(blended, EVENT, [stable("blend_score").desc(), F.col(ITEM).asc()], k)
    return ranked.select(EVENT, ITEM, "model_norm", "heuristic_norm", "blend_score",
                         F.col("rank").cast("int"))


def category_embedding_ranker(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Boosted ranker over the base inputs plus category-embedding profile features."""
    d = RankerData(spark, data_dir)
    vectors = category_embeddings(d.clean, d.catalog, 24)
    extra = category_profile.category_profile_features(d.features.select(EVENT, ITEM), d.history,
                                                       d.catalog, vectors)
    labelled = d.labelled.join(extra, [EVENT, ITEM], "left").fillna(
        0.0, category_profile.PROFILE_COLUMNS)
    return top_list(score_split(labelled, MODEL_FEATURES + category_profile.PROFILE_COLUMNS, "test"), k)


def neural_ranker(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Pairwise MLP (14-64-32-1) with early stopping on validation NDCG@10, top 20 per test exposure."""
    from basketlab.operators import neural

    d = RankerData(spark, data_dir)
    labelled = materialize(d.labelled.select(EVENT, ITEM, "split", "label", "binary_label",
                                             *MODEL_FEATURES))
    train = labelled.filter(F.col("split") == "train")
    stats = neural.standardize(train, MODEL_FEATURES)
    x = neural.input_vector(stats)
    pairs = cp.training_pairs(train)
    vectors = labelled.select(EVENT, ITEM, x.alias("x"))
    pair_x = (pairs.join(vectors.select(EVENT, F.col(ITEM).alias("positive_id"), F.col("x").alias("xp")),
                         [EVENT, "positive_id"])
              .join(vectors.select(EVENT, F.col(ITEM).alias("negative_id"), F.col("x").alias("xn")),
                    [EVENT, "negative_id"]))
    valid_rows = materialize(labelled.filter(F.col("split") == "valid").select(EVENT, ITEM, x.alias("x")))
    valid_events = d.events.filter(F.col("split") == "valid")

    def validate(params) -> float:
        ranked = top_list(neural.score_rows(valid_rows, params), 10)
        row = (metrics.event_metrics(ranked, d.truth, valid_events, (10,))
               .select("ndcg").first())
        return float(row["ndcg"] or 0.0) if row else 0.0

    params, _ = neural.train_pairwise_mlp(pair_x, len(MODEL_FEATURES), validate)
    test_rows = labelled.filter(F.col("split") == "test").select(EVENT, ITEM, x.alias("x"))
    return top_list(neural.score_rows(test_rows, params), k)
