"""Coupon-response queries: exposures, truth, signals, rankers and list metrics.

``CouponData`` extends the shared inputs with the campaign frames every
coupon query starts from, built once per object.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators import campaigns as cp
from basketlab.operators import metrics, rankers
from basketlab.plans.context import RetailData, shared


class CouponData(RetailData):
    """Campaign inputs. What is known of each exposure before its start, and the lists
    made from it, feed most coupon plans, so both are stored once per session and folder."""

    @cached_property
    def history(self) -> DataFrame:
        """What each exposure's household bought before, dealt by household."""
        return cp.purchases_before(self.events, self.clean)

    @cached_property
    def events(self) -> DataFrame:
        return shared(self.spark, self.data_dir, "events", lambda: cp.campaign_events(
            self.campaign_members, self.campaign_info, self.clean))

    @cached_property
    def truth(self) -> DataFrame:
        return shared(self.spark, self.data_dir, "truth", lambda: cp.response_truth(
            self.events, self.clean, self.coupon_products))

    @cached_property
    def signals(self) -> DataFrame:
        return shared(self.spark, self.data_dir, "signals", lambda: cp.campaign_product_signals(
            self.campaign_info, self.coupon_products, self.clean))

    @cached_property
    def profiles(self) -> DataFrame:
        """One row per exposure, from which its candidates are listed; stored per session."""
        return shared(self.spark, self.data_dir, "profiles", lambda: cp.event_profiles(
            self.events, cp.purchases_before(self.events, self.clean, self.coupon_products), self.products,
            self.coupon_products))

    @cached_property
    def features(self) -> DataFrame:
        """Event x candidate signals, listed anew by each reader.

        They are some hundred times the stored profiles, and all rows of an
        exposure come from one task, so ranking them needs no shuffle.
        """
        return self._listed(self.profiles)

    def features_of(self, split: str, responding: bool = False) -> DataFrame:
        """The rows of ``features`` of one split; other exposures are not listed at all.

        ``responding`` leaves out exposures without truth, for what is averaged or drawn over the others alone.
        """
        profiles = self.profiles.filter(F.col("split") == split)
        if responding:
            profiles = profiles.join(self.truth.select("event_id").distinct(), "event_id", "left_semi")
        return self._listed(profiles)

    def _listed(self, profiles: DataFrame) -> DataFrame:
        return cp.response_signals(cp.list_candidates(profiles, profiles.count(), self.signals, self.products))

    @cached_property
    def base_ranks(self) -> DataFrame:
        """Best place (1 to 50) of each household's product in the lists of an outside model."""
        return (self.basket_lists.filter(F.col("base_rank").between(1, 50) & F.col("product_id").isNotNull())
                .groupBy("household_id", "product_id").agg(F.min("base_rank").alias("base_rank")))

    @cached_property
    def ranked(self) -> DataFrame:
        """Weighted-ranker top 20 per event with their signals; stored per session."""
        return shared(self.spark, self.data_dir, "ranked", lambda: rankers.weighted_ranker(self.features, k=20))

    @cached_property
    def cohort(self) -> DataFrame:
        return cp.event_cohort(self.campaign_members, self.campaign_info, self.clean)


def campaign_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One exposure per household and campaign with its split."""
    return CouponData(spark, data_dir).events


def response_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon products each exposed household bought within five days of the start."""
    return CouponData(spark, data_dir).truth


def repurchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exposure and previously bought product: count, recency and median gap."""
    d = CouponData(spark, data_dir)
    return cp.repurchase_cadence(d.events, d.clean, history=d.history)


def campaign_product_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity and discount signals of each campaign's coupon products."""
    return CouponData(spark, data_dir).signals


def event_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate coupon products per exposure with their priority."""
    d = CouponData(spark, data_dir)
    return d.features.select("event_id", "product_id", "priority")


def response_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six point-in-time response signals per exposure candidate."""
    return CouponData(spark, data_dir).features.select("event_id", "product_id", *cp.SIGNALS)


def weighted_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 coupon products per exposure by the standard weighted signals."""
    return CouponData(spark, data_dir).ranked.select(
        "event_id", "product_id", "score", F.col("rank").cast("int"))


def minmax_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-exposure min-max normalised weighted-ranker score over all candidates."""
    d = CouponData(spark, data_dir)
    scored = d.features.withColumn("score", rankers.weighted_score(rankers.STANDARD_WEIGHTS))
    return rankers.minmax_by_event(scored).select("event_id", "product_id", "norm_score")


def rank_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """RRF (c = 60) of weighted-ranker and global-popularity rankings, top 20."""
    d = CouponData(spark, data_dir)
    return rankers.reciprocal_rank_top(d.features).select(
        "event_id", "product_id", "fused", F.col("rank").cast("int"))


def tail_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-ranker head (8) with the RRF list as tail, 20 items per exposure."""
    d = CouponData(spark, data_dir)
    secondary = rankers.reciprocal_rank_top(d.features)
    return rankers.tail_fusion(d.ranked, secondary, keep=8, k=20)


def graded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull-forward-timing graded labels of exposure candidates."""
    d = CouponData(spark, data_dir)
    return cp.graded_labels(d.features, d.truth).select("event_id", "product_id", "label",
                                                        "binary_label")


def training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 24 negatives per positive inside each train exposure."""
    d = CouponData(spark, data_dir)
    labels = cp.graded_labels(d.features_of("train", responding=True), d.truth)
    return cp.training_pairs(labels)


def event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, NDCG, hit rates and precision of weighted-ranker lists per split and k."""
    d = CouponData(spark, data_dir)
    return metrics.event_metrics(d.ranked, d.truth, d.events, (5, 10, 20))


def intra_list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, share of top-10 pairs with different categories."""
    d = CouponData(spark, data_dir)
    return metrics.intra_list_diversity(d.ranked, d.events, d.catalog, 10)


def event_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, novelty of top-10 lists by how many exposures list each product."""
    d = CouponData(spark, data_dir)
    return metrics.event_novelty(d.ranked, d.events, 10)


def event_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and penalty, hits minus discount signal of top-10 lists."""
    d = CouponData(spark, data_dir)
    return metrics.event_utility(d.ranked, d.truth, d.ranked, d.events)


def split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure counts, positive rate and truth-set sizes per split."""
    d = CouponData(spark, data_dir)
    return metrics.split_drift(d.events, d.features.select("event_id", "product_id"), d.truth)


def event_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures from 2017-03-01 with 10 to 35 prior baskets, numbered for study."""
    return CouponData(spark, data_dir).cohort


def basket_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort exposure's prior baskets with calendar parts and items."""
    d = CouponData(spark, data_dir)
    return cp.basket_sequences(d.cohort, d.clean)


def time_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 cadence products per cohort exposure with eligibility and outcome."""
    d = CouponData(spark, data_dir)
    return cp.time_product_pairs(d.cohort, d.clean, d.coupon_products)


def sampled_coupon_labels(spark: SparkSession, data_dir: str, max_rows: int = 20000) -> DataFrame:
    """Five-day positives plus hash-sampled negatives per campaign, at most ``max_rows``."""
    d = CouponData(spark, data_dir)
    return cp.sampled_coupon_labels(d.campaign_members, d.campaign_info, d.coupon_products, d.clean,
                                    d.catalog, max_rows=max_rows)


def pool_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and k, share of the split's listed products that reach the top k."""
    d = CouponData(spark, data_dir)
    return metrics.pool_coverage(d.ranked, d.events)


def utility_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-ranker utility over k x discount penalty per split and campaign type."""
    d = CouponData(spark, data_dir)
    return metrics.utility_sensitivity(d.ranked, d.truth, d.ranked, d.events)


def base_list_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 coupon products per exposure, with an outside model's lists as a further signal."""
    d = CouponData(spark, data_dir)
    features = cp.response_features(d.events, d.clean, d.products, d.coupon_products, d.campaign_info,
                                    signals=d.signals, base_ranks=d.base_ranks)
    return rankers.weighted_ranker(features, rankers.BASE_LIST_WEIGHTS, 20).select(
        "event_id", F.col("rank").cast("int"), "product_id", "base_signal", "score")


def model_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of outside lists, weighted ranker and fused lists, with the lift over the first."""
    d = CouponData(spark, data_dir)
    events = d.events.filter(F.col("split") == "test")
    test = d.features_of("test")
    based = cp.base_list_products(events, d.coupon_products, d.base_ranks)
    baseline = rankers.base_rank_top(test, based)
    ranked = rankers.weighted_ranker(test, k=20)
    lists = {"baseline": baseline, "ranker": ranked,
             "fusion": rankers.tail_fusion(ranked, rankers.reciprocal_rank_top(test), keep=8, k=20)}
    return metrics.list_lift(lists, d.truth, events)
