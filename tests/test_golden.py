"""Small worked cases: each sets up a situation and states the answer worked out by hand.

All households, products and amounts are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
import time

import pytest
from pyspark.sql import functions as F

from basketlab.functions.ranking import top_k, top_k_salted
from basketlab.operators import audits, cleaning, features, metrics, rankers
from basketlab.operators import next_basket as nb
from basketlab.operators.rerank import promotion_rerank
from basketlab.sources.tables import SCHEMAS

MONDAY = dt.datetime(2017, 3, 6, 8, 30)
LISTS = "household_id long, product_id long, rank int"
EVENT_ROWS = "event_id string, product_id long"


def till(spark, *rows):
    """Purchase lines from (household, basket, product, minutes after MONDAY, quantity, amount, discount, week)."""
    return spark.createDataFrame(
        [(h, b, p, 3, None if m is None else MONDAY + dt.timedelta(minutes=m), 65, w, q, s, d, 0.0, None)
         for h, b, p, m, q, s, d, w in rows], SCHEMAS["basket_lines"])


def test_one_basket_through_cleaning(spark):
    raw = till(spark,
               (5, 50, 900, 0, 2, 3.0, -0.5, 10), (5, 50, 900, 0, 2, 3.0, -0.5, 10),  # the same row twice
               (5, 50, 900, 0, 1, 1.5, None, 10),                                    # scanned again
               (5, 50, 901, 0, 0, 0.0, 0.0, 10), (5, 50, 902, None, 1, 1.0, 0.0, 10),  # no units, no time
               (5, None, 903, 0, 1, 1.0, 0.0, 10), (5, 50, 904, 0, 1, 1.0, 0.0, 54))   # no basket, late week
    row, = cleaning.clean_transactions(raw).collect()
    assert (row.product_id, row.quantity, row.sales_value, row.retail_disc, row.coupon_match_disc) == (900, 3, 4.5, -0.5, 0.0)


def test_ninety_moments_split_at_63_and_76(spark):
    clean = cleaning.clean_transactions(till(spark, *[(1, i, 7, 11 * i, 1, 1.0, 0.0, 10) for i in range(90)]))
    got = cleaning.fraction_split(clean).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in got} == {"train": 63, "valid": 13, "test": 14}


def test_list_metrics_of_a_reached_and_a_missed_household(spark):
    lists = spark.createDataFrame([(1, 12, 1), (1, 99, 2), (1, 14, 3), (1, 11, 4)], LISTS)
    truth = spark.createDataFrame([(1, p, True) for p in (11, 12, 13, 14)] + [(2, 12, True), (3, 12, False)],
                                  "household_id long, product_id long, evaluated boolean")
    assert metrics.recall_at_k(lists, truth, [3]).first()["recall"] == pytest.approx((2 / 4 + 0) / 2)
    reached = (1 + 1 / 2) / (1 + 1 / math.log2(3) + 1 / 2)
    assert metrics.ndcg_at_k(lists, truth, [3]).first()["ndcg"] == pytest.approx(reached / 2)


def test_utility_of_a_costly_and_an_unknown_product(spark):
    lists = spark.createDataFrame([(1, 20, 1), (1, 21, 2), (2, 20, 1), (3, 22, 1), (4, 22, 1)], LISTS)
    values = spark.createDataFrame([(20, 1.25, 2.0), (21, 4.0, None)],
                                   "product_id long, mean_sales_train double, discount_cost_estimate double")
    bought = spark.createDataFrame([(1, 20), (1, 21), (3, 22), (4, 20)], "household_id long, product_id long")
    row = metrics.business_utility(lists, values, bought).first()
    assert (row.utility, row.households) == (pytest.approx((3.25 + 0.0) / 2), 2)


def test_normalised_and_blended_scores(spark):
    df = spark.createDataFrame([("a", 1, -2.0, 3.0), ("a", 2, 6.0, 3.0), ("a", 3, 0.0, 3.0), ("b", 1, 9.0, 1.0)],
                               f"{EVENT_ROWS}, score double, other double")
    got = rankers.minmax_by_event(df).orderBy("event_id", "product_id").collect()
    assert [r.norm_score for r in got] == [0.0, 1.0, 0.25, 0.0]
    for weight, want in ((0.6, [0.0, 0.6, 0.15, 0.0]), (7, [0.0, 1.0, 0.25, 0.0]), (-1, [0.0] * 4)):
        blend = rankers.score_blend(df, "score", "other", weight).orderBy("event_id", "product_id").collect()
        assert [r.blend_score for r in blend] == pytest.approx(want)


def test_fused_ranks_of_three_products(spark):
    df = spark.createDataFrame([("e", 4, 0.9, 5.0), ("e", 5, 0.9, 7.0), ("e", 6, 0.1, 6.0)], f"{EVENT_ROWS}, a double, b double")
    got = {r.product_id: r.fused for r in rankers.rank_fusion(df, {"a": 2.0, "b": 1.0}, "rrf", 3).collect()}
    assert got == pytest.approx({4: 2 / 4 + 1 / 6, 5: 2 / 5 + 1 / 4, 6: 2 / 6 + 1 / 5})  # product 4 wins the tie in a


def test_tail_that_only_repeats_the_head_is_filled_from_the_primary_list(spark):
    def as_list(rows):
        return spark.createDataFrame([(e, p, i + 1) for e, ps in rows.items() for i, p in enumerate(ps)], f"{EVENT_ROWS}, rank int")

    got = rankers.tail_fusion(as_list({"x": [31, 32, 33, 34, 35]}), as_list({"x": [32, 31, 35], "y": [31]}), 2, 5)
    assert [(r.event_id, r.product_id, r.source) for r in got.orderBy("event_id", "rank").collect()] == [
        ("x", 31, "primary_head"), ("x", 32, "primary_head"), ("x", 35, "secondary_tail"),
        ("x", 33, "primary_backfill"), ("x", 34, "primary_backfill")]


def test_reranking_by_cost_coupon_and_first_of_category(spark):
    lists = spark.createDataFrame([(1, 41, 0.50, 1), (1, 42, 0.49, 2), (1, 43, 0.40, 3)], "household_id long, product_id long, score double, rank int")
    items = spark.createDataFrame([(41, 0.0, 3.0), (43, 0.1, 0.0)], "product_id long, promotion double, cost double")
    coupons = spark.createDataFrame([(1, 43, 0.4)], "household_id long, product_id long, coupon double")
    catalog = spark.createDataFrame([(41, "TEA"), (42, "TEA"), (43, None)], "product_id long, product_category string")
    got = promotion_rerank(lists, items, coupons, catalog, k=2).orderBy("rank").collect()
    # 41: .50 - .30 + .05 = .25; 42: .49; 43: .40 + .02 + .08 + .05 = .55
    assert [(r.product_id, round(r.final_score, 6)) for r in got] == [(43, 0.55), (42, 0.49)]


def test_popular_products_elsewhere_never_displace_category_matches(spark):
    edges = spark.createDataFrame([(1, 1, 1.0), (2, 2, 1.0), (3, 3, 5e7), (3, 4, 4e7)], "household_id long, product_id long, weight double")
    train = edges.select("household_id", "product_id")
    catalog = spark.createDataFrame([(1, "SOUP"), (2, "SOUP"), (3, "FUEL"), (4, "FUEL")], "product_id long, product_category string")
    products = catalog.select(*[F.col(f.name) if f.name in catalog.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                for f in SCHEMAS["products"].fields])
    got = {k: [(r.product_id, r.source) for r in nb.category_popularity(edges, train, products, k).filter(
        "household_id = 1").orderBy("source").collect()] for k in (1, 2)}
    assert got == {1: [(2, "category")], 2: [(2, "category"), (3, "global_fallback")]}


def test_line_flags(spark):
    clean = cleaning.clean_transactions(till(spark, (1, 1, 61, 0, 1, 1.0, 0.0, 10), (1, 1, 62, 0, 1, 1.0, 0.0, 10), (2, 2, 61, 0, 1, 1.0, 0.0, 10)))
    frame = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    got = features.promotion_flags(
        clean, frame("store_promotions", [(62, 3, 10, None, "0"), (61, 3, 11, "1", "A")]),
        frame("coupon_products", [(700, 61, 5), (701, 62, 6)]), frame("campaign_members", [(5, 1), (5, 1), (6, 2)]),
        frame("redemptions", [(1, 701, 5, dt.date(2017, 3, 7)), (2, 700, 6, None)]))
    flags = {(r.household_id, r.product_id): (r.has_promotion, r.has_coupon, r.redeemed_coupon) for r in got.collect()}
    assert flags == {(1, 61): (False, True, False), (1, 62): (True, False, True), (2, 61): (False, False, False)}


def test_failed_checks_end_the_run(spark):
    report = spark.createDataFrame([("a.nulls", 0, True), ("b.duplicates", 2, False)], "check_name string, violations long, passed boolean")
    with pytest.raises(audits.ContractViolation, match="b.duplicates"):
        audits.assert_contracts(report)
    audits.assert_contracts(report.filter("passed"))


def test_salted_top_k_matches_plain_top_k(spark):
    df = spark.range(5000).select(F.lit(1).alias("g"), F.col("id"), (F.xxhash64("id") % 1000).alias("v"))
    order = [F.col("v").desc(), F.col("id").asc()]
    plain = {(r["id"], r["rank"]) for r in top_k(df, "g", order, 50).collect()}
    assert plain == {(r["id"], r["rank"]) for r in top_k_salted(df, "g", order, 50, buckets=16).collect()}
