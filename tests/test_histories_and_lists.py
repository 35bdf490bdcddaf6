"""Stored and streamed histories, foreign exports, outside lists and the weekly backtest.

Small cases are made up for these tests; larger ones are worked out a second
time in plain Python from the same tables.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from basketlab.operators import  live_response, metrics, rankers, weekly_history
from basketlab.plans import QUERIES, tuning
from basketlab.plans.compare import duckdb_frame, frames_differ
from basketlab.plans.context import RetailData
from basketlab.plans.coupons import CouponData
from basketlab.plans.reference_sql import STATEMENTS
from basketlab.sources.tables import MissingInputError, read_export, read_table, stream_table


@pytest.fixture(scope="module")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def test_late_copies_and_order_do_not_change_the_live_response(spark, odd_dir, tmp_path):
    """The lines arrive latest first in three files, and then some of them once more."""
    lines = read_table(spark, odd_dir, "basket_lines")
    arrivals = tmp_path / "in" / "basket_lines.parquet"
    for low, high in ((40, 60), (20, 40), (0, 20), (30, 50)):
        part = lines.filter((F.col("week") >= low) & (F.col("week") < high))
        part.coalesce(1).write.mode("append").parquet(str(arrivals))
    d = RetailData(spark, odd_dir)
    found = live_response.follow_campaigns(
        stream_table(spark, str(tmp_path / "in"), "basket_lines", files_per_batch=1), d.campaign_info,
        d.coupon_products, d.campaign_members, str(tmp_path / "out"))
    assert len(list((tmp_path / "out" / "result").glob("batch=*"))) == 4
    assert not frames_differ(found, duckdb_frame(STATEMENTS["live_campaign_response"], odd_dir))


def test_a_week_loaded_again_takes_the_place_of_its_lines(spark, tiny_dir, tmp_path):
    lines = read_table(spark, tiny_dir, "basket_lines")
    store = str(tmp_path / "store")
    weekly_history.load_weeks(lines.filter("household_id % 2 = 0"), store, [5, 6])
    weekly_history.load_weeks(lines, store, [6])
    # What a load left behind that broke off before its record was written.
    spark.read.parquet(f"{store}/weeks").drop("part").limit(9).write.parquet(f"{store}/weeks/part=p0")
    weekly_history.load_weeks(lines.limit(0), store, [5])
    once = str(tmp_path / "once")
    weekly_history.load_weeks(lines, once, [6])
    got, expected = (sorted(weekly_history.read_history(spark, s).collect()) for s in (store, once))
    assert got and got == expected


def test_export_columns_are_found_by_name_or_alias(spark, tmp_path):
    header = "QTY,Household Key,product_id,UPC,transaction-id,store,trans_time,day,week no,amount,retail disc," \
             "coupon discount,Coupon-Match-Disc"
    row = "many,7,11,99,3, 4 ,2017-03-01T10:00:00.000001,60,9,1.5,,-0.5,0"
    path = tmp_path / "lines.csv"
    path.write_text(f"{header}\n{row}\n")
    r = read_export(spark, str(path)).first()
    assert (r.household_id, r.product_id, r.basket_id, r.store_id, r.week) == (7, 11, 3, 4, 9)
    assert r.quantity is None and r.retail_disc is None
    assert (r.sales_value, r.coupon_disc, r.transaction_timestamp.microsecond) == (1.5, -0.5, 1)
    path.write_text("household_id,upc\n1,2\n")
    with pytest.raises(MissingInputError, match="basket_id"):
        read_export(spark, str(path))


def test_outside_lists_give_the_base_signal(spark, odd_dir):
    best: dict[tuple[int, int], int] = {}
    for r in read_table(spark, odd_dir, "basket_lists").collect():
        if r.product_id is not None and r.base_rank is not None and 1 <= r.base_rank <= 50:
            key = (r.household_id, r.product_id)
            best[key] = min(best.get(key, 50), r.base_rank)
    rows = QUERIES["base_list_ranker"](spark, odd_dir).collect()
    assert sum(r.base_signal > 0 for r in rows) > 100
    for r in rows:
        rank = best.get((int(r.event_id.split("_")[0]), r.product_id))
        assert r.base_signal == pytest.approx(1 / rank if rank else 0.0)


def test_lift_of_the_ranker_repeats_its_test_metrics(spark, odd_dir):
    lift = {r.list_name: r for r in QUERIES["model_lift"](spark, odd_dir).collect()}
    assert set(lift) == {"baseline", "ranker", "fusion"}
    for r in QUERIES["event_metrics"](spark, odd_dir).filter("split = 'test' AND k > 5").collect():
        assert lift["ranker"][f"recall_{r.k}"] == pytest.approx(r.recall)
        assert lift["ranker"][f"ndcg_{r.k}"] == pytest.approx(r.ndcg)
    assert lift["ranker"].recall_lift == pytest.approx(lift["ranker"].recall_10 - lift["baseline"].recall_10)


def test_lift_without_truth_is_zero(spark):
    lists = spark.createDataFrame([("e", 1, 1)], "event_id string, product_id long, rank int")
    events = spark.createDataFrame([("e", "test")], "event_id string, split string")
    truth = lists.select("event_id", "product_id").limit(0)
    rows = metrics.list_lift({"first": lists, "none": lists.limit(0)}, truth, events).collect()
    assert {r.list_name for r in rows} == {"first", "none"}
    assert all(v == 0 for r in rows for v in r[1:])


def test_backtest_scores_each_week_on_its_own(spark, tiny_dir):
    rows = QUERIES["rolling_week_backtest"](spark, tiny_dir).collect()
    first = next(r for r in rows if r.model_name == "personal_top_frequency" and r.target_week == 41)
    d = RetailData(spark, tiny_dir)
    known = {r[0] for r in d.train.select("household_id").distinct().collect()}
    truth: dict[int, set[int]] = {}
    for r in d.clean.filter("week = 41").collect():
        if r.household_id in known:
            truth.setdefault(r.household_id, set()).add(r.product_id)
    lists: dict[int, dict[int, int]] = {}
    for r in QUERIES["personal_top_frequency"](spark, tiny_dir, 20).collect():
        lists.setdefault(r.household_id, {})[r.rank] = r.product_id
    assert first.households == len(truth)
    for k in (10, 20):
        recall = ndcg = 0.0
        for user, bought in truth.items():
            hits = [i for i, p in lists.get(user, {}).items() if i <= k and p in bought]
            recall += len(hits) / len(bought)
            ndcg += sum(1 / math.log2(i + 1) for i in hits) / sum(
                1 / math.log2(i + 1) for i in range(1, min(k, len(bought)) + 1))
        assert first[f"recall_{k}"] == pytest.approx(recall / len(truth))
        assert first[f"ndcg_{k}"] == pytest.approx(ndcg / len(truth))
    valid = [r.recall_10 for r in rows if r.model_name == "tifu_knn" and r.split == "valid"]
    assert all(r.split_recall_10 == pytest.approx(sum(valid) / len(valid))
               for r in rows if r.model_name == "tifu_knn" and r.split == "valid")


def test_combining_without_the_model_repeats_the_heuristic(spark, odd_dir):
    """Setting 1 gives the heuristic all the weight, so it must score as the weighted ranker does."""
    d = CouponData(spark, odd_dir)
    rows = (d.features.filter("split = 'valid'")
            .withColumn("heuristic", rankers.weighted_score(rankers.STANDARD_WEIGHTS))
            .withColumn("model", F.col("cadence_signal")))
    table = tuning.combination_table(rows, d.truth, d.events.filter("split = 'valid'")).collect()
    assert sorted(r.setting for r in table) == list(range(1, 37))
    assert sorted(r.method == "blend" for r in table if r.chosen) == [False, True]
    alone = next(r for r in table if r.setting == 1)
    for r in QUERIES["event_metrics"](spark, odd_dir).filter("split = 'valid' AND k = 10").collect():
        assert (alone.recall_10, alone.ndcg_10) == pytest.approx((r.recall, r.ndcg))
