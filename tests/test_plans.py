"""Plan shape, determinism and selection rules.

Core queries must stay inside the JVM (no row-at-a-time Python UDF) and
never form a cartesian product; results must not depend on how the input is
partitioned; selection tables must pick the documented winner.
"""

from __future__ import annotations

import pytest
from basketlab.operators import cleaning, live_response
from basketlab.operators import next_basket as nb
from basketlab.plans import QUERIES
from basketlab.plans.context import RetailData
from basketlab.plans.tuning import best_keep
from basketlab.sources.tables import read_table


def test_only_repeated_lines_are_shuffled_whole(spark, small_dir):
    plan = cleaning.clean_transactions(read_table(spark, small_dir, "basket_lines"))
    others = plan._jdf.queryExecution().sparkPlan().toString().split("Union")[1].split("HashAggregate")[0]
    assert "Scan parquet" in others and "Exchange" not in others


def test_only_lines_that_share_basket_and_product_are_compared_for_copies(spark, small_dir):
    lines = read_table(spark, small_dir, "basket_lines")
    key = ["household_id", "basket_id", "product_id"]
    alone, rest = cleaning.maybe_repeated(lines, lines.count(), key)
    assert alone.count() + rest.count() == lines.count() and rest.count() < lines.count() / 2
    assert alone.count() == alone.select(*key).distinct().count()
    assert alone.join(rest, key, "left_semi").isEmpty()


def test_streamed_lines_are_not_dealt_by_product(spark, small_dir):
    d = RetailData(spark, small_dir)
    found = live_response.campaign_lines(d.basket_lines, d.campaign_info, d.coupon_products, d.campaign_members)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin [product_id" in plan and "SortMergeJoin [product_id" not in plan


def test_keys_that_share_a_mark_with_repeated_ones_stay_whole(spark, small_dir, monkeypatch):
    lines = read_table(spark, small_dir, "basket_lines")
    usual = cleaning.clean_transactions(lines)
    monkeypatch.setattr(cleaning, "MARKED_BITS", 64 * 3)
    crowded = cleaning.clean_transactions(lines)
    keys = cleaning.LINE_KEY + ["day", "quantity"]
    assert crowded.count() == usual.count() == usual.select(*cleaning.LINE_KEY).distinct().count()
    assert crowded.select(*keys).exceptAll(usual.select(*keys)).isEmpty()


def test_line_keys_are_dealt_over_enough_tasks_before_they_are_counted(spark, small_dir, monkeypatch):
    lines = read_table(spark, small_dir, "basket_lines")
    monkeypatch.setattr(cleaning, "KEYS_PER_TASK", 1000)
    plan = cleaning.clean_transactions(lines)._jdf.queryExecution().sparkPlan().toString()
    dealt = plan.split("Exchange hashpartitioning(_key")[1].split("REPARTITION_BY_NUM")[0]
    assert f" {lines.count() // 1000 + 1})" in dealt


def test_candidates_are_listed_and_ranked_without_a_shuffle(spark, small_dir):
    """A pool is some hundred times its exposure's row, so rows move before it is listed, not after."""
    plan = QUERIES["event_candidates"](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("Generate explode(array_distinct")[0].split("Initial Plan")[-1]


@pytest.mark.parametrize("name", ["minmax_by_event", "rank_fusion", "graded_labels", "training_pairs"])
def test_signals_of_candidates_are_used_where_they_were_listed(spark, small_dir, name):
    plan = QUERIES[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    above = plan.split("Generate explode(array_distinct")
    assert len(above) > 1 and "Exchange" not in above[0].split("Initial Plan")[-1]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    raw = read_table(spark, small_dir, "basket_lines")
    a = nb.personal_top_frequency(cleaning.train_lines(cleaning.clean_transactions(raw)), 10)
    b = nb.personal_top_frequency(cleaning.train_lines(cleaning.clean_transactions(
        raw.repartition(13, "product_id"))), 10)
    assert sorted(a.collect()) == sorted(b.collect())


def test_chosen_head_length_serves_the_places_shown(spark):
    """Recall and NDCG at the asked place count together; equal lists go to the longer head."""
    rows = [(10, .2, .3, .6, .4), (11, .2, .3, .5, .5), (13, .9, .31, .1, .1), (15, .1, .1, .3, .2)]
    table = spark.createDataFrame(rows, "keep int, recall_10 double, ndcg_10 double, recall_20 double, ndcg_20 double")
    chosen = {n: [r.keep for r in best_keep(table, n).filter("chosen").collect()] for n in (10, 20)}
    assert chosen == {10: [13], 20: [11]}


def test_all_queries_take_spark_and_folder():
    import inspect

    for name, fn in QUERIES.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"], name
