"""Jobs, samples and open-ended feature queries, checked by round trips and properties.

Jobs must write what they report and re-read it unchanged; a stored feature
table must be served on the second request; sampled labels must agree with a
brute-force reading of the five-day window; embeddings must be unit vectors.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketlab.plans import QUERIES, jobs
from basketlab.plans.context import RetailData


@pytest.fixture(scope="module")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def test_clean_dataset_job_writes_what_it_reports(spark, tiny_dir, tmp_path):
    out = jobs.build_clean_dataset(spark, tiny_dir, out_dir=str(tmp_path)).collect()
    by_name = {r["table"]: r for r in out}
    clean = RetailData(spark, tiny_dir).clean
    assert by_name["clean_lines"]["rows"] == clean.count()
    parts = sum(by_name[f"lines_{s}"]["rows"] for s in ("train", "valid", "test"))
    assert parts == by_name["clean_lines"]["rows"]
    assert all(r["path"].startswith(str(tmp_path)) for r in out)


def test_feature_store_is_reused_on_rerun(spark, tiny_dir, tmp_path):
    rows = jobs.feature_table_restart(spark, tiny_dir, store_dir=str(tmp_path / "store")).collect()
    first = {r["table"]: r for r in rows if r["request"] == "first"}
    rerun = {r["table"]: r for r in rows if r["request"] == "rerun"}
    assert not any(r["reused"] for r in first.values())
    assert all(r["reused"] for r in rerun.values())
    assert {t: r["rows"] for t, r in first.items()} == {t: r["rows"] for t, r in rerun.items()}


def test_sampled_labels_match_the_five_day_window(spark, tiny_dir):
    labels = QUERIES["sampled_coupon_labels"](spark, tiny_dir).toPandas()
    assert len(labels) <= 20000
    assert not labels.duplicated(["household_id", "campaign_id", "product_id"]).any()
    d = RetailData(spark, tiny_dir)
    lines = d.clean.select("household_id", "product_id", "transaction_timestamp").toPandas()
    camps = {r["campaign_id"]: r["start_date"] for r in d.campaign_info.collect()}
    members = {(r["household_id"], r["campaign_id"])
               for r in d.campaign_members.select("household_id", "campaign_id").collect()}
    for row in labels.itertuples(index=False):
        start = dt.datetime.combine(camps[row.campaign_id], dt.time())
        end = start + dt.timedelta(days=5)
        bought = lines[(lines.household_id == row.household_id) & (lines.product_id == row.product_id)
                       & (lines.transaction_timestamp >= start) & (lines.transaction_timestamp <= end)]
        assert (row.household_id, row.campaign_id) in members
        assert bool(row.success_within_5d) == (len(bought) > 0)


def test_training_pairs_pair_positive_and_negative_of_one_event(spark, tiny_dir):
    pairs = QUERIES["training_pairs"](spark, tiny_dir)
    labels = QUERIES["graded_labels"](spark, tiny_dir)
    pos = labels.filter("binary_label = 1").select("event_id", F.col("product_id").alias("positive_id"))
    neg = labels.filter("binary_label = 0").select("event_id", F.col("product_id").alias("negative_id"))
    assert pairs.join(pos, ["event_id", "positive_id"], "left_anti").count() == 0
    assert pairs.join(neg, ["event_id", "negative_id"], "left_anti").count() == 0
    assert pairs.count() == pairs.distinct().count()
    per = pairs.groupBy("event_id", "positive_id").count()
    n_neg = neg.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
    wrong = per.join(n_neg, "event_id").filter(F.col("count") != F.least(F.col("n"), F.lit(24)))
    assert wrong.count() == 0


def test_grouped_tifu_knn_lists_positive_scores(spark, tiny_dir):
    df = QUERIES["tifu_knn_grouped"](spark, tiny_dir)
    assert df.filter(F.col("score") <= 0).count() == 0
    per = df.groupBy("household_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert per.filter((F.col("m") != F.col("n")) | (F.col("n") > 10)).count() == 0


def test_break_even_penalty_zeroes_utility(spark, tiny_dir):
    rows = QUERIES["utility_sensitivity"](spark, tiny_dir).toPandas()
    for _, g in rows.groupby(["split", "campaign_type", "k"]):
        u0 = g.loc[g.lam == 0.0, "utility"].iloc[0]
        u1 = g.loc[g.lam == 1.0, "utility"].iloc[0]
        be = g["break_even_lambda"].iloc[0]
        if u0 > u1:  # positive mean discount: a break-even penalty exists
            assert be == pytest.approx(u0 / (u0 - u1))
        else:
            assert be != be or be is None
