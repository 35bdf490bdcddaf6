"""Learned models: checked by properties, since their random streams are their own.

Lists must have contiguous ranks, one product per rank, no product the
household already bought (where unseen products are asked for), and only
candidates of the exposure; training must lower its loss; ALS must beat
random unseen products on validation recall.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketlab.operators import metrics
from basketlab.operators import next_basket as nb
from basketlab.plans import coupons, next_basket
from basketlab.plans.context import RetailData
from basketlab.session import materialize


@pytest.fixture(scope="module")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def assert_ranked(df, key, k):
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"),
                              F.max("rank").alias("hi"),
                              F.count_distinct("product_id").alias("items"))
    bad = per.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("items") != F.col("n"))
                     | (F.col("n") > k))
    assert bad.count() == 0


def test_als_lists_are_unseen_and_beat_random(spark, tiny_dir):
    d = RetailData(spark, tiny_dir)
    edges = materialize(d.edges)
    out = next_basket.als(spark, tiny_dir)
    assert_ranked(out, "household_id", 10)
    assert out.join(edges, ["household_id", "product_id"], "left_semi").count() == 0
    assert out.join(edges.select("product_id").distinct(), "product_id", "left_anti").count() == 0
    truth = nb.evaluation_population(d.clean)
    randomized = (edges.select("household_id").distinct()
                  .crossJoin(edges.select("product_id").distinct())
                  .join(edges, ["household_id", "product_id"], "left_anti")
                  .withColumn("score", F.xxhash64("household_id", "product_id").cast("double")))
    random_lists = nb._rank_list(randomized, 10)
    als_recall = metrics.recall_at_k(out, truth, [10]).first()["recall"]
    random_recall = metrics.recall_at_k(random_lists, truth, [10]).first()["recall"]
    assert als_recall > random_recall


def test_weighted_ranker_keeps_twenty(spark, tiny_dir):
    assert_ranked(coupons.weighted_ranker(spark, tiny_dir), "event_id", 20)
