"""Choosing among boosted rankers, averaging the best, and comparing objectives, with few trees."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from basketlab.plans import context, rankers


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setattr(rankers, "SETTINGS", [replace(c, trees=c.trees // 60) for c in rankers.SETTINGS])
    monkeypatch.setattr(rankers, "OBJECTIVES", [(replace(c, trees=c.trees // 60), only) for c, only in rankers.OBJECTIVES])


def test_choice_is_the_simplest_of_the_best(spark, tiny, tmp_path):
    context.release(spark)
    spark.conf.set("basketlab.output.dir", str(tmp_path))
    try:
        rows = rankers.ranker_selection(spark, tiny).orderBy("setting").collect()
        ensemble = rankers.ranker_ensemble(spark, tiny)
    finally:
        spark.conf.unset("basketlab.output.dir")
    best = max(r.recall_20 for r in rows)
    close = [r for r in rows if r.recall_20 >= best - 0.001 - 1e-12]
    assert [r.setting for r in rows if r.chosen] == [min(close, key=lambda r: (r.depth, r.trees, r.learning_rate)).setting]
    order = sorted(rows, key=lambda r: (-r.recall_20, -r.ndcg_10, -r.recall_10, r.depth, r.trees, r.learning_rate))
    assert [r.place for r in order] == list(range(1, 7))

    lists = spark.read.parquet(f"{tmp_path}/ranker_selection-*/test_lists")
    d = rankers.RankerData(spark, tiny)
    candidates = d.features.filter(F.col("split") == "test").select("event_id", "product_id")
    for df in (lists, ensemble):
        each = df.groupBy("event_id").agg(F.count("*").alias("n"), F.max("rank").alias("last"),
                                          F.countDistinct("product_id").alias("different"))
        want = candidates.groupBy("event_id").agg(F.least(F.lit(20), F.count("*")).alias("n"))
        assert sorted(map(tuple, each.collect())) == sorted((r.event_id, r.n, r.n, r.n) for r in want.collect())
        assert df.join(candidates, ["event_id", "product_id"], "left_anti").isEmpty()
    low, high = ensemble.agg(F.min("score"), F.max("score")).first()
    assert 0 <= low <= high <= 1
    shares = spark.read.parquet(f"{tmp_path}/ranker_ensemble-*/feature_importance").agg(F.sum("importance")).first()[0]
    assert shares == pytest.approx(1.0) or shares == 0.0


def test_objectives_have_a_row_each(spark, tiny):
    rows = rankers.ranker_objectives(spark, tiny).orderBy("setting").collect()
    assert [(r.objective, r.positive_only) for r in rows] == [
        ("pairwise", False), ("pairwise", False), ("map", False), ("map", False), ("ndcg", True), ("ndcg", True), ("pairwise", True)]
    assert all(0 <= r.recall_10 <= r.recall_20 <= 1 for r in rows)
