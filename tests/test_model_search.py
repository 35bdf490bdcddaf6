"""The comparison of next-basket settings, and user CF with a power of the similarity."""

from __future__ import annotations

import os

import numpy as np
import pytest

from basketlab.operators import metrics
from basketlab.operators import next_basket as nb
from basketlab.plans import next_basket
from basketlab.plans.context import RetailData
from basketlab.session import materialize


def lines(spark, seed=4):
    draw = np.random.default_rng(seed)
    rows = {(int(h), int(h * 10 + b), int(b), int(min(draw.zipf(1.3), 30))) for h in range(40) for b in range(int(h % 4) + 1)
            for _ in range(6)}
    return spark.createDataFrame(sorted(rows), "household_id long, basket_id long, week int, product_id long"), sorted(rows)


def test_settings_score_as_their_models_do(spark, data_root, tmp_path, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    quick = [(name, given | {"epochs": 1} if name == "bpr" else given) for name, given in next_basket.FAMILIES]
    monkeypatch.setattr(next_basket, "FAMILIES", quick)
    spark.conf.set("basketlab.output.dir", str(tmp_path))
    try:
        rows = {r.setting: r for r in next_basket.candidate_model_search(spark, folder).collect()}
    finally:
        spark.conf.unset("basketlab.output.dir")
    d = RetailData(spark, folder)
    for setting, lists in ((2, nb.tifu_knn(nb.decayed_frequency(d.train), 20)), (8, nb.upcf(d.train, 20))):
        for r in metrics.recall_at_k(materialize(lists), nb.evaluation_population(d.clean)).collect():
            assert rows[setting][f"recall_{r.k}"] == pytest.approx(r.recall, abs=1e-9)
    assert len(rows) == 12 and sorted(r.model_name for r in rows.values() if r.chosen) == ["als", "bpr", "tifu_knn", "upcf"]
    lists = spark.read.parquet(f"{tmp_path}/candidate_model_search-*/lists")
    assert {r.setting for r in lists.select("setting").distinct().collect()} == {n for n, r in rows.items() if r.chosen}
