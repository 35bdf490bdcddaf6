"""Hard negatives against all inner products, and the tree that bounds them."""

from __future__ import annotations

import math

import numpy as np
import pytest

from basketlab.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, size string, block string, positives string"


def plain(rows, anchors, positives=5, negatives=3):
    """Every score worked out, sorted and cut."""
    sound = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * x) for x in v])
            sound[i] = min(sound.get(i, row), row)
    out = []
    for a in anchors:
        if a not in sound:
            continue
        label, own = sound[a]
        scores = sorted((-sum(x * y for x, y in zip(own, v, strict=True)), i, other)
                        for i, (other, v) in sound.items() if i != a and len(v) == len(own))
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(-n, j) for n, j, other in scores if other != label and -50 * p <= -100 * n <= -95 * p]
            out += [(a, i, rank + 1, j, -p, n) for rank, (n, j) in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize(("shard", "block"), [(16384, 8192), (40, 9)])
def test_mined_rows_equal_all_inner_products(spark, monkeypatch, shard, block):
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 4))
    rows = [(i, [float(np.float32(x)) for x in (centres[i % 12] + draw.normal(size=4) * 0.1).round(2)], int(draw.integers(3)))
            for i in range(300)]
    rows += [(i, rows[0][1], i % 3) for i in range(300, 340)]  # copies of one vector under every label
    rows += [(340, None, 1), (345, [], 1), (350, [1.0, float("nan"), 0.0, 0.0], 1), (355, [None] * 4, 1), (360, [0.0] * 4, 1),
             (365, [1.0, 2.0], 0), (366, [1.0, 1.5], 0), (367, [1.0, 1.0], 2), (370, [1.0, 1.0, 1.0, 1.0], None),
             (None, [1.0] * 4, 0), rows[10], (15, [0.5] * 4, 2)]
    df = spark.createDataFrame([(*r, "a", None, "b") for r in rows], SCHEMA)
    got = hard_negatives.mine(df, df.filter("vec_id % 5 = 0"))
    want = plain(rows, range(0, 400, 5))
    assert len(want) > 300
    assert sorted(map(tuple, got.collect())) == want


def test_empty_table_and_single_label(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)], 7, "", "", "") for i in range(6)], SCHEMA)
    assert hard_negatives.mine(df, df).count() == 0
    assert hard_negatives.mine(df.limit(0), df.limit(0)).count() == 0


def test_near_anchors_spare_scores():
    """Rows far from what is asked for are left out by their ranges alone."""
    draw = np.random.default_rng(6)
    points = np.concatenate([draw.normal(size=(500, 8)) * 9 + 1000 * s for s in (1, -1)]).round()
    anchors = (draw.normal(size=(50, 8)) * 9 + 1000).round()
    parent, edge = hard_negatives.spanning_tree(anchors)
    order = hard_negatives.walk(parent)
    place = {point: n for n, (point, _, _) in enumerate(order)}
    import pandas as pd

    frame = pd.DataFrame([(n, place.get(parent[p], -1), edge[p], leaf, last) for n, (p, leaf, last) in enumerate(order)],
                         columns=["place", "parent", "edge", "leaf", "last"])
    vectors = anchors[[p for p, _, _ in order]]
    asked = []
    for i, at, scores in hard_negatives.scored(frame, vectors, points, lambda i, low, high: high >= 0):
        assert (scores == points[at] @ vectors[i]).all()
        assert set(np.flatnonzero(points @ vectors[i] >= 0)) <= set(at)
        asked.append(len(at))
    assert asked[0] == 1000 and asked[1:] == [500] * 49
