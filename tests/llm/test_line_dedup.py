"""Line removal against a plain count of all lines, also after documents were added and removed."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from basketlab.llm import line_dedup

SCHEMA = "doc_id long, text string, line string, lines int, docs string"


def plain(docs, least=3, shortest=20):
    """{doc_id: (lines, dropped lines, text left)} by counting every line."""
    def key(line):
        bare = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
        return re.sub("[A-Z]", lambda m: m[0].lower(), bare)

    holders = defaultdict(set)
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= shortest:
                holders[key(line)].add(doc)
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        left = [x for x in lines if len(holders.get(key(x), ())) < least or doc == max(holders[key(x)])]
        out[doc] = len(lines), len(lines) - len(left), "\n".join(left)
    return out


def some_docs(draw, ids):
    common = [f"{'Ä ' * (i % 12)}This line number {i} is shared" for i in range(40)] + ["short", "", " ", "É" * 19, "É" * 20]
    white = ["", " ", "\t", "\r", "\x0b", "\x0c", "\xa0", "\x85"]
    def line():
        text = draw.choice(common) if draw.random() < 0.7 else f"a line of its own {draw.random()}"
        return draw.choice(white) + (text.upper() if draw.random() < 0.3 else text) + draw.choice(white)
    return {i: "\n".join(line() for _ in range(draw.randrange(12))) for i in ids}


def frame(spark, docs):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in docs.items()], SCHEMA)


def result(spark, docs, index):
    rows = line_dedup.without_repeats(frame(spark, docs), index).collect()
    return {r.doc_id: tuple(r.deduplicated) for r in rows}


@pytest.mark.parametrize("filter_bytes", [64 << 20, 0])
def test_lines_equal_plain_counts_after_adding_and_removing(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 40)
    draw = random.Random(1)
    first, more = some_docs(draw, range(40)), some_docs(draw, range(40, 90))
    first[7] = None
    index = line_dedup.build(frame(spark, first))
    want = plain(first)
    assert result(spark, first, index) == want and any(n for _, n, _ in want.values())
    both = line_dedup.add(index, frame(spark, more))
    assert result(spark, first | more, both) == plain(first | more)
    back = line_dedup.remove(both, frame(spark, more))
    assert result(spark, first, back) == want
    assert sorted(back.counts.collect()) == sorted(index.counts.collect())
    fewer = {i: t for i, t in (first | more).items() if i % 3}
    rest = line_dedup.remove(both, frame(spark, {i: "" for i in range(0, 90, 3)}))
    assert result(spark, fewer, rest) == plain(fewer)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    line = "the very same line in every text"
    rows = [(1, line, "", 0, ""), (1, line, "", 0, ""), (2, line, "", 0, ""), (None, line, "", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = line_dedup.without_repeats(docs, line_dedup.build(docs)).collect()
    assert [r.deduplicated.n_dropped for r in got] == [0] * 4  # two documents only
    got = line_dedup.without_repeats(docs, line_dedup.build(docs, least=2)).collect()
    assert sorted((r.doc_id or 0, r.deduplicated.n_dropped, r.deduplicated.text) for r in got) == [
        (0, 0, line), (1, 1, ""), (1, 1, ""), (2, 0, line)]
    empty = line_dedup.build(docs.limit(0))
    assert line_dedup.without_repeats(docs.limit(0), empty).count() == 0
    assert line_dedup.without_repeats(docs, line_dedup.add(empty, docs)).columns == [*docs.columns, "deduplicated"]


def test_filter_forgets_what_is_taken_out():
    draw = np.random.default_rng(2)
    a, b, other = (draw.integers(0, 1 << 63, (n, 2), dtype=np.uint64) for n in (3000, 3000, 100_000))
    none = np.zeros((0, 2), np.uint64)
    only_a = line_dedup.updated(np.zeros((2048, 4), "<u2"), a, none)
    both = line_dedup.updated(only_a, b, none)
    has = line_dedup.Filters({0: both.tobytes()}, 1)
    assert has(a).all() and has(b).all() and has(other).mean() < 0.001
    back = line_dedup.updated(both, none, b)
    assert (np.sort(back[back > 0]) == np.sort(only_a[only_a > 0])).all()
    assert line_dedup.Filters({0: back.tobytes()}, 1)(a).all() and line_dedup.Filters({0: back.tobytes()}, 1)(b).mean() < 0.01
    full = line_dedup.updated(np.zeros((256, 4), "<u2"), a, none)
    assert len(full) == 0 and line_dedup.Filters({0: full.tobytes()}, 1)(other).all()
