"""Vector search against all inner products, and archives read back from the ZIP files written."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import random
import zipfile

import numpy as np
import pytest

from basketlab.llm import vector_search, web_archive


def plain_nearest(rows, asked, k):
    sound = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in asked:
        if q in sound:
            scores = sorted((-sum(a * b for a, b in zip(sound[q], v, strict=True)), i) for i, v in sound.items()
                            if i != q and len(v) == len(sound[q]))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return out


@pytest.mark.parametrize(("shard", "block", "leaf"), [(8192, 2048, 256), (60, 7, 8)])
def test_nearest_equals_all_inner_products(spark, monkeypatch, shard, block, leaf):
    for name, value in (("SHARD", shard), ("BLOCK", block), ("LEAF", leaf)):
        monkeypatch.setattr(vector_search, name, value)
    draw = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in draw.normal(size=5).round(1)]) for i in range(400)]
    rows += [(400, None), (405, []), (410, [1.0, float("nan"), 0.0, 0.0, 0.0]), (415, [None, 1.0, 1.0, 1.0, 1.0]),
             (420, [float("inf")] * 5), (425, [1.0, 2.0]), (430, [3.0, 1.0]), (435, [0.0] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest(df, df.filter("vec_id % 5 = 0"), 6)
    assert sorted(map(tuple, got.collect())) == plain_nearest(rows, range(0, 440, 5), 6)
    assert vector_search.nearest(df.limit(0), df.limit(0), 6).count() == 0


def test_archives_give_back_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "READ_BYTES", 300)
    draw = random.Random(4)
    html = ["<p>é</p>", "", None, "x" * 50_000] + ["".join(draw.choices("<>ab\r\n é", k=200)) for _ in range(60)]
    rows = [(i, f"http://h.example/{i} a\nb", html[draw.randrange(len(html))], "z") for i in range(300)] + [(301, None, "x", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, sha1 string").repartition(3)
    archives = web_archive.write_archives(pages, str(tmp_path))
    got = {r.page_id: r for r in web_archive.read_archives(archives).collect()}
    first: dict[bytes, int] = {}
    for i, _, text, _ in rows:
        data = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].sound) == (
            len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), True)
        one = first.setdefault(data, i)
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if one == i else ("revisit", one))
    assert len(got) == len(rows)
    for a in archives.collect():
        assert zipfile.ZipFile(a.path).testzip() is None
    small = web_archive.write_archives(pages, str(tmp_path), least_bytes=10**6)
    assert {r.record_type for r in web_archive.read_archives(small).collect()} == {"response"}
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), str(tmp_path))).count() == 0


def test_full_archives_are_followed_by_more(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", f"page {i}") for i in range(90)],
                                  "page_id long, url string, html string").repartition(2)
    archives = web_archive.write_archives(pages, str(tmp_path), archive_bytes=900)
    assert archives.count() > 10 and {r.records for r in archives.collect()} != {1}
    assert sorted(r.page_id for r in web_archive.read_archives(archives).collect()) == list(range(90))


def test_zip64_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as packed:
        for name in ("one", "two", "three"):
            packed.writestr(name, name * 20)
        packed.writestr("squeezed", "x" * 99, zipfile.ZIP_DEFLATED)
        packed.comment = b"a note at the end"
    raw = out.getvalue()
    found = web_archive.members(io.BytesIO(raw), len(raw))
    assert {n: raw[s:s + k].decode() for n, (s, k) in found.items()} == {n: n * 20 for n in ("one", "two", "three")}
    with pytest.raises(ValueError, match="not a ZIP"):
        web_archive.members(io.BytesIO(b"x" * 200), 200)
