"""Language, fingerprints, near-duplicates, packing and sub-word encoding against plain versions."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from basketlab.llm import language_id, piece_encoding, sequence_packing, simhash, text_fingerprint
from basketlab.llm.components import components

WORDS = "the of and to in is that it was for on are with as his they be at one have this from".split()
FRENCH = "le la les des une est dans pour que qui sur avec pas plus vous nous leur être été où".split()
ODD = [None, "", " ", "x", "\n\n a\n", "12 34", "日本語 テキスト", "a" * 5000, "é   b", "▁ ▁x  y", "same text here", "same text here"]


def sentences(seed: int, n: int, words=WORDS) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(words, k=draw.randint(3, 60))) + "." for _ in range(n)]


def frame(spark, texts, **more):
    """Rows numbered from 0, with a column that bears the name of an output."""
    return spark.createDataFrame([(i, t, "s" if i % 3 else "t", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n long")


def test_languages_of_held_out_texts(spark):
    rows = [(t, "en") for t in sentences(1, 200)] + [(t, "fr") for t in sentences(2, 200, FRENCH)] + [("x", None), (None, "en")]
    profiles = language_id.train_profiles(spark.createDataFrame(rows, "text string, lang string"))
    new = sentences(3, 100) + sentences(4, 100, FRENCH)
    got = [r.language for r in language_id.identify(frame(spark, new), profiles).orderBy("doc_id").collect()]
    right = sum(g.lang == ("en" if i < 100 else "fr") for i, g in enumerate(got))
    assert right >= 198 and all(0 <= g.score <= 1 for g in got)
    odd = {r.text: r.language for r in language_id.identify(frame(spark, ODD), profiles).collect()}
    assert all(odd[t].lang == "und" and odd[t].score == 0 for t in (None, "", " ", "12 34"))
    assert odd["x"].lang in ("en", "fr")


def test_documents_without_any_label_stay(spark):
    docs = frame(spark, ODD).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [i for i, t in enumerate(ODD) if any(c.isalpha() for c in t or "")]
    assert {r.lang for r in kept} == {None}


def plain_fingerprint(text: str) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\n", " ").replace("\t", " ").split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_bits():
    for text in [t for t in ODD if t] + sentences(5, 50):
        assert simhash.fingerprint(text, 3) & (1 << 64) - 1 == plain_fingerprint(text)


def plain_groups(prints: list[int], most: int) -> list[int]:
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= most:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("heavy", [50_000, 20])
def test_links_join_the_same_groups_as_all_pairs(spark, monkeypatch, heavy):
    monkeypatch.setattr(simhash, "HEAVY", heavy)
    monkeypatch.setattr(simhash, "FRONTIER", 5000)
    draw = random.Random(7)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        start = draw.getrandbits(64)
        for _ in range(draw.choice([1, 3, 30])):
            prints.add(start)
            for _ in range(draw.randint(1, 5)):
                start ^= 1 << draw.randrange(64)
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    want = plain_groups([p & (1 << 64) - 1 for p in prints], 3)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), 3)
    assert links.count() <= 4 * 5 * len(prints)
    root = {r.node: r.root for r in components(links).collect()}
    assert [root.get(p, p) for p in prints] == [prints[w] for w in want]


def test_near_duplicates_and_keeping_one(spark):
    long = " ".join(sentences(8, 60))
    texts = [*ODD, long, long + " end", long.upper()]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(frame(spark, texts), 3, 3).collect()}
    prints = [plain_fingerprint(t or "") for t in texts]
    assert [got[i] for i in range(len(texts))] == plain_groups(prints, 3)
    docs = frame(spark, texts)
    kept = simhash.keep_one(docs.union(docs), 3, 3)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))
    assert simhash.keep_one(docs.limit(0), 3, 3).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, 500 + i) for i in range(1, 90)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{500 + i: 500 for i in range(90)}}


def test_text_fingerprints_are_order_free_and_additive(spark):
    one, two = "\n".join(sentences(9, 12)), "\n".join(sentences(10, 12))
    turned = "\n".join(reversed(one.split("\n")))
    df = spark.createDataFrame([(one, two, turned)], "one string, two string, turned string")
    fp = text_fingerprint.fingerprint
    a, b = fp(F.col("one")), fp(F.col("two"))
    both = fp(F.concat_ws("\n", "one", "two"))
    near = fp(F.concat_ws("\n", "one", F.substring("two", 1, 40)))
    row = df.select(a.alias("a"), b.alias("b"), fp(F.col("turned")).alias("turned"), both.alias("both"), near.alias("near")).select(
        "*", text_fingerprint.combine(F.col("a"), F.col("b")).alias("sum"),
        text_fingerprint.combine(F.col("both"), F.col("b"), remove=True).alias("rest"),
        text_fingerprint.likeness(F.col("a"), F.col("near")).alias("high"),
        text_fingerprint.likeness(F.col("a"), F.col("b")).alias("low")).first()
    assert row.a == row.turned == row.rest != row.b and row.sum == row.both
    assert row.high > 0.8 > 0.4 > row.low


def test_likeness_of_repeated_lines_and_long_texts(spark):
    many = lambda name, n, times=1: "\n".join(f"{name} {i}" for i in range(n) for _ in range(times))
    pairs = [(many("a", 1, 1000), many("b", 3), 0, 0.05), (many("a", 50, 20), many("b", 50, 20), 0, 0.5),
             (many("a", 1, 1000), many("a", 1, 500), 0.6, 0.7), (many("a", 200_000), many("b", 3), 0, 0.05),
             (many("a", 100_000), many("b", 100_000), 0, 0.5), (many("a", 100_000), many("a", 100_010), 0.999, 1)]
    df = spark.createDataFrame([(i, *p[:2]) for i, p in enumerate(pairs)], "i int, a string, b string").select(
        "i", *[text_fingerprint.fingerprint(F.col(c)).alias(c) for c in "ab"])
    got = [r.near for r in df.withColumn("near", text_fingerprint.likeness(F.col("a"), F.col("b"))).orderBy("i").collect()]
    assert all(low <= near <= high for near, (_, _, low, high) in zip(got, pairs, strict=True)), got


@pytest.fixture(scope="session")
def vocabularies() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_token_ids_equal_the_tokenizer_library(vocabularies):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    own = sequence_packing.word_ids(os.path.join(vocabularies, "byte_bpe_50k.tiktoken"))
    draw = random.Random(2)
    parts = ["a", " ", "\n", "don't", "é", "12", "\t", ".", "　", " x", "\0", "<|endoftext|>"]
    texts = [t or "" for t in ODD] + ["".join(draw.choices(parts, k=12))
                                     for _ in range(3000)]
    for text in texts + sentences(12, 50):
        assert np.frombuffer(own.encode(text), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_holds_every_token_once_and_keeps_the_mixture(spark, vocabularies):
    ranks = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    texts = ODD + [" ".join(sentences(i, 15)) for i in range(150)]
    docs = frame(spark, texts).repartition(3)
    rows = sequence_packing.pack(docs.union(docs.limit(1)), ranks, length=256, chunk=64).collect()
    own, ids = sequence_packing.word_ids(ranks), {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.length * 4 == len(r.ids) and r.length > 0
        ids.setdefault(r.doc_id, []).append(r)
    twice = [i for i, parts in ids.items() if sum(p.length for p in parts) == 2 * parts[0].doc_tokens]
    assert len(twice) == 1
    for i, parts in ids.items():
        if i not in twice:
            want = np.frombuffer(own.encode(texts[i] or ""), "<u2").tolist() + [1]
            assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == want
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.doc_id % 3 == 0))
    assert sorted(sequences) == list(range(len(sequences)))
    share = sum(r.length for r in rows if r.doc_id % 3 == 0) / sum(r.length for r in rows)
    got = 0.0
    for s in range(len(sequences)):
        at = 0
        for offset, length, first in sorted(sequences[s]):
            assert offset == at
            at += length
            got += length * first
        assert at == 256 or s == len(sequences) - 1
        assert abs(got - share * (256 * s + at)) <= 256  # never more than a few chunks from the target
    assert sequence_packing.pack(docs.limit(0), ranks).count() == 0


def test_packing_to_given_shares(spark, vocabularies):
    ranks = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(i, "word " * 99, "ab"[i % 2]) for i in range(400)], "doc_id long, text string, source string")
    rows = sequence_packing.pack(docs, ranks, length=500, chunk=50, shares={"a": 0.4, "b": 0.1}).collect()
    total = sum(r.length for r in rows)
    assert total == 2 * sum(r.length for r in rows if r.doc_id % 2)
    early = [r for r in rows if r.sequence_id < total // 500 // 2]
    assert abs(sum(r.length for r in early if r.doc_id % 2 == 0) / sum(r.length for r in early) - 0.8) < 0.02
    assert {r.doc_id % 2 for r in rows if r.sequence_id > total // 500 * 0.7} == {1}  # the other source has run out


def test_pieces_equal_the_library(spark, vocabularies, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    library, own = SentencePieceProcessor(model_file=path), piece_encoding.piece_model(path)
    draw = random.Random(1)
    texts = [t or "" for t in ODD] + [" " * 47, "a" + " " * 31 + "b", "<s> </s> <0x0A>", "😀 😀😀"]
    texts += ["".join(draw.choices("ab \n▁é日😀the  ing.-'\t0123", k=draw.randint(1, 60))) for _ in range(5000)]
    for text in texts:
        ids = np.frombuffer(own.encode(text), "<i4").tolist()
        assert ids == library.encode(text), repr(text)
    monkeypatch.setattr(piece_encoding, "DECODED", 500)
    lists = [library.encode(text) for text in texts] + [None, []]
    assert own.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [library.decode(x or []) for x in lists]
    for word in {w for t in texts for w in t.split(" ") if w}:
        assert own.pieces(word) == own.merge(word)
    out = piece_encoding.encode(frame(spark, ODD), path).withColumn("back", piece_encoding.decode(F.col("ids"), path))
    assert {r.doc_id: r.back for r in out.collect()} == {i: (t or "").replace("▁", " ") for i, t in enumerate(ODD)}


def test_edited_digest_is_of_utf8(spark):
    row = spark.createDataFrame([("éa日x",)], "t string").select(F.sha2("t", 256)).first()
    assert row[0] == hashlib.sha256("éa日x".encode()).hexdigest()
