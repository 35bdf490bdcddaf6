"""Personal data, credentials and licences against plain patterns, and what the checks and decoders add."""

from __future__ import annotations

import base64
import gzip
import random
import re
import time

import pytest

from basketlab.llm import license_scan, personal_data, secret_scan
from basketlab.llm.spans import basic_digest, joined

# Made up for these tests: no address, number or credential below belongs to anyone.
BITS = ["a.b", "@", "x@y.de", " ", "-", "+49 ", "(030) ", "4111 1111 1111 1111", "12", ".", "255.1.2.3", "300.1.1.1",
        "token", "=", ": ", '"', "password", "API_key", "deadbeef" * 4, "AKIA" + "B7" * 6, "abcdefgh", "é", "日", "\n", "_"]


def texts(n: int = 4000) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices(BITS, k=draw.randint(1, 25))) for _ in range(n)] + ["", "@" * 3000, "a" * 5000, "1" * 5000]


def plain(text: str, patterns: dict) -> list[tuple[str, int, int]]:
    found = [(k, *m.span()) for k, (p, good) in patterns.items() for m in re.finditer(p, text) if good(m)]
    return sorted(found, key=lambda s: (s[1], list(patterns).index(s[0])))


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else (2 * int(d) - 9 if int(d) > 4 else 2 * int(d))
               for i, d in enumerate(reversed(digits))) % 10 == 0


def only_digits(m) -> str:
    return re.sub("[^0-9]", "", m[0])


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(only_digits(m)) <= 19 and luhn(only_digits(m))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(only_digits(m)) <= 15)}
SECRETS = {
    "assign": (r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
               lambda m: len(m[1]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)}


@pytest.mark.parametrize(("module", "patterns"), [(personal_data, PERSONAL), (secret_scan, SECRETS)])
def test_basic_spans_equal_the_plain_patterns(module, patterns):
    for text in texts():
        if text == "@" * 3000:
            assert module.find(text) == []
            continue
        assert [s[:3] for s in module.find(text) if s[4]] == plain(text, patterns), text


def test_checksums_and_context():
    account = "pay to DE89 3704 0044 0532 0130 00 THANKS"  # a standard's printed example
    assert [s[:3] for s in personal_data.find(account) if not s[4]] == [("iban", 7, 34)]
    assert not personal_data.find(account.replace("89", "88"))
    near, far = personal_data.find("call me: +1 202 555 0147")[0], personal_data.find("order +1 202 555 0147")[0]
    assert near[3] > far[3]
    assert [s[0] for s in personal_data.find("my social security number 078-05-1120")] == ["national"]
    assert personal_data.find("part 078-05-1120") == []


@pytest.mark.parametrize("account", [  # printed examples of the account number's format
    "UA213223130000026007233566001", "BR1800360305000010009795493C1", "KZ86125KZT5004100100", "GE29NB0000000101904917",
    "PK36SCBL0000001123456702", "RS35260005601001611379"])
def test_account_numbers_of_further_countries(account):
    assert ("iban", 3, 3 + len(account)) in [s[:3] for s in personal_data.find(f"to {account}.")]


def wrap(kind: str, text: str) -> str:
    raw = text.encode()
    return {"url": "".join(f"%{b:02x}" for b in raw), "unicode": "".join(f"\\u{ord(c):04x}" for c in text),
            "base64": base64.b64encode(raw).decode(), "gzip": base64.b64encode(gzip.compress(raw)).decode(),
            "twice": base64.b64encode(gzip.compress(gzip.compress(raw))).decode(),
            "reference": "".join(f"&#{ord(c)};" for c in text)}[kind]


@pytest.mark.parametrize("layers", [["url"], ["unicode"], ["reference"], ["base64"], ["gzip"], ["twice"],
                                    ["base64", "url"], ["gzip", "base64", "url"], ["unicode", "base64", "gzip"]])
def test_wrapped_credentials_are_found_in_place(layers):
    inner = "password: hunter2hunter2"
    for kind in layers:
        inner = wrap(kind, inner)
    text = f"é before {inner} after"
    spans = [s for s in secret_scan.find(text) if s[0] == "assign"]
    assert spans and all(9 <= s[1] < s[2] <= 9 + len(inner) and not s[4] for s in spans)
    assert "hunter" not in secret_scan.mask(text, spans) and secret_scan.mask(text, spans).endswith("after")


@pytest.mark.parametrize("text", [
    r'{"password": "\u0068unter2abc", "n": 1}', r'{"pass\u0077ord" : "hunter2abc", "n": 1}', "x&#32;password: hunter%32abc, n",
    "password = %2525252568unter2abc, n"])
def test_escapes_leave_a_value_with_its_name(text):
    masked = secret_scan.mask(text, secret_scan.find(text))
    assert "unter" not in masked and "[secret]" in masked and masked[-1] == text[-1] and "n" in masked[-7:]


def test_wrapped_base64_and_further_gzip_members():
    noise = random.Random(6).randbytes(300).hex(" ")
    secret = f"{noise[:50]} password: hunter2hunter2 {noise}"
    for raw in (secret.encode(), gzip.compress(secret.encode()), gzip.compress(noise.encode()) + gzip.compress(secret.encode())):
        for ending in ("\n", "\r\n", "\\n"):
            block = base64.encodebytes(raw).decode().strip().replace("\n", ending)
            text = f"before\n{block}\nafter it"
            spans = secret_scan.find(text)
            assert "assign" in {s[0] for s in spans}
            assert all(7 <= s[1] < s[2] <= 7 + len(block) for s in spans)
    assert [s[1:3] for s in secret_scan.find("x " + wrap("base64", "token=abcdefgh"))] == [(2, 22)]


def test_large_packed_data_and_clean_encoded_text():
    zeros = base64.b64encode(gzip.compress(b"0 " * 9_000_000 + b"secret=abcdefghij")).decode()
    assert [s[0] for s in secret_scan.find(zeros)] == ["assign"]
    assert secret_scan.find("see " + wrap("base64", "nothing to see in this sentence at all")) == []


def test_no_layer_is_lost_for_its_size_or_kind():
    """All secrets and their surroundings are made up."""
    secret, draw = "the password: hunter2hunter2 ends", random.Random(9)
    noise = draw.randbytes(9000)
    inner = base64.b64encode(secret.encode() + noise)
    for padding in (1000, secret_scan.PIECE - 4000, secret_scan.PIECE - 20):
        packed = base64.b64encode(gzip.compress(b" " * padding + inner + b" " * 5000)).decode()
        assert "assign" in {s[0] for s in secret_scan.find(packed)}, padding
    for layer in (noise + secret.encode(), secret.encode("utf-16"), secret.encode("utf-16-be"), b"\1" * 5000 + secret.encode()):
        assert "assign" in {s[0] for s in secret_scan.find("x " + base64.b64encode(layer).decode())}


def test_time_grows_with_the_length_alone():
    start = time.process_time()
    assert not [s for s in personal_data.find("7" * 1_000_000) if s[0] == "ip"]
    tags = "SPDX-License-Identifier: MIT\nand more words here\n" * 20_000
    assert license_scan.scan(tags)[5] == ["mit"]
    assert time.process_time() - start < 60


def test_span_columns(spark):
    rows = [(1, "mail a@b.co", "x"), (2, None, "x"), (3, "", "x"), (1, "mail a@b.co", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal_data string")
    got = personal_data.find_personal_data(docs)
    out = got.select("doc_id", joined(got.personal_data).alias("s"), basic_digest(got.personal_data).alias("d")).collect()
    assert sorted((r.doc_id, r.s) for r in out) == [(1, "email:5:11"), (1, "email:5:11"), (2, ""), (3, "")]
    masked = secret_scan.mask_secrets(spark.createDataFrame([(1, "token=abcdefgh1 x"), (2, None)], "doc_id long, text string"))
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["[secret] x", None]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_licence_phrases_equal_word_by_word_search():
    draw = random.Random(3)
    parts = ["GNU", "General", "public", "license", "apache", "Apache", "cc", "by", "MIT", "é", "-", "\n", ", ", " ", "mit"]
    for _ in range(3000):
        text = " ".join(draw.choices(parts, k=draw.randint(1, 40)))
        lower = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        want = [(i, label) for phrase, label in license_scan.BASE_PHRASES.items() for i in range(len(lower))
                if lower[i:i + len(phrase.split())] == phrase.split()]
        got = license_scan.scan(text)
        assert got[:5] == (len(lower), len(want), min(want)[0] if want else None, max(want)[0] if want else None,
                           sorted({w[1] for w in want}))


@pytest.mark.parametrize(("expression", "names", "is_open"), [
    ("MIT", {"mit"}, True), ("(MIT OR GPL-2.0-only) AND Apache-2.0", {"mit", "gpl", "apache"}, True),
    ("MIT OR GPL-3.0-or-later AND GPL-2.0", {"mit", "gpl"}, True), ("MIT AND GPL-2.0+ WITH Classpath-exception-2.0", {"mit", "gpl"}, False),
    ("CC-BY-4.0 further words", {"cc-by"}, True), ("", set(), None), ("((BSD-3-Clause", {"bsd"}, True), ("MIT OR", {"mit"}, True),
    (") MIT", set(), None), ("MIT OR (", {"mit"}, True), ("GPL-2.0 AND (MIT OR ((", {"gpl", "mit"}, False), ("((", set(), None),
    ("MIT OR (\n// GPL-2.0-only AND\n// ISC)\nint main", {"mit", "gpl", "isc"}, True),
    ("GPL-2.0-only AND\r\n * Apache-2.0\r\n */ int main", {"gpl", "apache"}, False), ("MIT OR */ int main", {"mit"}, True),
    ("(GPL-2.0-only\n# OR MIT)", {"gpl", "mit"}, True), ("GPL-2.0-only\n# OR MIT\nor else", {"gpl", "mit"}, True),
    ("GPL-2.0-only OR \"\n  \"MIT\"", {"gpl", "mit"}, True), ("GPL-2.0-only OR */\n/* MIT */", {"gpl", "mit"}, True),
    ("MIT\nISC", {"mit"}, True), ("MIT OR\n*/", {"mit"}, True), ("\nMIT", set(), None)])
def test_licence_expressions(expression, names, is_open):
    assert license_scan.evaluate(expression) == (names, is_open)


def test_licence_tag_with_a_wrapped_expression():
    text = "/* SPDX-License-Identifier: GPL-2.0-only OR (\n *   MIT AND ISC)\n */\nint main;"
    assert license_scan.scan(text)[5:7] == (["gpl", "isc", "mit"], True)
    assert license_scan.scan("SPDX-License-Identifier: MIT OR (")[5:7] == (["mit"], True)


def test_licence_tag_in_a_text(spark):
    text = "// SPDX-License-Identifier: GPL-2.0-only OR MIT\nint main; Apache License"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, two = license_scan.find_licenses(docs).orderBy("doc_id").select("licenses.*").collect()
    assert (one.labels, one.base_labels, one.open, one.n_base) == (["apache", "gpl", "mit"], ["apache"], True, 1)
    assert (two.n_words, two.n_base, two.first_word, two.labels, two.score) == (0, 0, None, [], 0.0)


