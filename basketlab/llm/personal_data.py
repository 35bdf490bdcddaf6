"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Kinds, in the order that breaks ties between spans with one start:

    email     address with a dotted domain
    ip        four dotted numbers, each at most 255
    card      12 to 19 digits that pass the Luhn check
    phone     international number of 9 to 15 digits
    iban      bank account number of its country's length that passes the mod-97 check
    national  ddd-dd-dddd number; reported only where nearby words speak of such a number

The first four are found wherever their pattern and check hold. Nearby words
only move the score: "card" before a card number raises it, "order" or
"version" lowers it. A span's pattern is leftmost and does not overlap others
of its kind; a match that fails its check is dropped and not tried again from
a later start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.spans import Span, spans_udf

KINDS = ("email", "ip", "card", "phone", "iban", "national")
CONTEXT_CHARS = 48
NATIONAL_LEAST = 0.5

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Characters of an account number, by country.
IBAN_LENGTH = {
    "AE": 23, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20,
    "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26,
    "IT": 27, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28,
    "PT": 25, "RO": 24, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "TR": 26,
    "AD": 24, "AL": 28, "AZ": 28, "BA": 20, "BH": 22, "BI": 27, "BR": 29, "BY": 28, "CR": 22, "DJ": 27,
    "DO": 28, "EG": 29, "FK": 18, "FO": 18, "GE": 22, "GI": 23, "GL": 18, "GT": 28, "HN": 28, "IQ": 23,
    "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LY": 25, "MD": 24, "ME": 22, "MK": 19, "MN": 20,
    "MR": 27, "MU": 30, "NI": 28, "OM": 23, "PK": 24, "PS": 29, "QA": 29, "RS": 22, "RU": 33, "SC": 31,
    "SD": 18, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "UA": 29, "VA": 22, "VG": 24,
    "XK": 20, "YE": 30}

START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.95, "national": 0.2}
RAISE = {
    "email": ("mail", "contact", "write to"),
    "ip": ("address", "host", "server", "login"),
    "card": ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "national": ("social security", "ssn", "national id", "insurance number")}
LOWER = {
    "email": ("example", "noreply"),
    "ip": ("version", "release", "section"),
    "card": ("order", "serial", "isbn", "tracking"),
    "phone": ("order", "serial", "invoice"),
    "iban": (), "national": ("part no", "order", "serial")}
STEP = 0.3


def luhn(digits: str) -> bool:
    """Whether the digits' weighted sum ends in 0 (every second one from the right doubled)."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number, its first four characters moved to the end, leaves 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # An "@" cannot stand in the local part, so each one is looked at with the run right before it.
    free = 0
    for m in DOMAIN.finditer(text):
        at = m.start()
        free = max(free, text.rfind("@", free, at) + 1)
        head = text[free:at]
        local = len(head) - len(head.rstrip(LOCAL_PART))
        if local:
            yield at - local, m.end()
            free = m.end()


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for m in IBAN.finditer(text):
        ends = [i + 1 for i, c in enumerate(m[0]) if c != " "]
        length = IBAN_LENGTH.get(m[0][:2], 99)
        if length <= len(ends) and mod97(m[0][:ends[length - 1]].replace(" ", "")):
            yield "iban", m.start(), m.start() + ends[length - 1]
    for m in NATIONAL.finditer(text):
        yield "national", *m.span()


def score(text: str, kind: str, start: int, end: int) -> float:
    """The kind's own score, moved by words that stand close to the span."""
    near = (text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS // 2]).lower()
    moved = START_SCORE[kind] + STEP * (any(w in near for w in RAISE[kind]) - any(w in near for w in LOWER[kind]))
    return round(min(1.0, max(0.0, moved)), 3)


def find(text: str) -> list[Span]:
    """Every span of one text, by start and then by kind in the listed order."""
    found = [(kind, start, end, score(text, kind, start, end), kind in KINDS[:4])
             for kind, start, end in _candidates(text)]
    return sorted((s for s in found if s[0] != "national" or s[3] >= NATIONAL_LEAST),
                  key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data") -> DataFrame:
    """``docs`` with the list of spans of every whole text in column ``out``.

    A null or empty text has an empty list. Rows, also repeated ones, stay as
    they are; a column that is already named ``out`` is replaced.
    """
    return docs.withColumn(out, spans_udf(find)(F.col(text)))
