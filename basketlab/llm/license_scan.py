"""Licence notices and licence tags in texts.

Words are runs of ASCII letters and digits and of any other character beyond
ASCII, with A-Z lower-cased. One Aho-Corasick pass over a text's words finds
all notice phrases and all tags ("SPDX-License-Identifier"). The expression
that follows a tag is read by a shunting-yard parser: WITH binds closest, then
AND, then OR, and parentheses group. It reads on over line breaks and comment
marks where the expression has yet to end. It yields the licences that it names and
whether reuse is open under it: one open side is enough for OR, AND needs both.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}

# Phrases that always count, and the label of each.
BASE_PHRASES = {
    "gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Further notices: wordings of the same and of other licences.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "bsd license": "bsd", "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd", "all rights reserved": "reserved",
    "released into the public domain": "public-domain"}
TAG = "spdx license identifier"

# First words of identifiers, and whether their licences leave reuse open.
OPEN = {"mit": True, "apache": True, "bsd": True, "isc": True, "cc0": True, "cc": True, "unlicense": True,
        "zlib": True, "mpl": True, "lgpl": False, "gpl": False, "agpl": False, "proprietary": False}

BINDS = {"or": 1, "and": 2, "with": 3}
GAP = r"[^\n\r\"'<>*()A-Za-z0-9]*"
TOKEN = re.compile(GAP + r"([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
# The end of a line, with the quote or comment that it closes, and the marks that open the next one.
WRAP = re.compile(GAP + r"""(?:["'][ \t+\\]*)?(?:[\n\r]|<br ?/?>|\*/\s*/\*|-->\s*<!--)"""
                  r"""(?:(?!\*/|-->)[\s/*#;%!"'|<>:-]|(?:dnl|rem|REM)\s)*+""")
LED = re.compile(r"(?:AND|OR|WITH)\s")

RESULT_DDL = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>, "
              "labels array<string>, open boolean, score double")


def _tokens(text: str, at: int, unfinished: Callable[[], bool]) -> Iterator[str]:
    """The tokens from ``at`` to the line's end, and of further lines that continue the expression.

    A line continues it if the one before is ``unfinished`` or if it starts
    with an operator in capitals.
    """
    while True:
        if not (m := TOKEN.match(text, at)):
            wrap = WRAP.match(text, at)
            if not wrap or not (unfinished() or LED.match(text, wrap.end())):
                return
            m = TOKEN.match(text, wrap.end())
            if not m:
                return
        yield m[1]
        at = m.end()


def postfix(text: str, at: int = 0) -> list[str]:
    """The tokens of the licence expression at a place in a text, operators after what they join.

    Reading stops where the text no longer continues an expression, such as
    at a second identifier with no operator before it. Unclosed parentheses
    close at the end, and an operator without its right side is left out.
    """
    out: list[str] = []
    held: list[str] = []
    value_next = True
    for token in _tokens(text, at, lambda: bool(held) and (value_next or "(" in held)):
        op = token.lower()
        if value_next:
            if token == "(":
                held.append(token)
            elif token == ")" or op in BINDS:
                break
            else:
                out.append(token)
                value_next = False
        elif token == ")":
            if "(" not in held:
                break
            while (top := held.pop()) != "(":
                out.append(top)
        elif op in BINDS:
            while held and held[-1] != "(" and BINDS[held[-1]] >= BINDS[op]:
                out.append(held.pop())
            held.append(op)
            value_next = True
        else:
            break
    while value_next and held:
        value_next = held.pop() == "("  # up to the operator that lacks its right side
    return out + [x for x in reversed(held) if x != "("]


def label(identifier: str) -> str:
    """The licence family of an identifier: "GPL-2.0-only" is "gpl", "CC-BY-4.0" is "cc-by"."""
    name = identifier.lower()
    return re.split(r"[-+]?[0-9]|-only|-or-later|-clause", name)[0].rstrip("-.+") or name


def evaluate(text: str, at: int = 0) -> tuple[set[str], bool | None]:
    """The licence families that the expression at a place in a text names, and whether it leaves reuse open (null if unknown)."""
    stack: list[tuple[set[str], bool | None]] = []
    for token in postfix(text, at):
        if token not in BINDS:
            name = label(token)
            stack.append(({name}, OPEN.get(name.split("-")[0])))
            continue
        (right, b), (left, a) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, a))  # an exception qualifies its licence and names none
        elif token == "and":
            stack.append((left | right, False if False in (a, b) else None if None in (a, b) else True))
        else:
            stack.append((left | right, True if True in (a, b) else None if None in (a, b) else False))
    return stack[-1] if stack else (set(), None)


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, name in {**MORE_PHRASES, **BASE_PHRASES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (len(phrase) + 1, name, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


def scan(text: str) -> tuple:
    """One row of results for a text, in the order of ``RESULT_DDL``."""
    lowered = text.translate(LOWER) if not text.isascii() else text.lower()
    words = WORD.findall(lowered)
    line = f" {' '.join(words)} "
    places, base, labels, is_open = [], set(), set(), None
    counted = at = 0
    every = enumerate(WORD.finditer(lowered))  # read on from tag to tag
    for end, (length, name, basic) in sorted(_automaton().iter(line), key=lambda hit: hit[0] - hit[1][0]):
        start = end - length
        at += line.count(" ", counted, start)
        counted = max(counted, start)
        if name:
            labels.add(name)
        else:
            last = next(word for n, word in every if n == at + 2)
            named, verdict = evaluate(text, last.end())
            labels |= named
            is_open = verdict if is_open is None else is_open and verdict is not False
        if basic:
            base.add(name)
            places.append(at)
    sure = 1.0 if is_open is not None or base else 0.7 if labels else 0.0
    return (len(words), len(places), min(places, default=None), max(places, default=None), sorted(base),
            sorted(labels), is_open, sure)


def find_licenses(docs: DataFrame, text: str = "text", out: str = "licenses") -> DataFrame:
    """``docs`` with a struct of licence findings of every whole text in column ``out``.

    ``n_base`` counts the places of the base phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word positions among them (null
    without any), ``labels`` has the families of all notices and tags,
    ``open`` the verdict on the tags' expressions and ``score`` how sure the
    finding is. A null or empty text has no words and no labels.
    """
    names = [c.split()[0] for c in RESULT_DDL.split(", ")]
    kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.bool_(), pa.float64()]

    @F.arrow_udf(RESULT_DDL)
    def run(texts: pa.Array) -> pa.Array:
        rows = [scan(t.as_py() or "") for t in texts]
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds, strict=True)],
                                          names=names)

    return docs.withColumn(out, run(F.col(text)))
