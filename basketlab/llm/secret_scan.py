"""Credentials in texts, also inside passages that are encoded, escaped or compressed.

Kinds, in the order that breaks ties between spans with one start:

    assign   a password, secret, token or API key that is given a value of 8+ characters
    access   access key ids: AKIA and capital letters or digits, 16+ characters in all
    hex      32+ lower-case hexadecimal digits

The text itself is scanned first. A worklist then unwraps what it holds:
percent escapes, backslash and character-reference escapes, base64 and, inside
base64, gzip or zlib data. Each unwrapped layer is scanned and unwrapped in
turn until nothing new comes out; a layer that was seen before is not entered
again, so data that unwraps to itself ends. Spans of a layer are reported at
the place of the passage in the original text that holds them.
"""

from __future__ import annotations

import base64
import html
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.spans import Span, spans_udf

KINDS = ("assign", "access", "hex")
MASK = "[secret]"

SEPARATOR = re.compile(r"[:=]")
NAME = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\Z", re.ASCII | re.IGNORECASE)
VALUE = re.compile(r" *+[\"']?([A-Za-z0-9+/_.=-]++)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}+")
HEX = re.compile(r"[0-9a-f]{32,}+")

PERCENT = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
AGAIN = re.compile(r"%(?:25)+(?=[0-9A-Fa-f]{2})")
ESCAPED = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#[0-9]{1,7};|&#x[0-9A-Fa-f]{1,6};)")
SHORTEST = 19  # characters of the shortest assignment in base64, without padding
BREAK = re.compile(r"""["',\\]?[ \t]*(?:\r?\n|\\r\\n|\\n)[ \t>#"']*""")
BASE64 = re.compile(rf"""[A-Za-z0-9+/_-]{{{SHORTEST},}}+(?:{BREAK.pattern}[A-Za-z0-9+/_-]++"""
                    r"""(?==*["',\\]?[ \t]*(?:[\r\n]|\\[rn]|\Z)))*+={0,2}""")
PIECE = 1 << 22
OVERLAP = 1 << 12


def _assignments(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for m in SEPARATOR.finditer(text):
        p = m.start()
        if p < free:
            continue
        name_end = p
        while name_end > free and text[name_end - 1] == " ":
            name_end -= 1
        name = NAME.search(text, max(free, name_end - 10), name_end)
        value = name and VALUE.match(text, p + 1)
        if value:
            if len(value[1]) >= 8:
                yield name.start(), value.end()
            free = value.end()


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Credentials that stand openly in ``text``."""
    for start, end in _assignments(text):
        yield "assign", start, end
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


class Layer:
    """A text and, unless it is the original, the passages of its parent that its parts stem from.

    ``at`` holds the starts of the parts; part i stems from ``places[i]``: a
    start and an exclusive end in the parent's text, and whether the part was
    decoded as a whole or stands there character by character.
    """

    def __init__(self, text: str, parent: Layer | None = None, at: list[int] = (),
                 places: list[tuple[int, int, bool]] = ()):
        self.text, self.parent, self.at, self.places = text, parent, at, places

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Where a passage stands in the original text."""
        layer = self
        while layer.parent:
            first, last = bisect_right(layer.at, start) - 1, bisect_right(layer.at, end - 1) - 1
            (lo, _, whole), (after, hi, all_of_it) = layer.places[first], layer.places[last]
            start, end = lo if whole else lo + start - layer.at[first], hi if all_of_it else after + end - layer.at[last]
            layer = layer.parent
        return start, end


def _decoded(layer: Layer, pattern: re.Pattern, decode) -> Layer:
    """The whole text of ``layer`` with every match of ``pattern`` decoded, so that names stay with their values."""
    text, at, places, size, done = [], [], [], 0, 0

    def add(piece: str, lo: int, hi: int, whole: bool) -> None:
        nonlocal size
        if piece:
            at.append(size)
            places.append((lo, hi, whole))
            text.append(piece)
            size += len(piece)

    for m in pattern.finditer(layer.text):
        add(layer.text[done:m.start()], done, m.start(), False)
        add(decode(m[0]), *m.span(), True)
        done = m.end()
    add(layer.text[done:], done, len(layer.text), False)
    return Layer("".join(text), layer, at, places)


def _unquote(piece: str) -> str:
    """Percent escapes decoded; a percent sign that was escaped many times over is unwrapped at once."""
    return unquote_to_bytes(AGAIN.sub("%", piece)).decode("utf-8", "replace")


def _unescape(piece: str) -> str:
    return html.unescape(piece) if piece[0] == "&" else chr(int(piece[2:], 16))


def _packed(data: bytes) -> bool:
    """Whether data starts as gzip or zlib does."""
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0)


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Gzip (all members) or zlib data, unpacked in pieces of bounded size; a damaged end is left out."""
    try:
        while data:
            unpack, last = zlib.decompressobj(47), b""
            while not unpack.eof and (data or last):
                last = unpack.decompress(data, PIECE)
                data = unpack.unconsumed_tail
                if last:
                    yield last
            more = unpack.unused_data.lstrip(b"\0")
            data = more if more[:2] == b"\x1f\x8b" else b""
    except zlib.error:
        return


def _inflated(data: bytes) -> Iterator[bytes]:
    """Unpacked data in pieces that overlap; base64 that reaches the end of a piece goes into the next one whole."""
    held = b""
    for piece in _unpacked(data):
        held += piece
        cut = len(held)
        for passage in BASE64.finditer(held.decode("latin-1")):
            if passage.end() > len(held) - OVERLAP:
                cut = passage.start()
                break
        if cut:
            yield held[:cut]
            held = held[max(cut - OVERLAP, 0):]
    if held:
        yield held


def _plain(data: bytes) -> Iterator[str]:
    """The text in ``data``, after as many unpackings as it takes; data that unpacks to itself has none."""
    seen = set()
    while _packed(data):
        if data in seen:
            return
        seen.add(data)
        if not _packed(next(_unpacked(data), b"")):
            for piece in _inflated(data):
                yield from _texts(piece)
            return
        data = b"".join(_unpacked(data))
    yield from _texts(data)


def _texts(data: bytes) -> Iterator[str]:
    """``data`` as UTF-8, whatever else it holds, and without zero bytes, which gives the ASCII characters of UTF-16."""
    yield data.decode("utf-8", "replace")
    if b"\0" in data:
        yield data.replace(b"\0", b"").decode("utf-8", "replace")


def _blocks(text: str) -> Iterator[list[tuple[int, int]]]:
    """The lines of each base64 passage: those that continue each other together, and each long one by itself.

    Lines continue each other if all but the first and the last have the full width.
    """
    for m in BASE64.finditer(text):
        breaks = [b.span() for b in BREAK.finditer(text, *m.span())]
        lines = list(zip([m.start(), *(end for _, end in breaks)], [*(start for start, _ in breaks), m.end()], strict=True))
        width = [end - start for start, end in lines]
        first = 0
        for i in range(1, len(lines) + 1):
            full = max(width[first:first + 2])
            if i < len(lines) and width[i] <= full and (i == first + 1 or width[i - 1] == full):
                continue
            if i > first + 1:
                yield lines[first:i]
            yield from ([line] for line in lines[first:i] if line[1] - line[0] >= SHORTEST)
            first = i


def unwrap(layer: Layer) -> Iterator[Layer]:
    """``layer`` without its escapes, and its passages that decode to something else."""
    text = layer.text
    if PERCENT.search(text):
        yield _decoded(layer, PERCENT, _unquote)
    if ESCAPED.search(text):
        yield _decoded(layer, ESCAPED, _unescape)
    for lines in _blocks(text):
        raw = "".join(text[start:end] for start, end in lines).rstrip("=").replace("-", "+").replace("_", "/")
        raw = raw[:len(raw) - (len(raw) % 4 == 1)]  # a single character at the end holds no whole byte
        data = base64.b64decode(raw + "=" * (-len(raw) % 4))
        for plain in _plain(data):
            if data.isascii() and len(plain) == len(data) and not _packed(data):  # each character is a byte, so its line is known
                before = accumulate((end - start for start, end in lines[:-1]), initial=0)
                yield Layer(plain, layer, [n * 3 // 4 for n in before], [(*line, True) for line in lines])
            else:
                yield Layer(plain, layer, [0], [(lines[0][0], lines[-1][1], True)])


def find(text: str) -> list[Span]:
    """Every credential of one text, by start and then by kind in the listed order.

    Open ones score 1, those of an unwrapped layer 0.9. A layer's span is left
    out where an open span of its kind already covers the same place.
    """
    found = {(kind, start, end): 1.0 for kind, start, end in scan(text)}
    basic = set(found)
    work, seen = list(unwrap(Layer(text))), {hash(text)}
    while work:
        layer = work.pop()
        if not layer.text:
            continue
        key = hash((layer.text, layer.place(0, len(layer.text))))
        if key in seen:
            continue
        seen.add(key)
        for kind, start, end in scan(layer.text):
            lo, hi = layer.place(start, end)
            if (kind, lo, hi) not in basic and not any(k == kind and s <= lo and hi <= e for k, s, e in basic):
                found.setdefault((kind, lo, hi), 0.9)
        work.extend(unwrap(layer))
    return sorted(((k, s, e, v, (k, s, e) in basic) for (k, s, e), v in found.items()),
                  key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each group of overlapping spans replaced by one mark."""
    out, done = [], 0
    for _, start, end, *_ in spans:
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join(out) + text[done:]


def find_secrets(docs: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with the list of credentials of every whole text in column ``out``.

    A null or empty text has an empty list. Rows, also repeated ones, stay as
    they are; a column that is already named ``out`` is replaced.
    """
    return docs.withColumn(out, spans_udf(find)(F.col(text)))


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every credential replaced by a mark; other texts, also null ones, stay as they are."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([(text := t.as_py()) and mask(text, find(text)) for t in texts], type=pa.string())

    return docs.withColumn(text, masked(F.col(text)))
