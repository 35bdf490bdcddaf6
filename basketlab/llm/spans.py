"""Found passages ("spans") of a text: their type, and digests of span lists.

A span is a kind with a start and an exclusive end in code points, a score
between 0 and 1, and ``basic``, which tells spans found by the fixed pattern
of their kind from those that need decoding, a checksum or context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_DDL = "struct<kind:string,start:bigint,end:bigint,score:double,basic:boolean>"
SPANS_DDL = f"array<{SPAN_DDL}>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                  ("score", pa.float64()), ("basic", pa.bool_())]))

Span = tuple[str, int, int, float, bool]


def spans_udf(find: Callable[[str], Iterable[Span]]) -> Callable[[Column], Column]:
    """A column function that runs ``find`` on each text; a null text counts as empty."""

    @F.arrow_udf(SPANS_DDL)
    def run(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "score", "basic")
        return pa.array([[dict(zip(names, s, strict=True)) for s in find(t.as_py() or "")] for t in texts],
                        type=SPANS_ARROW)

    return run


def count_kind(spans: Column, kind: str) -> Column:
    """How many basic spans of ``kind`` the list holds."""
    return F.size(F.filter(spans, lambda s: s["basic"] & (s["kind"] == kind))).cast("long")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, in list order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def basic_digest(spans: Column) -> Column:
    """SHA-256 (lower-case hex) of the joined basic spans."""
    return F.sha2(joined(F.filter(spans, lambda s: s["basic"])), 256)
