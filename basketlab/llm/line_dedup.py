"""Reversible removal of lines that many documents repeat.

An index holds, for every long line, which documents have it: exact tables of
references and of reference counts. Documents can be added and removed later,
and the index is then the same as one built from the remaining documents, so
a line that was taken out comes back once too few documents hold it.

Most lines are held by one document only. Cuckoo filters spare them the exact
lookup: a filter keeps a 16-bit mark of each repeated line in one of two
buckets, so marks can be taken out again when a line is no longer repeated.
Lines are dealt over shards by their digest, each with a filter of its own. A
filter may take a line for a repeated one, never the other way round; what
passes is looked up in the count table. Filters travel to the tasks only while
they are small together (``FILTER_BYTES``); beyond that, every line is looked up.
A filter that has become too small is built anew from the count table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.session import materialize

WHITE = " \t\n\x0b\x0c\r"
SHARD_LINES = 1 << 20
FILTER_BYTES = 64 << 20
SLOTS = 4
LOAD = 0.8
KICKS = 500
KEPT = "struct<n_lines: bigint, n_dropped: bigint, text: string>"


def line_digest(line: str, shortest: int) -> bytes | None:
    """128 bits of a line without white space around it and with A-Z as a-z; none if it is shorter than ``shortest``."""
    key = line.strip(WHITE)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= shortest else None


def _marks(digests: np.ndarray, buckets: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(mark, first bucket, second bucket) of digests given as rows of two 64-bit numbers; a mark is never 0."""
    mark = (digests[:, 0] >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)
    last = np.asarray(buckets).astype(np.uint64) - np.uint64(1)
    first = digests[:, 1] & last
    return mark, first, first ^ (mark * np.uint64(0x9E3779B1) & last)


def _numbers(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def updated(table: np.ndarray, added: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """A cuckoo filter (buckets x slots, 0 where free) after taking marks out and putting others in.

    Returns no buckets where a mark finds no place; such a filter lets everything pass.
    """
    rows, size = table.tolist(), len(table)
    for mark, first, second in zip(*(x.tolist() for x in _marks(removed, size)), strict=True):
        row = rows[first] if mark in rows[first] else rows[second]
        row[row.index(mark)] = 0
    for n, (mark, first, second) in enumerate(zip(*(x.tolist() for x in _marks(added, size)), strict=True)):
        at = first if 0 in rows[first] else second
        for kick in range(KICKS):
            if 0 in rows[at]:
                rows[at][rows[at].index(0)] = mark
                break
            slot = (n + kick) % SLOTS  # full: the mark moves in, and the one before goes to its other bucket
            mark, rows[at][slot] = rows[at][slot], mark
            at ^= mark * 0x9E3779B1 & size - 1
        else:
            return np.zeros((0, SLOTS), "<u2")
    return np.array(rows, "<u2").reshape(-1, SLOTS)


class Filters:
    """The filters of all shards in one array, for looking up many lines at once."""

    def __init__(self, by_shard: dict[int, bytes], shards: int):
        tables = [np.frombuffer(by_shard.get(s, bytes(2 * SLOTS)), "<u2").reshape(-1, SLOTS) for s in range(shards)]
        self.size = np.array([len(t) for t in tables])
        self.start = np.cumsum(self.size) - self.size
        self.table = np.concatenate([*tables, np.zeros((1, SLOTS), "<u2")])

    def __call__(self, digests: np.ndarray) -> np.ndarray:
        shard = (digests[:, 0] % np.uint64(len(self.size))).astype(np.int64)
        size, start = self.size[shard], self.start[shard]
        mark, first, second = _marks(digests, np.maximum(size, 1))
        found = size == 0
        for bucket in (first, second):
            found |= (self.table[start + bucket.astype(np.int64)] == mark[:, None].astype("<u2")).any(1)
        return found


@dataclass
class LineIndex:
    """``references`` (line, doc_id), ``counts`` (line, docs, last: the largest doc_id) and ``filters`` (shard, filter)."""
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    least: int
    shortest: int
    shards: int


def references(docs: DataFrame, shortest: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(line, doc_id) for each document and each different long line in it."""

    @F.arrow_udf("array<binary>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([list({d for line in (t.as_py() or "").split("\n") if (d := line_digest(line, shortest))})
                         for t in texts], pa.list_(pa.binary()))

    return docs.select(F.explode(run(F.col(text))).alias("line"), F.col(key).cast("long").alias("doc_id")).dropna()


def _counted(refs: DataFrame) -> DataFrame:
    return refs.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))


def _shard(shards: int) -> Column:
    """The digest's first number (in little-endian order) modulo ``shards``, as ``Filters`` deals lines."""
    @F.arrow_udf("long")
    def run(lines: pa.Array) -> pa.Array:
        return pa.array((_numbers(pd.Series(lines.to_pylist()))[:, 0] % np.uint64(shards)).astype(np.int64))

    return run(F.col("line"))


def _refilter(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    shard = (old if len(old) else changes)["shard"].iat[0]
    if len(old):
        table = np.frombuffer(old["filter"].iat[0], "<u2").reshape(-1, SLOTS)
    else:  # room for twice as many lines
        table = np.zeros((1 << math.ceil(math.log2(max(2 * len(changes) / SLOTS / LOAD, 1))), SLOTS), "<u2")
    new = changes["repeated"].to_numpy(bool)
    table = updated(table, _numbers(changes["line"][new]), _numbers(changes["line"][~new]))
    return pd.DataFrame({"shard": [shard], "filter": [table.tobytes()]})


def _with_filters(refs: DataFrame, counts: DataFrame, old: DataFrame | None, changes: DataFrame | None, least: int,
                  shortest: int, shards: int) -> LineIndex:
    """The index with filters brought up to date by ``changes`` (line, repeated), or built anew where they are too small."""
    repeated = counts.filter(F.col("docs") >= least).select("line", F.lit(True).alias("repeated")).withColumn(
        "shard", _shard(shards))
    if old is None:
        old, work = refs.sparkSession.createDataFrame([], "shard long, filter binary"), repeated
    else:
        needed = repeated.groupBy("shard").agg(F.count("*").alias("n"))
        old = materialize(old.join(needed, "shard", "left").filter(
            F.coalesce("n", F.lit(0)) <= F.octet_length("filter") / 2 * LOAD).select("shard", "filter"))
        kept = old.select("shard")
        work = changes.withColumn("shard", _shard(shards)).join(kept, "shard", "left_semi").unionByName(
            repeated.join(kept, "shard", "left_anti"))
    filters = old.groupBy("shard").cogroup(work.groupBy("shard")).applyInPandas(_refilter, "shard long, filter binary")
    return LineIndex(refs, counts, materialize(filters), least, shortest, shards)


def build(docs: DataFrame, least: int = 3, shortest: int = 20, key: str = "doc_id", text: str = "text") -> LineIndex:
    """An index of documents. A line counts as repeated when ``least`` documents hold it.

    Lines of fewer than ``shortest`` characters, white space around them aside, are never repeated. Documents
    without an id are left out, and rows that share an id are one document. An empty table gives an empty index.
    """
    refs = materialize(references(docs, shortest, key, text).distinct() if _shares_ids(docs, key)
                       else references(docs, shortest, key, text))
    counts = materialize(_counted(refs))
    shards = max(1, math.ceil(counts.count() / SHARD_LINES))
    return _with_filters(refs, counts, None, None, least, shortest, shards)


def _shares_ids(docs: DataFrame, key: str) -> bool:
    return not docs.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").isEmpty()


def _replaced(index: LineIndex, refs: DataFrame, touched: DataFrame) -> LineIndex:
    """The index with other references, of which only those of the lines ``touched`` have changed."""
    before = index.counts.join(touched, "line", "left_semi")
    after = materialize(_counted(refs.join(touched, "line", "left_semi")))
    counts = materialize(index.counts.join(touched, "line", "left_anti").unionByName(after))
    was, now = (F.coalesce(F.col(c) >= index.least, F.lit(False)) for c in ("before.docs", "after.docs"))
    changes = before.alias("before").join(after.alias("after"), "line", "full").filter(was != now).select(
        "line", now.alias("repeated"))
    return _with_filters(refs, counts, index.filters, changes, index.least, index.shortest, index.shards)


def add(index: LineIndex, docs: DataFrame, key: str = "doc_id", text: str = "text") -> LineIndex:
    """The index with further documents; one that it holds already gains the lines that are new in it."""
    new = materialize(references(docs, index.shortest, key, text).distinct().join(
        index.references, ["line", "doc_id"], "left_anti"))
    return _replaced(index, materialize(index.references.unionByName(new)), new.select("line").distinct())


def remove(index: LineIndex, docs: DataFrame, key: str = "doc_id") -> LineIndex:
    """The index without the documents whose ids ``docs`` holds; ids that it doesn't know change nothing."""
    ids = docs.select(F.col(key).cast("long").alias("doc_id")).distinct()
    gone = index.references.join(ids, "doc_id", "left_semi").select("line").distinct()
    return _replaced(index, materialize(index.references.join(ids, "doc_id", "left_anti").select("line", "doc_id")), gone)


def surplus(index: LineIndex) -> DataFrame:
    """(doc_id, lines): the digests of the repeated lines that each document loses; the largest doc_id keeps its own."""
    refs, spark = index.references, index.references.sparkSession
    size = index.filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0
    if size <= FILTER_BYTES:
        passes = spark.sparkContext.broadcast(Filters({r.shard: bytes(r.filter) for r in index.filters.collect()},
                                                      index.shards))

        @F.arrow_udf("boolean")
        def maybe(lines: pa.Array) -> pa.Array:
            return pa.array(passes.value(_numbers(pd.Series(lines.to_pylist()))))

        refs = refs.filter(maybe(F.col("line")))
    repeated = index.counts.filter(F.col("docs") >= index.least).select("line", "last")
    return refs.join(repeated, "line").filter(F.col("doc_id") < F.col("last")).groupBy("doc_id").agg(
        F.collect_list("line").alias("lines"))


def without_repeats(docs: DataFrame, index: LineIndex, key: str = "doc_id", text: str = "text",
                    out: str = "deduplicated") -> DataFrame:
    """``docs`` with a struct ``out``: the lines before, the lines dropped, and the text without them.

    Documents are taken as the index has them: one that it doesn't hold, or that has no id, keeps all its lines.
    A null or empty text is one empty line. Repeated rows are treated alike, and a column named ``out`` is replaced.
    """
    shortest = index.shortest

    @F.arrow_udf(KEPT)
    def run(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        n_lines, n_dropped, kept = [], [], []
        for t, d in zip(texts, dropped, strict=True):
            whole = t.as_py() or ""
            lines, drop = whole.split("\n"), set(d.as_py() or ())
            left = [line for line in lines if line_digest(line, shortest) not in drop] if drop else lines
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(left))
            kept.append("\n".join(left) if drop else whole)
        return pa.StructArray.from_arrays([pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                                           pa.array(kept, pa.string())], ["n_lines", "n_dropped", "text"])

    rest = docs.drop(out).select(F.struct("*").alias("row"), F.col(key).cast("long").alias("doc_id"))
    joined = rest.join(surplus(index), "doc_id", "left")
    return joined.select("row.*", run(F.col(f"row.{text}"), F.col("lines")).alias(out))
