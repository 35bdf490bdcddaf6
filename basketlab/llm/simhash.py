"""Near-duplicate texts by SimHash.

A text's fingerprint has 64 bits; each tells whether that bit is set in more
than half of the hashes of its word shingles. Fingerprints that differ in few
bits belong together, and so do texts linked through others.

Links are searched in a hierarchical index. Fingerprints are dealt out by a
block of their bits: with one block more than the bits that may differ, any
two that link share a block. Within a block's value they are sorted by Gray
rank, which puts fingerprints with common bit patterns side by side. Runs of
neighbours form nodes, level upon level, and each node holds the bits that all
its members share and its parent does not hold yet. A search walks down from
the top and adds up the differences it meets; once they exceed the limit, the
node's whole group is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.components import components
from basketlab.session import materialize

SEED = 42
FAN = 8
FRONTIER = 1 << 21
HEAVY = 50_000
BITS = 64


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included; of the whole text if it has fewer; none if empty.

    Words lie between ASCII blanks, tabs and line breaks, and A-Z counts as a-z.
    """
    every = text.encode("utf-8", "replace").lower().split()
    if not every:
        return np.zeros(0, np.uint64)
    line = b" ".join(every)
    ends = np.cumsum([len(w) + 1 for w in every]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(every) - words + 1)
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(line[s:e], SEED) for s, e in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)),
                       np.uint64, n)


def fingerprint(text: str, words: int) -> int:
    """The text's 64 bits as a signed integer; 0 for a text without words."""
    hashes = shingle_hashes(text, words)
    set_in = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        set_in += np.unpackbits(part.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS).sum(
            0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words: int) -> Column:
    """Column function of ``fingerprint``; a null text counts as empty."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or "", words) for t in texts], pa.int64())

    return run(text)


def gray_rank(value: np.ndarray) -> np.ndarray:
    """The place of each 64-bit value in the Gray code, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value ^ (value >> np.uint64(shift))
    return value


class Groups:
    """Levels of nodes over sorted fingerprints; nodes never reach across keys.

    For each level, from single fingerprints up to one node for each key:
    ``first`` member (and the end), shared ``bits`` with their ``mask``, and,
    above the lowest, the first child. A node's mask leaves out its parent's.
    """

    def __init__(self, key: np.ndarray, print_: np.ndarray):
        first, group = np.arange(len(key) + 1), key
        ones, zeros = print_, ~print_
        self.levels = [[first, ones, ones | zeros, None]]
        while len(group) > 1 and (group[1:] == group[:-1]).any():
            start = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            place = np.arange(len(group)) - np.repeat(start, np.diff(np.append(start, len(group))))
            child = np.flatnonzero(place % FAN == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, child), np.bitwise_and.reduceat(zeros, child)
            mask = ones | zeros
            below = self.levels[-1]
            sizes = np.diff(np.append(child, len(group)))
            below[2] = below[2] & ~np.repeat(mask, sizes)
            group = group[child]
            self.levels.append([np.append(first[child], first[-1]), ones, mask, np.append(child, len(first) - 1)])
            first = self.levels[-1][0]

    def near(self, asked: np.ndarray, top: np.ndarray, print_: np.ndarray, most: int,
             label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (asked, later member) at no more than ``most`` bits, but for some already joined by ``label``."""
        node, seen = top, np.zeros(len(asked), np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            first, ones, mask, child = self.levels[depth]
            seen = seen + np.bitwise_count((print_[asked] ^ ones[node]) & mask[node])
            low, high = np.minimum.reduceat(label, first[:-1]), np.maximum.reduceat(label, first[:-1])
            joined = (low[node] == label[asked]) & (high[node] == label[asked])
            keep = (seen <= most) & (first[node + 1] > asked + 1) & ~joined
            asked, node, seen = asked[keep], node[keep], seen[keep]
            if depth:
                size = child[node + 1] - child[node]
                start = np.repeat(child[node] - np.concatenate(([0], np.cumsum(size)[:-1])), size)
                asked, seen = np.repeat(asked, size), np.repeat(seen, size)
                node = start + np.arange(len(asked))
        return asked, node


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the linked members one label, the smallest of theirs, in place."""
    while True:
        one, two = label[a], label[b]
        apart = one != two
        if not apart.any():
            return
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while (label[label] != label).any():
            label[:] = label[label]


def forest(key: np.ndarray, print_: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within ``most`` bits in each key: one for each fingerprint but a group's first."""
    print_ = print_.astype(np.uint64)
    order = np.lexsort((gray_rank(print_), key))
    key, print_ = key[order], print_[order]
    groups, label = Groups(key, print_), np.arange(len(key))
    start = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    size = np.diff(np.append(start, len(key)))
    top, cost = np.repeat(np.arange(len(start)), size), np.cumsum(np.repeat(size, size))
    done = 0
    while done < len(key):
        # As many at once as can meet FRONTIER members at most; one at least.
        end = max(done + 1, int(np.searchsorted(cost, (cost[done - 1] if done else 0) + FRONTIER)))
        _join(label, *groups.near(np.arange(done, end), top[done:end], print_, most, label))
        done = end
    tied = np.flatnonzero(label != np.arange(len(key)))
    return print_[tied].astype(np.int64), print_[label[tied]].astype(np.int64)


def _search(most: int):
    """Task over rows sorted by key: searches whole keys as soon as enough rows have come."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(key, print_):
            return pd.DataFrame(dict(zip("ab", forest(key, print_, most), strict=True)))

        key, print_ = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            key = np.concatenate((key, batch["key"].to_numpy()))
            print_ = np.concatenate((print_, batch["print"].to_numpy()))
            last = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if last >= FRONTIER // 64:
                yield links(key[:last], print_[:last])
                key, print_ = key[last:], print_[last:]
        if len(key):
            yield links(key, print_)

    return run


def _blocks(prints: DataFrame, most: int, low: int, width: int, key: Column) -> DataFrame:
    """Each fingerprint once for each of ``most + 1`` blocks of the ``width`` bits above ``low``, keyed by its value."""
    cuts = [low + width * i // (most + 1) for i in range(most + 2)]
    parts = [F.struct(F.xxhash64(key, F.lit(i), F.shiftrightunsigned("print", a).bitwiseAND((1 << (b - a)) - 1))
                      .alias("key"), F.lit(a).alias("from"), F.lit(b).alias("to"))
             for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    return prints.select("print", F.explode(F.array(*parts)).alias("block")).select("print", "block.*")


def near_links(prints: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that join all fingerprints (distinct, column print) within ``most`` bits, directly or by others.

    A block value that more than ``HEAVY`` fingerprints share is dealt out
    once more, by blocks of the bits that it does not fix.
    """
    dealt = _blocks(prints, most, 0, BITS, F.lit(0))
    heavy = dealt.groupBy("key").count().filter(F.col("count") > HEAVY).select("key")
    light = dealt.join(heavy, "key", "left_anti").select("key", "print")
    again = [  # the other bits, turned to the low end so that they can be cut into blocks
        dealt.filter(F.col("from") == a).join(heavy, "key", "left_semi")
        for a in (BITS * i // (most + 1) for i in range(most + 1))]
    for i, part in enumerate(again):
        a, b = BITS * i // (most + 1), BITS * (i + 1) // (most + 1)
        rest = F.shiftrightunsigned("print", b).bitwiseOR(F.shiftleft("print", BITS - b)) if b < BITS else F.col("print")
        turned = part.select("key", F.col("print").alias("own"), rest.alias("print"))
        width = BITS - (b - a)
        cuts = [width * j // (most + 1) for j in range(most + 2)]
        keys = F.array(*[F.xxhash64("key", F.lit(j), F.shiftrightunsigned("print", lo).bitwiseAND((1 << (hi - lo)) - 1))
                         for j, (lo, hi) in enumerate(zip(cuts, cuts[1:], strict=False))])
        light = light.union(turned.select(F.explode(keys).alias("key"), F.col("own").alias("print")))
    return (light.repartition("key").sortWithinPartitions("key")
            .mapInPandas(_search(most), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its key, fingerprint and ``component_id``, the group's smallest key.

    Texts with at most ``most`` differing bits are linked, and groups hold all
    that links reach. Equal fingerprints count once in the search, however
    many texts have them. Texts without words all have fingerprint 0 and are
    linked like any other. Null keys stay and are never a group's smallest
    key, unless it has no other. ``row`` is a hash of key and text.
    """
    rows = materialize(docs.select(F.col(key).alias("doc_id"), F.xxhash64(key, text).alias("row"),
                                   fingerprints(F.col(text), words).alias("print")))
    classes = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("least")))
    tied = components(near_links(classes.select("print"), most))
    roots = classes.join(tied.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    named = roots.join(roots.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return rows.join(named.select("print", "component_id"), "print").select(
        "doc_id", "row", "print", "component_id")


def keep_one(docs: DataFrame, words: int, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with its smallest key; of repeated rows, one."""
    found = near_duplicates(docs, words, most, key, text)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = found.groupBy("component_id").agg(first.alias("kept")).select("kept.doc_id", "kept.row").alias("kept")
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("doc_id"), F.xxhash64(key, text).alias("row")).alias("rows")
    same = F.col("rows.doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("rows.row") == F.col("kept.row"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "row"]).select("doc.*")
