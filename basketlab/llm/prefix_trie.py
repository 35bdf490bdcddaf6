"""The prefix trie of a set of conversations, with totals of every subtree.

Conversations that begin with the same turns share nodes. What a node saves is
the text that need not be processed again for the conversations after the
first, so the totals show where a cache of prefixes pays.

A node is known by a 128-bit digest chained over its turns, so texts are read
once and never moved. Totals rise by time-forward processing: nodes are sorted
from the deepest level to the root, each takes the totals sent to it from a
priority queue and sends its own on to its parent. The queue spills to the
task's disk, so neither wide levels nor long conversations need memory.

Subtrees below the busiest nodes are shards, processed side by side. A node is
busy if more than one in ``SHARES`` of all conversations pass it; there are at
most ``SHARES`` times the mean length of a conversation. Shard roots
report to these, and a last pass takes the totals up to the root.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.session import materialize

SHARES = 256
QUEUED = 200_000
RUN = 1000
ROOT = bytes(16)
STEPS = "conv_id long, depth long, node binary, parent binary, bytes long, ends boolean"
TOTALS = ("depth long, node binary, parent binary, conv_id long, n_convs long, top boolean, n_children long, n_leaves long, "
          "saved_bytes long")


class SpillingQueue:
    """A priority queue that holds at most ``limit`` entries in memory and the rest in sorted runs on disk."""

    def __init__(self, limit: int):
        self.limit, self.near, self.runs = limit, [], []

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.near, entry)
        if len(self.near) > self.limit:
            self._open(self._spilled(sorted(self.near)))
            self.near = []

    def _spilled(self, entries: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()
        for at in range(0, len(entries), RUN):
            pickle.dump(entries[at:at + RUN], file)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                for _ in range(0, size, RUN):
                    yield from pickle.load(file)

        size = len(entries)
        return read()

    def _open(self, run: Iterator[tuple]) -> None:
        first = next(run, None)
        if first is not None:
            heapq.heappush(self.runs, (first, id(run), run))

    def first(self) -> tuple | None:
        """The smallest entry, which stays in the queue."""
        heads = [h for h in (self.near[:1], [r[0] for r in self.runs[:1]]) if h]
        return min(heads)[0] if heads else None

    def pop(self) -> tuple:
        if not self.runs or (self.near and self.near[0] <= self.runs[0][0]):
            return heapq.heappop(self.near)
        entry, _, run = heapq.heappop(self.runs)
        self._open(run)
        return entry


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A step for each turn, and one for the start; rows come sorted by conversation and turn."""
    names = ["conv_id", "depth", "node", "parent", "bytes", "ends"]
    held = None  # a step is sent once it is known whether another follows
    for batch in batches:
        out = []
        for conv, said, size in zip(*(batch[c].to_pylist() for c in ("conv_id", "said", "bytes")), strict=True):
            if said is None:
                step = conv, 0, ROOT, None, 0
            else:
                step = conv, held[1] + 1, xxhash.xxh3_128_digest(held[2] + said), held[2], size
            if held is not None:
                out.append((*held, held[0] != conv))
            held = step
        yield _batch(out, names, STEPS)
    if held is not None:
        yield _batch([(*held, True)], names, STEPS)


def _batch(rows: list[tuple], names: list[str], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, kinds[part.split()[1]]) for c, part in zip(columns, schema.split(", "), strict=True)],
                           names)


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of each node's subtree; nodes come from the deepest level upwards, and by digest within a level."""
    names = [part.split()[0] for part in TOTALS.split(", ")]
    queue = SpillingQueue(QUEUED)
    for batch in batches:
        out = []
        for row in zip(*(batch[c].to_pylist() for c in [*names, "bytes"]), strict=True):
            depth, node, parent, conv, n_convs, top, children, leaves, saved, size = row
            while (message := queue.first()) is not None and message[:2] == (-depth, node):
                queue.pop()
                children, leaves, saved = children + 1, leaves + message[2], saved + message[3]
            leaves, saved = leaves or 1, saved + (n_convs - 1) * size
            if not top:
                queue.push((1 - depth, parent, leaves, saved))
            out.append((depth, node, parent, conv, n_convs, top, children, leaves, saved))
        yield _batch(out, names, TOTALS)


def _ending(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids for each node; rows come sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        out = []
        for at, conv in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if at == node:
                digest.update(b",%d" % conv)
            else:
                if node is not None:
                    out.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(b"%d" % conv)
        yield _batch(out, ["node", "ends_sha256"], "node binary, ends_sha256 string")
    if node is not None:
        yield _batch([(node, digest.hexdigest())], ["node", "ends_sha256"], "node binary, ends_sha256 string")


def _totals(nodes: DataFrame) -> DataFrame:
    return nodes.sortWithinPartitions(F.desc("depth"), "node").mapInArrow(_forward, TOTALS)


def trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
         role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one on.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` its number of turns; together they name
    the node. ``parent_conv_id`` is that of the node one turn shorter. ``n_convs`` counts conversations, ``n_children``
    nodes one turn longer. Over the node and all below it, ``n_leaves`` counts nodes without children, and
    ``saved_bytes`` adds up the bytes of each node's last text for every conversation but one. ``ends_sha256`` is the
    SHA-256 of the ids, in order and comma-joined, of the conversations that end here.

    Turns are equal if role and text are; null counts as empty. They are in the order of ``turn``, null first, and
    those that share a number in the order of their digests. Repeated rows are turns of their own. Rows without a
    ``key`` take no part. ``conversations`` may name conversations without turns, which end at the root. Other
    columns are ignored. Without conversations there are no nodes.
    """
    spoken = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    said = F.unhex(F.md5(F.concat(F.octet_length(spoken[0]).cast("string"), F.lit(":"), *spoken)))
    rows = turns.select(F.col(key).cast("long").alias("conv_id"), F.col(turn).alias("turn"), said.alias("said"),
                        F.octet_length(spoken[1]).cast("long").alias("bytes")).filter("conv_id is not null")
    ids = rows.select("conv_id") if conversations is None else rows.select("conv_id").unionByName(
        conversations.select(F.col(key).cast("long").alias("conv_id")).dropna())
    starts = ids.distinct()
    steps = materialize(rows.unionByName(starts, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("said").isNotNull(), F.asc_nulls_first("turn"), "said").select("conv_id", "said", "bytes").mapInArrow(
        _chained, STEPS))

    nodes = materialize(steps.groupBy("node", "parent", "depth", "bytes").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).withColumns(
        {c: F.lit(0).cast("long") for c in ("n_children", "n_leaves", "saved_bytes")}))
    total = nodes.agg(F.max("n_convs")).first()[0] or 0
    busy, calm = F.col("n_convs") * SHARES > total, F.col("n_convs") * SHARES <= total
    above = F.broadcast(nodes.filter(busy).select("node"))
    # The first node on a conversation's way that isn't busy is its shard's root.
    roots = steps.join(above.withColumnRenamed("node", "parent"), "parent", "left_semi").join(above, "node", "left_anti").select(
        "conv_id", F.col("node").alias("shard"))
    lower = materialize(_totals(nodes.filter(calm).join(roots, "conv_id").withColumn(
        "top", F.col("node") == F.col("shard")).repartition("shard")))
    reports = lower.filter("top").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"))
    counts = ["n_children", "n_leaves", "saved_bytes"]
    upper = _totals(nodes.filter(busy).drop(*counts).join(reports, "node", "left").fillna(0, counts).withColumn(
        "top", F.col("depth") == 0).coalesce(1))

    ends = steps.filter("ends").select("node", "conv_id").repartition("node").sortWithinPartitions(
        "node", "conv_id").mapInArrow(_ending, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return lower.unionByName(upper).join(parents, "parent", "left").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
