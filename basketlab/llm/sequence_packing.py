"""Token sequences of a fixed length that keep the corpus' mixture of sources.

Documents are turned into token ids and line up in one queue for each source.
Deficit round-robin serves the queues: in every round, which fills about one
sequence, a source earns credit in proportion to its share of all tokens and
sends a chunk whenever the credit covers one. What is left of the credit
carries over to the next round, so any stretch of sequences keeps the target
mixture to within a chunk for each source. A source starts with a credit that
depends on its name, so that small sources do not all come at once. Given
shares speed some sources up and slow others down until a queue is empty.

Credit grows evenly, so the round that sends a chunk follows from the chunk's
place in its queue. No task has to replay the rounds: rounds are dealt over
all partitions, and running totals over blocks of rounds carry every position
across their borders. Chunks fill the sequences without gaps; only the last
sequence of all can be short.
"""

from __future__ import annotations

import base64
import functools
import math
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.session import materialize

LENGTH = 2048
CHUNK = 512
END_ID = 1
SLICED = 1000
MARKS = {"<|endoftext|>": 50256}
WORDS_KEPT = 200_000

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space other than a blank and a line break, and the mark that WordIds cuts texts with.
ODD = re.compile("[\0\t\r\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class WordIds(dict):
    """Ids (16-bit integers) of stretches between single blanks, encoded when first met.

    ``marks`` are tokens that the vocabulary has besides its ranks; each is one id wherever it stands.
    """

    def __init__(self, path: str, marks: Mapping[str, int]):
        import tiktoken

        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.marks = {mark: np.array([i], "<u2").tobytes() for mark, i in marks.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(marks, key=len, reverse=True))) + ")") if marks else None
        if max([*ranks.values(), *marks.values()]) >= 1 << 16:
            raise ValueError("the vocabulary has more ids than 16 bits hold")
        self.encoder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        got = np.array(self.encoder.encode_ordinary(word), "<u2").tobytes()
        if len(self) < WORDS_KEPT and len(word) < 64:
            self[word] = got
        return got

    def encode(self, text: str) -> bytes:
        """The ids of a text."""
        if self.cut and self.cut.search(text):
            return b"".join(self.marks.get(part) or self.between(part) for part in self.cut.split(text) if part)
        return self.between(text)

    def between(self, text: str) -> bytes:
        """The ids of a text without marks.

        A single blank between two other characters always starts a token and
        a single line break is one, so texts with no other white space are
        encoded from one to the next. In all others, white space may share a
        token, and the text is encoded as one.
        """
        if (not text or text[0] in " \n" or text[-1] in " \n" or "  " in text or "\n\n" in text or " \n" in text
                or "\n " in text or ODD.search(text)):
            return np.array(self.encoder.encode_ordinary(text), "<u2").tobytes()
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")))


@functools.cache
def word_ids(path: str, marks: tuple[tuple[str, int], ...] = tuple(MARKS.items())) -> WordIds:
    """The vocabulary of a file, read once in each Python worker."""
    return WordIds(path, dict(marks))


def token_ids(text: Column, ranks_file: str, end_id: int = END_ID, marks: Mapping[str, int] = MARKS) -> Column:
    """The ids of a whole text and ``end_id`` after them, as a binary of little-endian 16-bit integers."""
    end, also = np.array([end_id], "<u2").tobytes(), tuple(marks.items())

    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        encode = word_ids(ranks_file, also).encode
        return pa.array([encode(t.as_py() or "") + end for t in texts], pa.binary())

    return run(text)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The ids of each cut; cuts that follow each other in the document and in a sequence become one."""
    for batch in (b[i:i + SLICED] for b in batches for i in range(0, len(b), SLICED)):
        out = []
        for key, ids, cuts in zip(batch["doc_id"], batch["ids"], batch["cuts"], strict=True):
            ids, joined = np.frombuffer(ids, "<u2"), []
            for start, length, sequence, offset in sorted(
                    (c["start"], c["length"], c["sequence_id"], c["offset"]) for c in cuts):
                last = joined[-1] if joined else [0, 0, -1, 0]
                if (last[2], last[3] + last[1]) == (sequence, offset):
                    last[1] += length
                else:
                    joined.append([start, length, sequence, offset])
            out += [(key, s, n, ids[s:s + n].astype("<u4").tobytes(), len(ids), q, o) for s, n, q, o in joined]
        yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                           ).astype({"doc_id": "Int64"})


def layout(sizes: DataFrame, length: int = LENGTH, chunk: int = CHUNK, shares: Mapping[str, float] | None = None) -> DataFrame:
    """Where each document's tokens go: (row, start, length, sequence_id, offset).

    ``sizes`` has a number ``row`` from ``monotonically_increasing_id``, the
    ``source`` and ``n``, the document's tokens, of which there are some.
    ``shares`` is as in ``pack``.
    """
    total = sizes.agg(F.sum("n")).first()[0] or 0
    filled = rounds = max(1, math.ceil(total / length))
    sizes = sizes.withColumn("part", F.shiftright("row", 33))
    queue = Window.partitionBy("source")
    earlier = Window.unboundedPreceding, -1
    parts = sizes.groupBy("source", "part").agg(F.sum("n").alias("n")).select(
        "source", "part", F.sum("n").over(queue).alias("of_source"),
        F.coalesce(F.sum("n").over(queue.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    pace = F.col("of_source")  # tokens that a source sends in as many rounds as the corpus fills sequences
    if shares:
        given = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("source")]
        pace = F.coalesce(given * total, pace)
        rounds = max(1, math.ceil(rounds * (parts.agg(F.max(F.col("of_source") / pace)).first()[0] or 1)))
    inside = Window.partitionBy("source", "part").orderBy("row").rowsBetween(*earlier)
    placed = sizes.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(
        parts, ["source", "part"]).withColumn("at", F.col("before") + F.col("inside"))
    pieces = placed.select("*", F.explode(F.sequence(F.expr(f"at div {chunk}"), F.expr(f"(at + n - 1) div {chunk}")))
                           .alias("chunk")).select(
        "row", "source", F.greatest(F.col("chunk") * chunk, "at").alias("from"),
        F.least((F.col("chunk") + 1) * chunk, F.col("at") + F.col("n")).alias("to"), "at",
        # The credit that sends the chunk, in parts of what the source earns while the corpus fills its sequences.
        ((F.col("chunk") * chunk + F.pmod(F.xxhash64("source"), F.lit(9973)) / 9973
          * F.least(F.lit(chunk), F.col("of_source") - F.col("chunk") * chunk)) / pace).alias("credit"))
    width = math.isqrt(rounds) + 1
    pieces = pieces.withColumn("round", F.least(F.floor(F.col("credit") * filled), F.lit(rounds - 1))).withColumns(
        {"block": F.expr(f"round div {width}"), "n": F.col("to") - F.col("from")})
    blocks = pieces.groupBy("block").agg(F.sum("n").alias("n")).select("block", F.coalesce(
        F.sum("n").over(Window.orderBy("block").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    order = Window.partitionBy("block").orderBy("round", "source", "from").rowsBetween(*earlier)
    sent = pieces.withColumn("inside", F.coalesce(F.sum("n").over(order), F.lit(0))).join(blocks, "block").withColumn(
        "position", F.col("before") + F.col("inside"))
    return sent.select("*", F.explode(F.sequence(F.expr(f"position div {length}"), F.expr(
        f"(position + n - 1) div {length}"))).alias("sequence_id")).withColumns(
        {"lo": F.greatest("position", F.col("sequence_id") * length),
         "hi": F.least(F.col("position") + F.col("n"), (F.col("sequence_id") + 1) * length)}).select(
        "row", (F.col("from") - F.col("at") + F.col("lo") - F.col("position")).alias("start"),
        (F.col("hi") - F.col("lo")).alias("length"), "sequence_id",
        (F.col("lo") - F.col("sequence_id") * length).alias("offset"))


def pack(docs: DataFrame, ranks_file: str, length: int = LENGTH, chunk: int = CHUNK, key: str = "doc_id",
         source: str = "source", text: str = "text", shares: Mapping[str, float] | None = None,
         marks: Mapping[str, int] = MARKS) -> DataFrame:
    """One row for each piece of a document: where it stands in the document and in a sequence, and its ids.

    Every token lies in exactly one piece. ``ids`` is a binary of
    little-endian 32-bit integers; ``doc_tokens`` counts the whole document's
    ids. A null or empty text is a document of the end id alone, a null source
    is a source of its own, and repeated rows are packed as often as they come.
    ``ranks_file`` is a path that every executor can read, and ``marks`` are
    the vocabulary's tokens that it doesn't list, with their ids.

    Sources keep their share of the corpus throughout. ``shares`` may give some
    of them another one, above 0; it holds until a source has run out, and the
    others then fill the sequences in proportion. No token is left out.
    """
    rows = materialize(docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(source).cast("string"), F.lit(
        "\0")).alias("source"), token_ids(F.col(text), ranks_file, marks=marks).alias("ids")).withColumn(
        "row", F.monotonically_increasing_id()))
    sizes = rows.select("row", "source", (F.octet_length("ids") / 2).cast("long").alias("n"))
    cuts = layout(sizes, length, chunk, shares).groupBy("row").agg(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("cuts"))
    return rows.select("row", "doc_id", "ids").join(cuts, "row").select("doc_id", "ids", "cuts").mapInPandas(
        _slices, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
