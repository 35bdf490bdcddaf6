"""Language identification by rank-order character profiles.

A language's profile lists its most frequent runs of one to three characters,
most frequent first. A text gets the same kind of list. Its out-of-place
distance to a profile adds up, over the text's runs, how far each one's rank
is from its rank in the profile; a run that the profile lacks counts as the
profile's full length. The nearest profile names the language.

Texts are lower-cased and everything but letters becomes one blank, so that
runs also mark where words start and end.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
PROFILE_SIZE = 400
TRAIN_ROWS = 20_000


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of one to three characters in a text, each packed into an integer, and their counts."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    code = np.where(_letters()[code], code, 32)
    code = np.concatenate(([32], code, [32]))
    code = code[np.concatenate(([True], (code[1:] != 32) | (code[:-1] != 32)))]
    two = (code[:-1] << 21) | code[1:]
    three = (two[:-1] << 21) | code[2:]
    return np.unique(np.concatenate((code[code != 32], two, three)), return_counts=True)


def ranked(run: np.ndarray, count: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent runs, most frequent first; equal counts by the packed value."""
    return run[np.argsort(-count, kind="stable")[:size]]


def train_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE,
                   rows: int = TRAIN_ROWS, key: Column | None = None) -> DataFrame:
    """(lang, run, rank) of each language's most frequent character runs.

    Learns from at most about ``rows`` labelled texts of each language,
    chosen by a hash of ``key`` (by default of the text); with fewer, from
    all. Rows without text or language teach nothing.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"),
                           (F.xxhash64(F.col(text) if key is None else key) % 1_000_003).alias("draw")
                           ).filter("text is not null and lang is not null")
    share = labelled.groupBy("lang").agg((F.lit(rows) / F.count("*")).alias("share"))
    # One row a language: as small as the list of languages itself.
    drawn = labelled.join(F.broadcast(share), "lang").filter(F.abs("draw") < F.col("share") * 1_000_003)

    def count(batches):
        for batch in batches:
            for name, part in batch.groupby("lang"):
                found = [runs(t) for t in part["text"]]
                every = np.concatenate([r for r, _ in found])
                run, place = np.unique(every, return_inverse=True)
                yield pd.DataFrame({"lang": name, "run": run,
                                    "n": np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)})

    counts = drawn.select("lang", "text").mapInPandas(count, "lang string, run long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "run")
    return (counts.groupBy("lang", "run").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
            .select("lang", "run", "rank"))


class Profiles:
    """Profiles laid out for looking up many runs at once."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int):
        self.size = size
        self.langs = sorted({r[0] for r in rows})
        self.run = np.unique(np.array([r[1] for r in rows], np.int64))
        self.rank = np.full((len(self.langs), len(self.run) + 1), -1, np.int32)
        place = {name: i for i, name in enumerate(self.langs)}
        for name, run, rank in rows:
            self.rank[place[name], np.searchsorted(self.run, run)] = rank - 1

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (nothing shared) to 1 (the same ranks)."""
        if not self.langs or not text:
            return UNKNOWN, 0.0
        own = ranked(*runs(text), self.size)
        if not len(own):
            return UNKNOWN, 0.0
        place = np.searchsorted(self.run, own)
        place[self.run[np.minimum(place, len(self.run) - 1)] != own] = len(self.run)
        there = self.rank[:, place]
        out = np.where(there < 0, self.size, np.abs(there - np.arange(len(own)))).sum(1)
        best = int(np.argmin(out))
        return self.langs[best], float(1 - out[best] / (self.size * len(own)))


def identify(docs: DataFrame, profiles: DataFrame, text: str = "text", out: str = "language",
             size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with a struct (lang, score) for every whole text in column ``out``.

    A text that is null or has no letter is ``und`` with score 0. Among
    equally near languages the first by name wins. The profiles, at most
    ``size`` rows for each language, travel to every task.
    """
    model = Profiles([tuple(r) for r in profiles.select("lang", "run", "rank").collect()], size)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"])

    # Without this mark, a filter on the result would predict every text a second time.
    return docs.withColumn(out, predict.asNondeterministic()(F.col(text)))
