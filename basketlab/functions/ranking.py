"""Ranking helpers shared by users, products and campaign exposures.

``top_k`` numbers rows inside each group with ``row_number`` and keeps the
first k. Spark plans this as a window with a group limit, so each task keeps at
most k rows per group before the final sort; a hot group never has to be held
whole by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _cols(items: Sequence[ColumnLike] | ColumnLike) -> list[ColumnLike]:
    if isinstance(items, (str, Column)):
        return [items]
    return list(items)


def top_k(df: DataFrame, by: Sequence[ColumnLike] | ColumnLike,
          order: Sequence[Column] | Column, k: int | None, rank_col: str = "rank") -> DataFrame:
    """Add a 1-based ``rank_col`` per group in ``order`` and keep ranks <= k.

    ``order`` must be a total order inside the group (end it with an id) so the
    cut-off is deterministic. ``k=None`` numbers every row.
    """
    if k is not None and k <= 0:
        raise ValueError("k must be positive")
    w = Window.partitionBy(*_cols(by)).orderBy(*_cols(order))
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= k)
    return ranked


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """1-based position of every row in a total ``order`` over the whole frame.

    Rows are range-partitioned and sorted inside each partition; a row's
    position is its index inside the partition plus the row count of all
    earlier partitions. The partition counts form a table with one row per
    partition, the only part ordered in a single task. The range-partitioned
    frame is checkpointed so both uses see the same partitioning.
    """
    from basketlab.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_local")).checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, (F.col("_off") + F.col("_local") + 1).cast("long"))
            .drop("_pid", "_local", "_off"))


def minmax_by_group(value: ColumnLike, by: Sequence[ColumnLike] | ColumnLike,
                    constant: float = 0.0) -> Column:
    """``(v - min) / (max - min)`` over the group; a constant group gives ``constant``."""
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*_cols(by))
    lo, hi = F.min(v).over(w), F.max(v).over(w)
    return F.when(hi > lo, (v - lo) / (hi - lo)).otherwise(F.lit(constant))


def stable(value: ColumnLike, digits: int = 9) -> Column:
    """Round a score before ranking so float noise cannot break mathematical ties."""
    v = F.col(value) if isinstance(value, str) else value
    return F.round(v, digits)


def top_k_salted(df: DataFrame, by: Sequence[ColumnLike] | ColumnLike,
                 order: Sequence[Column] | Column, k: int, rank_col: str = "rank",
                 salt: ColumnLike | None = None, buckets: int = 64) -> DataFrame:
    """Exact top-k per group for groups too large for one task.

    Rows are first ranked inside (group, salt bucket) and cut to k there; the
    group's true top k is contained in the union of its buckets' top k, so
    the second ranking over at most ``buckets x k`` rows per group is exact.
    ``salt`` defaults to a hash of the whole row.
    """
    keys = _cols(by)
    order = _cols(order)
    s = F.col(salt) if isinstance(salt, str) else salt
    if s is None:
        s = F.xxhash64(*df.columns)
    salted = df.withColumn("_salt", F.pmod(s, F.lit(buckets)))
    first = top_k(salted, [*keys, F.col("_salt")], order, k, "_bucket_rank")
    return top_k(first.drop("_salt", "_bucket_rank"), keys, order, k, rank_col)
