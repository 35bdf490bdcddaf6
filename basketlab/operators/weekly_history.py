"""A stored purchase history that new weeks are loaded into.

The store keeps one row per household, product and week, and a record of
which load last brought each week. Loading a week reads only that week's
lines and adds files; a week loaded again takes the place of its earlier
rows. A load writes to a new folder and counts once its record is written, so
a broken one changes nothing and can be repeated. One load runs at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.calendar import days_between
from basketlab.operators.cleaning import clean_transactions
from basketlab.sources.sinks import path_exists

USER, ITEM = "household_id", "product_id"


def _loads(spark: SparkSession, store: str) -> DataFrame | None:
    path = os.path.join(store, "loads")
    return spark.read.schema("load int, week int, part string").parquet(path) if path_exists(spark, path) else None


def load_weeks(lines: DataFrame, store: str, weeks: Sequence[int]) -> None:
    """Bring the raw purchase ``lines`` of ``weeks`` into the history at ``store``."""
    spark = lines.sparkSession
    done = _loads(spark, store)
    number = 0 if done is None else done.agg(F.max("load")).first()[0] + 1
    clean = clean_transactions(lines.filter(F.col("week").isin(list(weeks))))
    rows = clean.groupBy(USER, ITEM, "week").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"),
        F.min("transaction_timestamp").alias("first_purchase"), F.max("transaction_timestamp").alias("last_purchase"))
    part = f"p{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(os.path.join(store, "weeks", f"part={part}"))
    record = spark.createDataFrame([(number, int(w), part) for w in weeks], "load int, week int, part string")
    record.coalesce(1).write.mode("append").parquet(os.path.join(store, "loads"))


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """Each household's purchases of each product over all loaded weeks.

    ``mean_gap_days`` is the mean time between purchase lines, null for a
    single line.
    """
    latest = _loads(spark, store).groupBy("week").agg(F.max_by("part", "load").alias("part"))
    rows = spark.read.parquet(os.path.join(store, "weeks")).join(F.broadcast(latest), ["week", "part"], "left_semi")
    total = rows.groupBy(USER, ITEM).agg(
        F.sum("line_count").alias("line_count"), F.sum("units").alias("units"),
        F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"))
    gaps = F.when(F.col("line_count") > 1, F.col("line_count") - 1)
    return total.withColumn("mean_gap_days", days_between(F.col("last_purchase"), F.col("first_purchase")) / gaps)
