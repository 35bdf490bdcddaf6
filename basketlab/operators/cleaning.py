"""Cleaning, splitting and catalog selection for raw purchase lines.

All steps are projections, filters and keyed aggregates. Few purchase lines
repeat another's six-column line key. ``clean_transactions`` finds them by the
keys' hashes and shuffles only these whole, for the exact-duplicate removal and
the repeated-scan merge; all others stay where they were read, in the order in
which they compress well.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.calendar import (LAST_WEEK, FIRST_WEEK, TRAIN_LAST_WEEK, VALID_LAST_WEEK,
                                          clip_week, dataset_week, week_split_label)

LINE_KEY = ["household_id", "store_id", "basket_id", "product_id", "week", "transaction_timestamp"]
MEASURES = ["quantity", "sales_value", "retail_disc", "coupon_disc", "coupon_match_disc"]
DISCOUNTS = ["retail_disc", "coupon_disc", "coupon_match_disc"]
CLEAN_COLUMNS = LINE_KEY + ["day"] + MEASURES
MARKED_BITS = 1 << 26  # bits that mark repeated line keys
KEYS_PER_TASK = 1 << 19  # line keys that one task counts in memory


def valid_purchases(lines: DataFrame) -> DataFrame:
    """Usable raw lines, copies included, with null discounts filled with 0."""
    return (
        lines.fillna(0.0, subset=DISCOUNTS)
        .filter(F.col("household_id").isNotNull() & F.col("product_id").isNotNull()
                & F.col("basket_id").isNotNull())
        .filter((F.col("quantity") > 0) & (F.col("sales_value") >= 0)
                & F.col("week").between(FIRST_WEEK, LAST_WEEK)
                & F.col("transaction_timestamp").isNotNull())
    )


def maybe_repeated(lines: DataFrame, n_lines: int, columns: Sequence[str] = LINE_KEY) -> tuple[DataFrame, DataFrame]:
    """Lines that surely stand alone under their line key (``columns``), and the rest, each with no line in common.

    A line key's hash names a bit, and the bits of keys found more than once
    are set in at most ``MARKED_BITS / 64`` numbers, which every task gets. So only hashes are
    shuffled. Other keys may share a set bit: their lines are among the rest
    too, always with all lines of the same key.

    Nearly all keys differ, so counting them before the shuffle would only fill
    memory. They are dealt first, over as many tasks as ``n_lines`` lines, about, need.
    """
    key = F.xxhash64(*columns)
    bit = F.pmod(F.col("_key"), F.lit(MARKED_BITS))
    word, mask = F.floor(bit / 64).cast("long"), F.expr("shiftleft(1L, cast(pmod(_key, 64) as int))")
    marks = (lines.select(key.alias("_key")).repartition(n_lines // KEYS_PER_TASK + 1, "_key")
             .groupBy("_key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
             .groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_marks")))
    marked = (lines.withColumn("_key", key).withColumn("_word", word)
              .join(F.broadcast(marks), "_word", "left")
              .withColumn("_hit", F.coalesce(F.col("_marks").bitwiseAND(mask) != 0, F.lit(False))))
    return tuple(marked.filter(hit).select(*lines.columns) for hit in (~F.col("_hit"), F.col("_hit")))


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Clean raw purchase lines into one row per line key.

    Drops rows without household, product or basket; fills null discounts
    with 0; keeps quantity > 0, sales >= 0, week 1..53 and a timestamp; drops
    exact duplicate rows; then merges repeated scans of the same line key by
    summing the five measures and keeping the smallest day.
    """
    alone, rest = maybe_repeated(valid_purchases(lines), lines.count())
    merged = rest.repartition(*LINE_KEY).dropDuplicates().groupBy(*LINE_KEY).agg(
        F.min("day").alias("day"),
        *[F.sum(c).alias(c) for c in MEASURES],
    )
    return alone.select(*CLEAN_COLUMNS).unionByName(merged.select(*CLEAN_COLUMNS))


def with_week_split(clean: DataFrame, train_last: int = TRAIN_LAST_WEEK,
                    valid_last: int = VALID_LAST_WEEK) -> DataFrame:
    """Add ``split``: train up to week 40, valid 41..46, test 47 and later."""
    return clean.withColumn("split", week_split_label("week", train_last, valid_last))


def train_lines(clean: DataFrame, train_last: int = TRAIN_LAST_WEEK) -> DataFrame:
    return clean.filter(F.col("week") <= train_last)


def valid_lines(clean: DataFrame, train_last: int = TRAIN_LAST_WEEK,
                valid_last: int = VALID_LAST_WEEK) -> DataFrame:
    return clean.filter(F.col("week").between(train_last + 1, valid_last))


def clean_products(products: DataFrame) -> DataFrame:
    """Catalog without null ids and without exact duplicate rows; text kept as stored."""
    return products.filter(F.col("product_id").isNotNull()).dropDuplicates()


def clean_keyed_table(df: DataFrame, keys: list[str]) -> tuple[DataFrame, dict[str, int]]:
    """Drop rows with a null key and exact duplicates.

    Returns the clean table and its audit counts (raw, invalid, duplicate and
    clean rows); raw_rows = invalid_rows + duplicate_rows + clean_rows.
    """
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    clean = df.filter(key_ok).dropDuplicates()
    raw_rows, invalid_rows = df.agg(F.count(F.lit(1)), F.count_if(~key_ok)).first()
    clean_rows = clean.count()
    counts = {"raw_rows": raw_rows, "invalid_rows": invalid_rows,
              "duplicate_rows": raw_rows - invalid_rows - clean_rows, "clean_rows": clean_rows}
    return clean, counts


def fraction_split(clean: DataFrame, train: float = 0.70, valid: float = 0.15,
                   test: float = 0.15) -> DataFrame:
    """Split lines at fractions of the n distinct timestamps.

    Positions are 1-based in ascending timestamp order; a = max(1, floor(n *
    train)), b = max(a, floor(n * (train + valid))), worked out on the decimal
    fractions as written. Positions come from a per-day distinct-timestamp
    count and a running offset over days (a small table: one row per calendar
    day), then a rank inside each day, so no single task ever orders the whole
    table. Lines are labelled in place by the two timestamps at a and b.
    """
    fractions = (train, valid, test)
    if min(fractions) < 0 or abs(sum(fractions) - 1.0) > 0.01:
        raise ValueError("split fractions must be non-negative and sum to 1 within 0.01")
    stamps = clean.select("transaction_timestamp").distinct().withColumn(
        "d", F.to_date("transaction_timestamp"))
    per_day = stamps.groupBy("d").agg(F.count(F.lit(1)).alias("n_day"))
    # One row per calendar day: the running offset is a small ordered scan.
    offsets = per_day.withColumn(
        "offset", F.coalesce(F.sum("n_day").over(
            Window.orderBy("d").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    n = per_day.agg(F.sum("n_day")).first()[0] or 0
    a = max(1, int(n * Fraction(str(train))))
    b = max(a, int(n * (Fraction(str(train)) + Fraction(str(valid)))))
    positions = (
        stamps.withColumn("pos_in_day", F.row_number().over(
            Window.partitionBy("d").orderBy("transaction_timestamp")))
        .join(F.broadcast(offsets.select("d", "offset")), "d")
        .select("transaction_timestamp",
                (F.col("offset") + F.col("pos_in_day")).alias("pos"))
    )
    # Timestamps go through the driver as text, which no time zone changes.
    last = positions.agg(*[F.max(F.when(F.col("pos") <= p, F.col("transaction_timestamp"))).cast("string")
                           for p in (a, b)]).first()
    last_train, last_valid = (F.lit(t).cast("timestamp_ntz") for t in last)
    at = F.col("transaction_timestamp")
    return clean.select(*LINE_KEY, F.when(at <= last_train, "train").when(at <= last_valid, "valid")
                        .otherwise("test").alias("split"))


def select_catalog(train: DataFrame, min_purchases: int | None = 2,
                   top_products: int | None = 10000) -> DataFrame:
    """Products by train row count: at least ``min_purchases``, then the top N.

    Returns (product_id, train_count). Ties at the cut go to the smaller id.
    """
    counts = train.groupBy("product_id").agg(F.count(F.lit(1)).alias("train_count"))
    if min_purchases is not None:
        counts = counts.filter(F.col("train_count") >= min_purchases)
    if top_products is not None:
        counts = counts.orderBy(F.col("train_count").desc(), F.col("product_id").asc()).limit(top_products)
    return counts


def frequent_products(clean: DataFrame, min_purchases: int | None = 2,
                      top_products: int | None = 10000) -> DataFrame:
    """Clean lines whose product is in the train-selected catalog, with its count."""
    split = with_week_split(clean)
    catalog = select_catalog(train_lines(clean), min_purchases, top_products)
    return split.join(catalog, "product_id").select(*LINE_KEY, "split", "train_count")


def campaign_weeks(campaign_info: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Dataset weeks for campaign and redemption dates.

    Campaign start and end weeks are clipped to 1..53 (null stays null);
    redemption weeks are not clipped. Redemptions lose exact duplicates first.
    """
    camp = campaign_info.select(
        F.lit("campaign").alias("kind"),
        F.col("campaign_id").alias("ref_id"),
        F.lit(None).cast("bigint").alias("household_id"),
        F.lit(None).cast("bigint").alias("coupon_upc"),
        F.col("start_date").alias("event_date"),
        clip_week(dataset_week("start_date")).alias("start_week"),
        clip_week(dataset_week("end_date")).alias("end_week"),
    )
    red = redemptions.dropDuplicates().select(
        F.lit("redemption").alias("kind"),
        F.col("campaign_id").alias("ref_id"),
        "household_id", "coupon_upc",
        F.col("redemption_date").alias("event_date"),
        dataset_week("redemption_date").alias("start_week"),
        F.lit(None).cast("int").alias("end_week"),
    )
    return camp.unionByName(red)


def campaigns_with_weeks(campaign_info: DataFrame) -> DataFrame:
    """campaign_info plus clipped start_week and end_week."""
    return campaign_info.withColumn("start_week", clip_week(dataset_week("start_date"))) \
        .withColumn("end_week", clip_week(dataset_week("end_date")))


def write_clean_lines(clean: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write clean lines as Parquet partitioned by week, so week filters prune files."""
    clean.write.mode(mode).partitionBy("week").parquet(path)


def write_splits(clean: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one Parquet table per split under ``path/split=<name>``."""
    with_week_split(clean).write.mode(mode).partitionBy("split").parquet(path)
