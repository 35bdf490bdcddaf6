"""Preparation queries: loading, cleaning, splitting, audits and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.calendar import FIRST_WEEK, LAST_WEEK, TRAIN_LAST_WEEK
from basketlab.operators import audits, cleaning, features, live_response, weekly_history
from basketlab.plans.context import RetailData
from basketlab.sources.sinks import job_folder, write_table
from basketlab.sources.tables import Tables, stream_table


def raw_table_load(spark: SparkSession, data_dir: str, typed_copy_dir: str | None = None) -> DataFrame:
    """Read the eight raw tables with declared schemas; rows and null-key rows per table.

    A missing table or declared column raises before any row is returned.
    Typed Parquet copies of the tables are written to a new folder (under
    ``typed_copy_dir`` when given, else under the job output folder).
    """
    tables = Tables(spark, data_dir)
    report = audits.raw_table_load(tables)
    audits.write_typed_tables(tables, job_folder(spark, "typed_tables", typed_copy_dir))
    return report


def clean_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean purchase lines, read back from the table written for them.

    The table is partitioned by week and lies in a new folder (under
    ``out_dir`` when given, else under the job output folder).
    """
    folder = job_folder(spark, "clean_transactions", out_dir)
    cleaning.write_clean_lines(RetailData(spark, data_dir).clean, folder)
    return spark.read.parquet(folder).select(*cleaning.CLEAN_COLUMNS)


def week_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each clean line with its train, valid or test label; one table per split is written to a new folder."""
    clean = RetailData(spark, data_dir).clean
    cleaning.write_splits(clean, job_folder(spark, "week_split", out_dir))
    return cleaning.with_week_split(clean).select(*cleaning.LINE_KEY, "split")


def fraction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 split of clean lines by position among distinct timestamps."""
    return cleaning.fraction_split(RetailData(spark, data_dir).clean)


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of the train-selected catalog (>= 2 train rows, top 10,000)."""
    return cleaning.frequent_products(RetailData(spark, data_dir).clean)


def clean_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product catalog without null ids or exact duplicates, with audit counts on each row.

    The clean catalog and its four counts (raw, invalid, duplicate, clean rows)
    are written to a new folder (under ``out_dir`` when given); the result is
    read back from the written catalog.
    """
    products = Tables(spark, data_dir).products
    clean, counts = cleaning.clean_keyed_table(products, ["product_id"])
    folder = job_folder(spark, "clean_catalog", out_dir)
    _, path = write_table(clean, folder, "products")
    audit = spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "metric string, value long")
    write_table(audit.coalesce(1), folder, "audit", fmt="json")
    stored = spark.read.parquet(path)
    return stored.select("*", *[F.lit(v).cast("long").alias(k) for k, v in counts.items()])


def campaign_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset weeks of campaign and redemption dates."""
    d = RetailData(spark, data_dir)
    return cleaning.campaign_weeks(d.campaign_info, d.redemptions)


def transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line problem counts and rows kept by cleaning and the catalog filter."""
    d = RetailData(spark, data_dir)
    return audits.transaction_audit(d.basket_lines, d.clean, cleaning.frequent_products(d.clean))


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and week range per split, with a time-order flag."""
    return audits.split_audit(RetailData(spark, data_dir).clean)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero null counts per column of every raw table."""
    return audits.missing_values(Tables(spark, data_dir))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan products, coupons and households across the tables."""
    d = RetailData(spark, data_dir)
    return audits.referential_integrity(d.clean, d.products, d.coupon_products, d.redemptions)


def contract_violations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Null and uniqueness checks of clean lines and the feature tables.

    The full report is written to a new folder first; then the run fails when
    any check did not pass.
    """
    d = RetailData(spark, data_dir)
    folder = job_folder(spark, "contract_violations", out_dir)
    audits.contract_violations(d.clean, features.product_features(d.train, d.products),
                               features.household_features(d.train, d.households)).write.parquet(folder)
    report = spark.read.parquet(folder)
    audits.assert_contracts(report)
    return report


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product train statistics with catalog metadata."""
    d = RetailData(spark, data_dir)
    return features.product_features(d.train, d.products)


def household_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household train activity with demographics."""
    d = RetailData(spark, data_dir)
    return features.household_features(d.train, d.households)


def household_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent department and category per household."""
    d = RetailData(spark, data_dir)
    return features.household_preferences(d.train, d.products)


def promotion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display and mailer placement rates per product and week."""
    d = RetailData(spark, data_dir)
    return features.promotion_features(d.store_promotions, d.clean)


def redemption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of assigned campaigns (started by week 40) each household redeemed."""
    d = RetailData(spark, data_dir)
    return features.redemption_rate(d.campaign_members, d.campaign_info, d.redemptions)


def coupon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household-product-week coupon eligibility for weeks 41 to 53."""
    d = RetailData(spark, data_dir)
    return features.coupon_features(d.train, d.coupon_products, d.campaign_members,
                                    d.campaign_info, d.redemptions)


def discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated discount cost per product with category and zero fallbacks."""
    d = RetailData(spark, data_dir)
    return features.discount_cost(d.train, d.products)


def promotion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion, coupon-eligibility and redemption flags per clean line."""
    d = RetailData(spark, data_dir)
    return features.promotion_flags(d.clean, d.store_promotions, d.coupon_products,
                                    d.campaign_members, d.redemptions)


def weekly_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase history per household and product, built from the train weeks and one week at a time after them.

    Lines are dealt into a folder for each week first, as weekly deliveries come, so that a load reads its own week only.
    The last week is loaded twice, as happens when its lines are delivered again.
    """
    store = job_folder(spark, "weekly_history")
    raw = RetailData(spark, data_dir).basket_lines
    _, path = write_table(raw, store, "incoming", partition_by=["week"])
    lines = spark.read.schema(raw.schema).parquet(path)
    weekly_history.load_weeks(lines, store, range(FIRST_WEEK, TRAIN_LAST_WEEK + 1))
    for week in [*range(TRAIN_LAST_WEEK + 1, LAST_WEEK + 1), LAST_WEEK]:
        weekly_history.load_weeks(lines, store, [week])
    return weekly_history.read_history(spark, store)


def live_campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response to every coupon campaign per day of its window, from purchase lines read as a stream."""
    d = RetailData(spark, data_dir)
    stream = stream_table(spark, data_dir, "basket_lines")
    return live_response.follow_campaigns(stream, d.campaign_info, d.coupon_products, d.campaign_members,
                                          job_folder(spark, "live_campaign_response"))
