"""Typed reads of the eight raw retail tables.

Every table is read with a declared schema so that a scan never infers types,
and the file's own schema is checked first: a missing table or a missing
declared column fails the read instead of silently producing nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.sources.sinks import path_exists

L, I, S, D, TS, DT = (T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(),
                      T.TimestampNTZType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "basket_lines": _schema(
        ("household_id", L), ("basket_id", L), ("product_id", L), ("store_id", L),
        ("transaction_timestamp", TS), ("day", I), ("week", I), ("quantity", L),
        ("sales_value", D), ("retail_disc", D), ("coupon_disc", D), ("coupon_match_disc", D)),
    "products": _schema(
        ("product_id", L), ("manufacturer_id", L), ("department", S), ("brand", S),
        ("product_category", S), ("product_type", S), ("package_size", S)),
    "households": _schema(
        ("household_id", L), ("age", S), ("income", S), ("home_ownership", S),
        ("marital_status", S), ("household_size", S), ("household_comp", S), ("kids_count", S)),
    "store_promotions": _schema(
        ("product_id", L), ("store_id", L), ("week", I), ("display_location", S),
        ("mailer_location", S)),
    "campaign_info": _schema(
        ("campaign_id", L), ("campaign_type", S), ("start_date", DT), ("end_date", DT)),
    "coupon_products": _schema(("coupon_upc", L), ("product_id", L), ("campaign_id", L)),
    "campaign_members": _schema(("campaign_id", L), ("household_id", L)),
    "redemptions": _schema(
        ("household_id", L), ("coupon_upc", L), ("campaign_id", L), ("redemption_date", DT)),
}

# Next-basket lists that another model delivered; only queries that use such lists need the table.
OUTSIDE_SCHEMAS: dict[str, T.StructType] = {
    "basket_lists": _schema(("household_id", L), ("product_id", L), ("base_score", D), ("model_name", S),
                            ("base_rank", I)),
}

# Other names under which retailers export the columns of purchase lines.
COLUMN_ALIASES: dict[str, str] = {
    "household_key": "household_id",
    "upc": "product_id",
    "transaction_id": "basket_id",
    "store": "store_id",
    "trans_time": "transaction_timestamp",
    "transaction_day": "day",
    "week_no": "week",
    "qty": "quantity",
    "amount": "sales_value",
    "retail_discount": "retail_disc",
    "coupon_discount": "coupon_disc",
    "coupon_match_discount": "coupon_match_disc",
}

# Columns whose null makes a row unusable, per table (the table's key).
KEY_COLUMNS: dict[str, list[str]] = {
    "basket_lines": ["household_id", "product_id", "basket_id"],
    "products": ["product_id"],
    "households": ["household_id"],
    "store_promotions": ["product_id", "store_id"],
    "campaign_info": ["campaign_id"],
    "coupon_products": ["coupon_upc", "product_id", "campaign_id"],
    "campaign_members": ["campaign_id", "household_id"],
    "redemptions": ["household_id", "coupon_upc", "campaign_id"],
}

TABLE_NAMES = list(SCHEMAS)


class MissingInputError(ValueError):
    """A required table or declared column is absent."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema.

    Parquet footers are checked for every declared column; CSV files are read
    by ``read_export``.
    """
    schema = SCHEMAS.get(name) or OUTSIDE_SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if not path_exists(spark, path):
        raise MissingInputError(f"table {name!r} not found at {path}")
    if fmt == "parquet":
        present = {f.name.lower() for f in spark.read.parquet(path).schema.fields}
        missing = [f.name for f in schema.fields if f.name.lower() not in present]
        if missing:
            raise MissingInputError(f"table {name!r} lacks declared columns {missing}")
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_export(spark, path, name)
    raise ValueError(f"unsupported format {fmt!r}")


def _normalize_name(name: str) -> str:
    """Trim, lower-case, and turn spaces and hyphens into underscores."""
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def read_export(spark: SparkSession, path: str, name: str = "basket_lines") -> DataFrame:
    """Read a CSV export with a header as the table ``name``, with standard names and types.

    Headers are normalised first. A column under its standard name is used as
    it is; where that is absent, a column named in ``COLUMN_ALIASES`` stands
    for it, and where both are absent the load fails. Columns may come in any
    order. Text that is no valid value of its column's type becomes null.
    """
    raw = spark.read.option("header", True).csv(path)
    place: dict[str, int] = {}
    for i, header in enumerate(raw.columns):
        place.setdefault(_normalize_name(header), i)
    for alias, standard in COLUMN_ALIASES.items():
        if alias in place:
            place.setdefault(standard, place[alias])
    fields = SCHEMAS[name].fields
    missing = [f.name for f in fields if f.name not in place]
    if missing:
        raise MissingInputError(f"table {name!r} lacks columns {missing}, also under other names")
    text = raw.toDF(*[f"_{i}" for i in range(len(raw.columns))])
    return text.select(*[F.trim(f"_{place[f.name]}").try_cast(f.dataType).alias(f.name) if f.dataType != S
                         else F.col(f"_{place[f.name]}").alias(f.name) for f in fields])


class Tables:
    """Lazily read raw tables of one data folder, each at most once."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in {**SCHEMAS, **OUTSIDE_SCHEMAS}:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name, self.fmt)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """A raw Parquet table, one file or a folder of them, as a stream of its files.

    A stream takes a single file only where the path is a pattern, here one that matches just the table.
    """
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(table_path(data_dir, name, "{parquet}")))
