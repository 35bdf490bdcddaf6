"""Data-quality audits and output contracts.

Audits report counts, so each is one aggregate pass per table; the handful of
resulting numbers become a small long-form report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.operators.cleaning import maybe_repeated, with_week_split
from basketlab.sources.tables import KEY_COLUMNS, SCHEMAS, Tables

METRIC_SCHEMA = T.StructType([T.StructField("metric", T.StringType(), False),
                              T.StructField("value", T.LongType(), True)])


class ContractViolation(AssertionError):
    """An output table broke its null or uniqueness contract."""


def _metric_table(spark: SparkSession, pairs: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame([(m, int(v) if v is not None else None) for m, v in pairs],
                                 METRIC_SCHEMA)


def raw_table_load(tables: Tables) -> DataFrame:
    """Rows and rows with a null key per raw table, one aggregate per table."""
    parts = []
    for name, keys in KEY_COLUMNS.items():
        df = tables.table(name)
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        parts.append(df.agg(F.lit(name).alias("table_name"),
                            F.count(F.lit(1)).alias("row_count"),
                            F.count_if(null_key).alias("null_key_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_typed_tables(tables: Tables, out_dir: str, mode: str = "errorifexists") -> None:
    """Write typed Parquet copies of the raw tables."""
    import os
    for name in SCHEMAS:
        tables.table(name).write.mode(mode).parquet(os.path.join(out_dir, name))


def transaction_audit(lines: DataFrame, clean: DataFrame, catalog_lines: DataFrame) -> DataFrame:
    """Counts of raw line problems and of rows kept by cleaning and the catalog filter."""
    row = lines.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("quantity") <= 0).alias("nonpositive_quantity"),
        F.count_if(F.col("sales_value") < 0).alias("negative_sales"),
        F.count_if(F.col("week").isNull() | ~F.col("week").between(1, 53)).alias("invalid_week"),
    ).first()
    # only lines that may share household, basket and product with another are compared
    basket_product = ["household_id", "basket_id", "product_id"]
    _, rest = maybe_repeated(lines, row["raw_rows"], basket_product)
    copies = rest.groupBy(*rest.columns).agg(F.count(F.lit(1)).alias("copies"))
    repeats = copies.groupBy(*basket_product).agg(F.sum("copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines")).agg(
        F.coalesce(F.sum(F.col("lines") - F.col("distinct_lines")), F.lit(0)).alias("exact"),
        F.coalesce(F.sum(F.col("lines") - 1), F.lit(0)).alias("basket_product")).first()
    pairs = [
        ("raw_rows", row["raw_rows"]),
        ("nonpositive_quantity", row["nonpositive_quantity"]),
        ("negative_sales", row["negative_sales"]),
        ("invalid_week", row["invalid_week"]),
        ("exact_duplicates", repeats["exact"]),
        ("repeated_basket_product", repeats["basket_product"]),
        ("clean_rows", clean.count()),
        ("catalog_rows", catalog_lines.count()),
    ]
    return _metric_table(lines.sparkSession, pairs)


def split_audit(clean: DataFrame) -> DataFrame:
    """Rows and week range per non-empty split, and whether the splits are time-ordered."""
    per = (with_week_split(clean).groupBy("split")
           .agg(F.count(F.lit(1)).alias("rows"), F.min("week").alias("min_week"),
                F.max("week").alias("max_week")))
    ranges = {r["split"]: (r["min_week"], r["max_week"]) for r in per.collect()}
    present = [s for s in ("train", "valid", "test") if s in ranges]
    ordered = True
    for a, b in zip(present, present[1:]):
        if not ranges[a][1] < ranges[b][0]:
            ordered = False
    for s in present:
        if ranges[s][0] > ranges[s][1]:
            ordered = False
    return per.withColumn("ordered", F.lit(ordered))


def missing_values(tables: Tables) -> DataFrame:
    """Null count per column of every raw table, only where above zero."""
    parts = []
    for name, schema in SCHEMAS.items():
        df = tables.table(name)
        counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in schema.fields])
        stack = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                             F.col(f.name).alias("null_rows"))
                                    for f in schema.fields]))
        parts.append(counts.select(F.lit(name).alias("table_name"), stack.alias("c"))
                     .select("table_name", "c.column_name", "c.null_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("null_rows") > 0)


def referential_integrity(clean: DataFrame, products: DataFrame, coupon_products: DataFrame,
                          redemptions: DataFrame) -> DataFrame:
    """Distinct orphan counts across the retail tables."""
    known = products.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    line_missing = (clean.select("product_id").distinct()
                    .join(known, "product_id", "left_anti").count())
    coupon_missing = (coupon_products.select("product_id").filter(F.col("product_id").isNotNull())
                      .distinct().join(known, "product_id", "left_anti").count())
    issued = coupon_products.select("coupon_upc").distinct()
    redeemed_missing = (redemptions.select("coupon_upc").filter(F.col("coupon_upc").isNotNull())
                        .distinct().join(issued, "coupon_upc", "left_anti").count())
    split = with_week_split(clean).select("household_id", "split").distinct()
    train_hh = split.filter(F.col("split") == "train").select("household_id")
    valid_no = (split.filter(F.col("split") == "valid").select("household_id")
                .join(train_hh, "household_id", "left_anti").count())
    test_no = (split.filter(F.col("split") == "test").select("household_id")
               .join(train_hh, "household_id", "left_anti").count())
    return _metric_table(clean.sparkSession, [
        ("line_products_missing", line_missing), ("coupon_products_missing", coupon_missing),
        ("redeemed_coupons_missing", redeemed_missing), ("valid_households_no_train", valid_no),
        ("test_households_no_train", test_no)])


def contract_violations(clean: DataFrame, product_features: DataFrame,
                        household_features: DataFrame) -> DataFrame:
    """Every output contract check with its violation count and pass flag."""
    required = ["household_id", "product_id", "basket_id", "transaction_timestamp", "week"]
    nulls = clean.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
    checks = [(f"clean_lines.{c}.nulls", nulls[c]) for c in required]
    pf = product_features.agg(F.count(F.lit(1)), F.count_distinct("product_id")).first()
    hf = household_features.agg(F.count(F.lit(1)), F.count_distinct("household_id")).first()
    checks.append(("product_features.product_id.duplicates", pf[0] - pf[1]))
    checks.append(("household_features.household_id.duplicates", hf[0] - hf[1]))
    schema = T.StructType([T.StructField("check_name", T.StringType(), False),
                           T.StructField("violations", T.LongType(), False),
                           T.StructField("passed", T.BooleanType(), False)])
    return clean.sparkSession.createDataFrame([(n, int(v), int(v) == 0) for n, v in checks], schema)


def assert_contracts(violations: DataFrame) -> None:
    """Raise when any contract check failed."""
    failed = [r["check_name"] for r in violations.filter(~F.col("passed")).collect()]
    if failed:
        raise ContractViolation(f"contract checks failed: {failed}")
