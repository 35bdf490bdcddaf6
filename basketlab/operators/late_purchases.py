"""Purchases that came too late: what households bought after a portfolio's response window.

A listed product, or another product of its category, bought after the window
shows that a recommendation was right but early. Portfolios meet only the
purchases of their own household in the listed categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.calendar import days_between
from basketlab.operators.campaigns import RESPONSE_DAYS

USER, ITEM = "household_id", "product_id"
PORTFOLIO = [USER, "start_date"]


def with_window(portfolios: DataFrame, days: int = RESPONSE_DAYS) -> DataFrame:
    """Portfolio rows with the first and last instant of their response window, ``ws`` and ``we``."""
    return (portfolios.select(*PORTFOLIO, "slot", ITEM)
            .withColumn("ws", F.col("start_date").cast("timestamp_ntz"))
            .withColumn("we", F.col("ws") + F.expr(f"INTERVAL {days} DAYS")))


def portfolios_with_hit(items: DataFrame, clean: DataFrame) -> DataFrame:
    """Portfolios of which a listed product was bought inside the window (both ends count).

    Each row is exploded into the window's calendar days and joined on them.
    """
    lines = clean.select(USER, ITEM, "transaction_timestamp", F.to_date("transaction_timestamp").alias("d"))
    days = items.select("*", F.explode(F.sequence(F.to_date("ws"), F.to_date("we"))).alias("d"))
    return (days.join(lines, [USER, ITEM, "d"])
            .filter(F.col("transaction_timestamp").between(F.col("ws"), F.col("we")))
            .select(*PORTFOLIO).distinct())


def late_purchases(portfolios: DataFrame, clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """First purchases after the window, one row for each listed product or category bought later.

    ``kind`` is ``product`` for a listed product, ``category`` for any product
    of a listed category, and ``category_only`` where only products outside
    the portfolio count. A category stands in its first slot. Equal times go
    to the smaller product id. ``no_hit`` marks portfolios without a purchase
    inside the window; a null category matches nothing.
    """
    items = with_window(portfolios)
    cats = catalog.select(ITEM, "product_category").filter(F.col("product_category").isNotNull())
    purchase = F.struct(F.col("transaction_timestamp").alias("at"), F.col("bought").alias("item"))
    lines = clean.select(USER, F.col(ITEM).alias("bought"), "transaction_timestamp").distinct()
    later = F.col("transaction_timestamp") > F.col("we")

    product = (items.join(lines, (items[USER] == lines[USER]) & (items[ITEM] == lines["bought"]) & later)
               .drop(lines[USER]).groupBy(*PORTFOLIO, "slot", ITEM, "we").agg(F.min(purchase).alias("first"))
               .withColumn("kind", F.lit("product")))

    listed = items.groupBy(*PORTFOLIO).agg(F.collect_set(ITEM).alias("listed"))
    slots = (items.join(cats, ITEM).groupBy(*PORTFOLIO, "product_category", "we")
             .agg(F.min(F.struct("slot", ITEM)).alias("head")).join(listed, PORTFOLIO))
    category_lines = lines.join(cats.withColumnRenamed(ITEM, "bought"), "bought")
    found = (slots.join(category_lines, [USER, "product_category"]).filter(later)
             .groupBy(*PORTFOLIO, "head", "we").agg(
                 F.min(purchase).alias("category"),
                 F.min(F.when(~F.array_contains("listed", F.col("bought")), purchase)).alias("category_only")))
    category = (found.select(*PORTFOLIO, "head.slot", f"head.{ITEM}", "we",
                             F.explode(F.create_map(F.lit("category"), "category",
                                                    F.lit("category_only"), "category_only")).alias("kind", "first"))
                .filter(F.col("first").isNotNull()))

    hits = portfolios_with_hit(items, clean).withColumn("_hit", F.lit(True))
    return (product.unionByName(category).join(hits, PORTFOLIO, "left")
            .select(*PORTFOLIO, "kind", F.col("slot").cast("int"), ITEM,
                    F.col("first.item").alias("purchased_product_id"), F.col("first.at").alias("purchased_at"),
                    days_between(F.col("first.at"), F.col("we")).alias("days_late"),
                    F.col("_hit").isNull().alias("no_hit")))


def late_examples(cases: DataFrame, most: int = 3) -> DataFrame:
    """The ``most`` portfolios without a hit that show each kind of late purchase best.

    ``cases`` has one row for each portfolio without a hit and kind, with the
    number of ``cases``. Portfolios with more cases come first, then earlier
    ones and smaller household ids. Late categories prefer purchases outside
    the portfolio and fill up with any of the category; no portfolio is shown
    twice.
    """
    order = [F.col("tier").asc(), F.col("cases").desc(), F.col("start_date").asc(), F.col(USER).asc()]

    def first(rows: DataFrame, evidence: str) -> DataFrame:
        taken = rows.orderBy(*order).limit(most)
        return taken.select(F.lit(evidence).alias("evidence"),
                            F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                            *PORTFOLIO, "kind", "cases")

    product = first(cases.filter("kind = 'product'").withColumn("tier", F.lit(0)), "late_product")
    rest = (cases.filter("kind != 'product'").join(product.select(*PORTFOLIO), PORTFOLIO, "left_anti")
            .withColumn("tier", F.when(F.col("kind") == "category_only", 0).otherwise(1)))
    # a portfolio that has both kinds stands under the one by which it would be taken first
    once = rest.groupBy(*PORTFOLIO).agg(F.min_by(F.struct("kind", "cases", "tier"), "tier").alias("_row")).select(
        *PORTFOLIO, "_row.*")
    return product.unionByName(first(once, "late_category"))
