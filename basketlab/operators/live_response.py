"""Coupon response followed while purchases stream in.

Each new purchase line meets the standing campaign tables and is reduced to
the campaigns whose window it falls in before copies are dropped, so the
stream's state holds only lines of running coupons. Copies may arrive at any
time later, so that state is never aged out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.calendar import days_between
from basketlab.operators.campaigns import USER, ITEM, campaign_starts, coupon_items
from basketlab.operators.cleaning import valid_purchases


def campaign_lines(lines: DataFrame, campaign_info: DataFrame, coupon_products: DataFrame,
                   campaign_members: DataFrame) -> DataFrame:
    """Distinct valid lines inside the response window of each campaign that covers them."""
    windows = coupon_items(coupon_products).join(
        campaign_starts(campaign_info).select("campaign_id", "start", "window_end"), "campaign_id")
    members = campaign_members.select("campaign_id", USER).distinct()
    at = F.col("transaction_timestamp")
    # coupon products are few, while lines dealt by product would bring a popular one's to a single task
    return (valid_purchases(lines).join(F.broadcast(windows), ITEM).filter(at.between(F.col("start"), F.col("window_end")))
            .join(members, ["campaign_id", USER], "left_semi").dropDuplicates()
            .withColumn("response_day", F.floor(days_between(at, F.col("start"))).cast("int")))


def daily_response(parts: DataFrame) -> DataFrame:
    """Buyers, products, units and sales per campaign and day of the response window."""
    return parts.groupBy("campaign_id", "response_day").agg(
        F.count_distinct(USER).alias("buyers"), F.count_distinct(ITEM).alias("products"),
        F.sum("units").alias("units"), F.sum("sales").alias("sales"))


def follow_campaigns(stream: DataFrame, campaign_info: DataFrame, coupon_products: DataFrame,
                     campaign_members: DataFrame, folder: str) -> DataFrame:
    """Read all that ``stream`` holds and return the response table.

    ``folder`` must be new. Each batch adds its sums per campaign, day,
    household and product, then writes the whole table anew under ``result``,
    so readers always find a complete one. A batch that is run again after a
    failure replaces its own files.
    """
    spark = stream.sparkSession
    keys = "campaign_id bigint, response_day int, household_id bigint, product_id bigint, units bigint, sales double"
    parts, result = os.path.join(folder, "parts"), os.path.join(folder, "result")

    def add(batch: DataFrame, number: int) -> None:
        sums = batch.groupBy("campaign_id", "response_day", USER, ITEM).agg(
            F.sum("quantity").alias("units"), F.sum("sales_value").alias("sales"))
        sums.write.mode("overwrite").parquet(os.path.join(parts, f"batch={number}"))
        whole = batch.sparkSession.read.schema(keys).parquet(parts)
        daily_response(whole).write.mode("overwrite").parquet(os.path.join(result, f"batch={number}"))

    query = (campaign_lines(stream, campaign_info, coupon_products, campaign_members)
             .writeStream.outputMode("append").foreachBatch(add).trigger(availableNow=True)
             .option("checkpointLocation", os.path.join(folder, "progress")).start())
    query.awaitTermination()
    last = query.lastProgress
    if last is None:
        return daily_response(spark.createDataFrame([], keys))
    return spark.read.parquet(os.path.join(result, f"batch={last['batchId']}"))
