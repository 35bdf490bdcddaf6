"""Feature tables built from train lines and the dimension tables.

Behavioural features only see train lines (week <= 40), so validation and test
purchases never leak into them. Every table is a keyed aggregate followed by
left joins to deduplicated dimensions; Spark combines partial aggregates
map-side, so a hot product or household costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.calendar import TRAIN_LAST_WEEK, dataset_week
from basketlab.operators.cleaning import campaigns_with_weeks, clean_products

DEMOGRAPHIC_COLUMNS = ["age", "income", "home_ownership", "marital_status", "household_size",
                       "household_comp", "kids_count"]


def product_features(train: DataFrame, products: DataFrame) -> DataFrame:
    """Per product train statistics with catalog metadata (null when absent)."""
    stats = train.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows_train"),
        F.sum("quantity").alias("units_train"),
        F.sum("sales_value").alias("revenue_train"),
        F.count_distinct("household_id").alias("households_train"),
        F.count_distinct("basket_id").alias("baskets_train"),
        F.avg("quantity").alias("mean_units_train"),
        F.avg("sales_value").alias("mean_sales_train"),
        F.sum("retail_disc").alias("retail_disc_train"),
        F.sum("coupon_disc").alias("coupon_disc_train"),
        F.sum("coupon_match_disc").alias("coupon_match_disc_train"),
    )
    numeric = ["rows_train", "units_train", "revenue_train", "households_train", "baskets_train",
               "mean_units_train", "mean_sales_train", "retail_disc_train", "coupon_disc_train",
               "coupon_match_disc_train"]
    meta = clean_products(products).select("product_id", "department", "brand", "product_category")
    return (stats.join(meta, "product_id", "left")
            .fillna(0, subset=numeric)
            .select("product_id", *numeric, "department", "brand", "product_category"))


def household_features(train: DataFrame, households: DataFrame) -> DataFrame:
    """Per household train activity plus demographics when the household is known."""
    stats = train.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("rows_train"),
        F.sum("quantity").alias("units_train"),
        F.sum("sales_value").alias("spend_train"),
        F.count_distinct("product_id").alias("products_train"),
        F.count_distinct("basket_id").alias("baskets_train"),
        F.min("transaction_timestamp").alias("first_purchase"),
        F.max("transaction_timestamp").alias("last_purchase"),
    ).withColumn("spend_per_basket",
                 F.col("spend_train") / F.greatest(F.col("baskets_train"), F.lit(1)))
    demo = (households.filter(F.col("household_id").isNotNull()).dropDuplicates()
            .select("household_id", *DEMOGRAPHIC_COLUMNS)
            .withColumn("demographics_available", F.lit(True)))
    return (stats.join(demo, "household_id", "left")
            .withColumn("demographics_available", F.coalesce("demographics_available", F.lit(False))))


def _top_value(counts: DataFrame, key: str, value: str, n: str, out: str) -> DataFrame:
    """Per key, the value with the most rows; ties go to the smaller value."""
    best = counts.groupBy(key).agg(
        F.min(F.struct((-F.col(n)).alias("neg"), F.col(value).alias("v"))).alias("best"))
    return best.select(key, F.col("best.v").alias(out), (-F.col("best.neg")).alias(f"{out}_rows"))


def household_preferences(train: DataFrame, products: DataFrame) -> DataFrame:
    """Each household's most frequent department and category in train lines.

    Null or missing values count as 'Unknown'; text is compared as stored.
    """
    meta = clean_products(products).select("product_id", "department", "product_category")
    lines = (train.select("household_id", "product_id").join(meta, "product_id", "left")
             .withColumn("department", F.coalesce("department", F.lit("Unknown")))
             .withColumn("product_category", F.coalesce("product_category", F.lit("Unknown"))))
    dep = _top_value(lines.groupBy("household_id", "department").agg(F.count(F.lit(1)).alias("n")),
                     "household_id", "department", "n", "top_department")
    cat = _top_value(lines.groupBy("household_id", "product_category")
                     .agg(F.count(F.lit(1)).alias("n")), "household_id", "product_category", "n",
                     "top_category")
    return dep.join(cat, "household_id").select(
        "household_id", "top_department", "top_department_rows", "top_category",
        "top_category_rows")


def promotion_features(promotions: DataFrame, clean: DataFrame) -> DataFrame:
    """Per (product, week) display and mailer rates over distinct stores.

    Only weeks 1..53 of products present in clean lines. A placement is active
    when non-null and not '0'; repeated rows count each time, so a rate can
    exceed 1 when a store repeats.
    """
    def active(c: str):
        return F.col(c).isNotNull() & (F.col(c) != "0")

    present = clean.select("product_id").distinct()
    rows = (promotions.filter(F.col("week").between(1, 53))
            .join(present, "product_id", "left_semi"))
    agg = rows.groupBy("product_id", "week").agg(
        F.count_if(active("display_location")).alias("display_rows"),
        F.count_if(active("mailer_location")).alias("mailer_rows"),
        F.count_distinct("store_id").alias("stores"),
        F.count(F.lit(1)).alias("promo_rows"),
    )
    return agg.select(
        "product_id", "week", "promo_rows",
        (F.col("display_rows") / F.col("stores")).alias("display_rate"),
        (F.col("mailer_rows") / F.col("stores")).alias("mailer_rate"),
    ).select(
        "product_id", "week", "display_rate", "mailer_rate",
        ((F.col("display_rate") + F.col("mailer_rate")) / 2).alias("promotion_score"),
        (F.col("display_rate") > 0).alias("has_display"),
        (F.col("mailer_rate") > 0).alias("has_mailer"),
        "promo_rows",
    )


def redemption_rate(campaign_members: DataFrame, campaign_info: DataFrame, redemptions: DataFrame,
                    cutoff_week: int = TRAIN_LAST_WEEK) -> DataFrame:
    """Per household: assigned campaigns started by the cutoff week, and the share redeemed."""
    camps = campaigns_with_weeks(campaign_info).filter(F.col("start_week") <= cutoff_week) \
        .select("campaign_id")
    assigned = (campaign_members.select("household_id", "campaign_id").distinct()
                .join(camps, "campaign_id", "left_semi"))
    redeemed = (redemptions.filter(dataset_week("redemption_date") <= cutoff_week)
                .select("household_id", "campaign_id").distinct()
                .withColumn("redeemed", F.lit(1)))
    return (assigned.join(redeemed, ["household_id", "campaign_id"], "left")
            .groupBy("household_id").agg(
                F.count(F.lit(1)).alias("assigned_campaigns"),
                F.count("redeemed").alias("redeemed_campaigns"))
            .withColumn("redemption_rate",
                        F.col("redeemed_campaigns") / F.col("assigned_campaigns")))


def coupon_features(train: DataFrame, coupon_products: DataFrame, campaign_members: DataFrame,
                    campaign_info: DataFrame, redemptions: DataFrame, first_week: int = 41,
                    last_week: int = 53) -> DataFrame:
    """Household-product-week coupon eligibility for weeks ``first_week``..``last_week``.

    Starts from observed train (household, product) pairs, so the plan never
    enumerates households x products. Active weeks come from the campaign's
    clipped start and end week, intersected with the window; the winner per
    week has the highest score, then the later start week, then the smaller
    campaign id.
    """
    pairs = train.select("household_id", "product_id").distinct()
    members = campaign_members.select("household_id", "campaign_id").distinct()
    cover = coupon_products.select("campaign_id", "product_id").distinct()
    camps = campaigns_with_weeks(campaign_info).select("campaign_id", "start_week", "end_week")
    rate = redemption_rate(campaign_members, campaign_info, redemptions) \
        .select("household_id", "redemption_rate")
    eligible = (pairs.join(members, "household_id").join(cover, ["campaign_id", "product_id"])
                .join(camps, "campaign_id"))
    lo = F.greatest(F.col("start_week"), F.lit(first_week))
    hi = F.least(F.col("end_week"), F.lit(last_week))
    weeks = (eligible.filter(F.col("end_week").isNotNull() & F.col("start_week").isNotNull()
                             & (lo <= hi))
             .withColumn("week", F.explode(F.sequence(lo, hi))))
    scored = (weeks.join(rate, "household_id", "left")
              .withColumn("coupon_score",
                          F.lit(0.75) + F.lit(0.25) * F.coalesce("redemption_rate", F.lit(0.0))))
    w = Window.partitionBy("household_id", "product_id", "week").orderBy(
        F.col("coupon_score").desc(), F.col("start_week").desc(), F.col("campaign_id").asc())
    return (scored.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("household_id", "product_id", F.col("week").cast("int"), "campaign_id",
                    "coupon_score"))


def discount_cost(train: DataFrame, products: DataFrame) -> DataFrame:
    """Estimated discount cost per product, falling back to the category mean, then 0."""
    cost = F.abs("retail_disc") + F.abs("coupon_disc") + F.abs("coupon_match_disc")
    meta = clean_products(products).select("product_id", "product_category")
    lines = train.select("product_id", cost.alias("cost")).join(meta, "product_id", "left")
    per_product = lines.groupBy("product_id", "product_category").agg(
        F.avg("cost").alias("product_mean_cost"),
        F.avg((F.col("cost") > 0).cast("double")).alias("discounted_share"),
        F.sum("cost").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    per_category = (per_product.filter(F.col("product_category").isNotNull())
                    .groupBy("product_category")
                    .agg((F.sum("_sum") / F.sum("_n")).alias("category_mean_cost")))
    global_mean = per_product.agg((F.sum("_sum") / F.sum("_n")).alias("g"))
    g = global_mean.first()[0]
    return (per_product.join(per_category, "product_category", "left")
            .withColumn("category_mean_cost",
                        F.when(F.col("product_category").isNull(), F.lit(g))
                        .otherwise(F.col("category_mean_cost")))
            .withColumn("discount_cost_estimate",
                        F.coalesce("product_mean_cost", "category_mean_cost", F.lit(0.0)))
            .select("product_id", "product_mean_cost", "discounted_share", "category_mean_cost",
                    "discount_cost_estimate"))


def promotion_flags(clean: DataFrame, promotions: DataFrame, coupon_products: DataFrame,
                    campaign_members: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Flag each clean line with promotion, coupon eligibility and redemption.

    Each flag is an existence test against a distinct key table, so it is a
    left join that can never multiply lines. Coupon eligibility is looked up
    for the (household, product) pairs that were bought, never for all of a
    campaign's members and products.
    """
    promo_keys = (promotions.select("product_id", "store_id", "week").distinct()
                  .withColumn("has_promotion", F.lit(True)))
    coupon_keys = (clean.select("household_id", "product_id").distinct()
                   .join(campaign_members.select("household_id", "campaign_id").distinct(), "household_id")
                   .join(coupon_products.select("campaign_id", "product_id").distinct(),
                         ["campaign_id", "product_id"], "left_semi")
                   .select("household_id", "product_id").distinct()
                   .withColumn("has_coupon", F.lit(True)))
    red = redemptions.dropDuplicates().filter(F.col("redemption_date").isNotNull()) \
        .select("household_id", "coupon_upc", dataset_week("redemption_date").alias("week"))
    redeemed_keys = (red.join(coupon_products.select("coupon_upc", "product_id").distinct(),
                              "coupon_upc")
                     .select("household_id", "product_id", "week").distinct()
                     .withColumn("redeemed_coupon", F.lit(True)))
    from basketlab.operators.cleaning import LINE_KEY
    return (clean.select(*LINE_KEY)
            .join(promo_keys, ["product_id", "store_id", "week"], "left")
            .join(coupon_keys, ["household_id", "product_id"], "left")
            .join(redeemed_keys, ["household_id", "product_id", "week"], "left")
            .select(*LINE_KEY,
                    F.coalesce("has_promotion", F.lit(False)).alias("has_promotion"),
                    F.coalesce("has_coupon", F.lit(False)).alias("has_coupon"),
                    F.coalesce("redeemed_coupon", F.lit(False)).alias("redeemed_coupon")))

