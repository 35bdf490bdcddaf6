"""Whole jobs: each runs a stage of the pipeline end to end and writes its tables.

Every job writes into a new folder (see ``sources.sinks.job_folder``) and
returns one row per written table (table, path, rows). Later steps of a job
read the tables written by earlier steps, so a lost executor recomputes from
those files rather than from the raw tables, and nothing is computed twice.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.ranking import stable, top_k
from basketlab.operators import audits, cleaning, features, metrics, rankers
from basketlab.operators import campaigns as cp
from basketlab.operators import next_basket as nb
from basketlab.operators import reports as rp
from basketlab.plans import rankers as learned
from basketlab.plans import tuning
from basketlab.plans.context import RetailData
from basketlab.plans.coupons import CouponData
from basketlab.session import checkpoint_dir
from basketlab.sources.sinks import job_folder, path_exists, summary, write_table
from basketlab.sources.tables import TABLE_NAMES

EVENT, USER, ITEM = "event_id", "household_id", "product_id"


def build_clean_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw tables to clean lines, week splits, catalog-filtered lines, five feature tables,
    contract checks and an audit report.

    Clean lines are written partitioned by week and read back; every later
    table is built from that written copy. The job fails if a contract check
    finds a violation.
    """
    d = RetailData(spark, data_dir)
    folder = job_folder(spark, "clean_dataset", out_dir)
    written = [write_table(d.clean, folder, "clean_lines", ["week"])]
    clean = spark.read.parquet(written[0][1]).select(*cleaning.CLEAN_COLUMNS)
    train = cleaning.train_lines(clean)
    split = cleaning.with_week_split(clean)
    for name in ("train", "valid", "test"):
        written.append(write_table(split.filter(F.col("split") == name).drop("split"), folder,
                                   f"lines_{name}"))
    catalog_lines = cleaning.frequent_products(clean)
    written.append(write_table(catalog_lines, folder, "catalog_lines"))
    product = features.product_features(train, d.products)
    household = features.household_features(train, d.households)
    tables = {
        "product_features": product,
        "household_features": household,
        "household_preferences": features.household_preferences(train, d.products),
        "promotion_features": features.promotion_features(d.store_promotions, clean),
        "coupon_features": features.coupon_features(train, d.coupon_products, d.campaign_members,
                                                    d.campaign_info, d.redemptions),
        "discount_cost": features.discount_cost(train, d.products),
        "campaign_weeks": cleaning.campaign_weeks(d.campaign_info, d.redemptions),
    }
    for name, df in tables.items():
        written.append(write_table(df, folder, name))
    read = {n: spark.read.parquet(p) for n, p in written}
    violations = audits.contract_violations(clean, read["product_features"], read["household_features"])
    written.append(write_table(violations, folder, "contract_checks"))
    written.append(write_table(audits.transaction_audit(d.basket_lines, clean, catalog_lines)
                               .coalesce(1), folder, "transaction_audit", fmt="json"))
    written.append(write_table(audits.split_audit(clean).coalesce(1), folder, "split_audit",
                               fmt="json"))
    audits.assert_contracts(spark.read.parquet(dict(written)["contract_checks"]))
    return summary(spark, written, {"transaction_audit": "json", "split_audit": "json"})


def next_basket_candidates_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               depth: int = 50) -> DataFrame:
    """Fit every next-basket model on train weeks, choose the TIFU-kNN blend on validation,
    fuse the hybrid ensemble and write one candidate list per model.

    Lists are written as (household_id, product_id, base_score, model_name,
    base_rank), partitioned by model; a scorecard of all lists is written too.
    """
    from basketlab.session import materialize

    d = RetailData(spark, data_dir)
    folder = job_folder(spark, "next_basket_candidates", out_dir)
    train = materialize(d.train)
    edges = materialize(nb.interaction_edges(train))
    pif = materialize(nb.decayed_frequency(train))
    sims = materialize(nb.item_similarity(edges))
    truth = materialize(nb.evaluation_population(d.clean))
    # TIFU-kNN blend weight: the best validation NDCG@10, then recall@10, then the smaller alpha
    alphas = [0.5, 0.7, 0.9]
    tifu_grid = None
    for a in alphas:
        part = nb.tifu_knn(pif, depth, alpha=a).withColumn("alpha", F.lit(a))
        tifu_grid = part if tifu_grid is None else tifu_grid.unionByName(part)
    tifu_grid = materialize(tifu_grid)
    nd = metrics.ndcg_at_k(tifu_grid, truth, [10], ["alpha"]).withColumnRenamed("ndcg", "n10")
    rc = metrics.recall_at_k(tifu_grid, truth, [10], ["alpha"]).withColumnRenamed("recall", "r10")
    best = (nd.join(rc, ["alpha", "k"]).orderBy(stable("n10", 12).desc(), stable("r10", 12).desc(),
                                                F.col("alpha").asc()).first()["alpha"])
    tifu = tifu_grid.filter(F.col("alpha") == best).drop("alpha")
    personal = nb.personal_top_frequency(train, depth)
    item = nb.item_knn(edges, sims, depth)
    lists = {
        "popularity": nb.popularity(edges, depth),
        "category_popularity": nb.category_popularity(edges, train, d.products, depth),
        "personal_top_frequency": personal,
        "item_knn": item,
        "tifu_knn": tifu,
        "upcf": nb.upcf(train, depth),
    }
    lists["rank_ensemble"] = nb.rank_ensemble(
        [(tifu, 0.55), (personal, 0.35), (lists["upcf"], 0.05), (item, 0.05)], depth)
    union = None
    for name, df in lists.items():
        part = df.select(USER, ITEM, F.col("score").alias("base_score"),
                         F.lit(name).alias("model_name"), F.col("rank").alias("base_rank"))
        union = part if union is None else union.unionByName(part)
    written = [write_table(union, folder, "candidates", ["model_name"])]
    stored = spark.read.parquet(written[0][1]).withColumnRenamed("base_rank", "rank")
    card = metrics.model_scorecard(stored.filter(F.col("rank") <= 20), truth, train, d.catalog)
    written.append(write_table(card.withColumn("tifu_alpha", F.lit(best)), folder, "scorecard"))
    return summary(spark, written)


def _coupon_tables(d: CouponData, folder: str) -> tuple[list, dict[str, DataFrame]]:
    written = [write_table(d.events, folder, "events"), write_table(d.truth, folder, "truth")]
    feats = learned.model_features(cp.graded_labels(d.features, d.truth))
    written.append(write_table(feats, folder, "features"))
    read = {n: d.spark.read.parquet(p) for n, p in written}
    return written, read


def coupon_response_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exposures, truth, point-in-time signals and labels written once; the boosted ranker
    trained on train, checked on validation, refit with validation and scored on test.

    Writes the top-20 test lists with product metadata and a metrics table for
    validation and test next to the weighted-ranker baseline.
    """
    d = CouponData(spark, data_dir)
    folder = job_folder(spark, "coupon_response", out_dir)
    written, read = _coupon_tables(d, folder)
    valid, test = learned.fit_and_score(read["features"], learned.MODEL_FEATURES)
    ranked = learned.top_list(valid.unionByName(test))
    meta = d.catalog.select(ITEM, "department", "brand", "product_category", "product_type")
    written.append(write_table(ranked.join(meta, ITEM, "left"), folder, "ranked"))
    stored = spark.read.parquet(written[-1][1])
    baseline = rankers.weighted_ranker(read["features"], k=20)
    m = (metrics.event_metrics(stored, read["truth"], read["events"].filter(F.col("split") != "train"))
         .withColumn("model_name", F.lit("boosted_ranker"))
         .unionByName(metrics.event_metrics(baseline, read["truth"],
                                            read["events"].filter(F.col("split") != "train"))
                      .withColumn("model_name", F.lit("weighted_ranker"))))
    written.append(write_table(m, folder, "metrics"))
    return summary(spark, written)


def coupon_tail_fusion_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boosted-ranker head and reciprocal-rank-fusion tail; the keep count (10 to 15) is
    chosen on validation and applied to test. Writes fused lists, the search and metrics."""
    d = CouponData(spark, data_dir)
    folder = job_folder(spark, "coupon_tail_fusion", out_dir)
    written, read = _coupon_tables(d, folder)
    valid, test = learned.fit_and_score(read["features"], learned.MODEL_FEATURES)
    written.append(write_table(learned.top_list(valid.unionByName(test)), folder, "head_lists"))
    head = spark.read.parquet(written[-1][1])
    tail = rankers.reciprocal_rank_top(read["features"])
    events = read["events"]
    valid_events = events.filter(F.col("split") == "valid")
    head_valid = head.join(valid_events.select(EVENT), EVENT, "left_semi")
    search = tuning.keep_search(head_valid, tail, read["truth"], valid_events)
    written.append(write_table(search, folder, "keep_search"))
    keep = spark.read.parquet(written[-1][1]).filter("chosen").first()["keep"]
    fused = rankers.tail_fusion(head, tail, int(keep), 20)
    written.append(write_table(fused.withColumn("keep", F.lit(int(keep))), folder, "fused"))
    stored = spark.read.parquet(written[-1][1])
    written.append(write_table(metrics.event_metrics(
        stored, read["truth"], events.join(head.select(EVENT).distinct(), EVENT, "left_semi")),
        folder, "metrics"))
    return summary(spark, written)


def coupon_rerank_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Grid-search the re-ranking weights on validation lists, re-rank test lists with the
    winner, and write the search, the lists and metrics before and after."""
    from basketlab.operators import search as sr

    d = CouponData(spark, data_dir)
    folder = job_folder(spark, "coupon_rerank", out_dir)
    written, read = _coupon_tables(d, folder)
    written.append(write_table(tuning.rerank_grid_search(spark, data_dir), folder, "grid_search"))
    best = spark.read.parquet(written[-1][1]).filter("chosen").first()
    params = {"beta": best["beta"], "gamma": best["gamma"], "lam": best["lam"], "rho": best["rho"]}
    test_ranked = d.ranked.filter(F.col("split") == "test")
    terms = tuning.rerank_terms(test_ranked, test_ranked, d.catalog)
    reranked = tuning.rerank_with(sr.explode_configs(terms, [params]).drop("config_id"))
    written.append(write_table(reranked.select(EVENT, ITEM, "rerank_score", "prior_rank", "rank"),
                               folder, "reranked"))
    stored = spark.read.parquet(written[-1][1])
    test_events = read["events"].filter(F.col("split") == "test")
    m = (metrics.event_metrics(stored, read["truth"], test_events).withColumn("lists", F.lit("reranked"))
         .unionByName(metrics.event_metrics(test_ranked, read["truth"], test_events)
                      .withColumn("lists", F.lit("weighted_ranker"))))
    written.append(write_table(m, folder, "metrics"))
    return summary(spark, written)


def demo_report_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Portfolio report tables: portfolios, KPIs, recent history, reasons, late purchases with
    their summary and examples, coupon allocation and model lift over the popularity baseline."""
    from basketlab.operators.late_purchases import late_purchases
    from basketlab.plans.reports import ReportData, late_examples_of

    d = ReportData(spark, data_dir)
    folder = job_folder(spark, "demo_report", out_dir)
    written = [write_table(d.portfolios, folder, "portfolios")]
    portfolios = spark.read.parquet(written[0][1])
    hits = (d.truth.join(d.events.select(EVENT, USER, "start"), EVENT)
            .select(USER, F.to_date("start").alias("start_date"), ITEM).distinct())
    tables = {
        "portfolio_kpis": rp.portfolio_kpis(portfolios, hits, d.catalog),
        "recent_history": rp.recent_history(d.events.filter(F.col("split") == "test"), d.clean,
                                            d.catalog),
        "recommendation_reasons": rp.recommendation_reasons(d.test_ranked, d.test_ranked),
        "late_evidence_summary": rp.late_evidence_summary(portfolios, d.clean, d.catalog),
        "coupon_allocation": rp.coupon_allocation(portfolios, d.product_values),
    }
    for name, df in tables.items():
        written.append(write_table(df, folder, name))
    written.append(write_table(late_purchases(portfolios, d.clean, d.catalog), folder, "late_evidence"))
    written.append(write_table(late_examples_of(spark.read.parquet(written[-1][1])), folder, "late_evidence_examples"))
    test_events = d.events.filter(F.col("split") == "test")
    popular = top_k(d.features_of("test"), EVENT,
                    [stable("global_signal").desc(), F.col(ITEM).asc()], 20)
    base = metrics.event_metrics(popular, d.truth, test_events).select(
        "k", F.col("recall").alias("base_recall"), F.col("hit_rate_positive").alias("base_hit"))
    model = metrics.event_metrics(d.test_ranked, d.truth, test_events)
    lift = model.join(base, "k").select(
        "k", "recall", "hit_rate_positive", "base_recall", "base_hit",
        (F.col("recall") - F.col("base_recall")).alias("recall_lift"),
        (F.col("hit_rate_positive") - F.col("base_hit")).alias("hit_lift"))
    written.append(write_table(lift, folder, "model_lift"))
    return summary(spark, written)


def timing_demo_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchase-timing study tables: sampled labels, exposure cohort, basket sequences and
    top products per exposure with observed outcomes."""
    d = CouponData(spark, data_dir)
    folder = job_folder(spark, "timing_demo", out_dir)
    written = [write_table(cp.sampled_coupon_labels(d.campaign_members, d.campaign_info,
                                                    d.coupon_products, d.clean, d.catalog),
                           folder, "coupon_labels"),
               write_table(d.cohort, folder, "cohort")]
    cohort = spark.read.parquet(written[-1][1])
    written.append(write_table(cp.basket_sequences(cohort, d.clean), folder, "basket_sequences"))
    written.append(write_table(cp.time_product_pairs(cohort, d.clean, d.coupon_products), folder,
                               "time_product_pairs"))
    return summary(spark, written)


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A digest of the raw tables' files, their sizes and times of change; it differs once any table was written anew."""
    files = None
    for name in TABLE_NAMES:
        meta = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        files = meta if files is None else files.unionByName(meta)
    return files.agg(F.hex(F.bit_xor(F.xxhash64("*"))).alias("state")).first()["state"]


def feature_table_restart(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the exposure x product feature and truth tables once and reuse them.

    The tables live in ``store_dir`` (by default a folder in the shared
    checkpoint folder named for the data folder), each write in a folder of its
    own. A record of what was read follows the finished write, so an unfinished
    one is never used, and tables are built anew after the raw data changed. The
    query builds (or finds) them, then asks again as a rerun would; the
    ``reused`` column shows the second request was served from storage.
    """
    store = store_dir or os.path.join(
        checkpoint_dir(spark), "feature-store-" + hashlib.sha1(data_dir.encode()).hexdigest()[:12])
    d, state, records = CouponData(spark, data_dir), input_state(spark, data_dir), os.path.join(store, "records")
    builders = {"features": lambda: learned.model_features(cp.graded_labels(d.features, d.truth)),
                "truth": lambda: d.truth}
    kept, rows = "table string, state string, path string", []
    for attempt in ("first", "rerun"):
        for name, build in builders.items():
            known = spark.read.schema(kept).parquet(records).filter(
                (F.col("table") == name) & (F.col("state") == state)).first() if path_exists(spark, records) else None
            path = known["path"] if known else os.path.join(store, f"{name}-{uuid.uuid4().hex[:12]}")
            if not known:
                build().write.parquet(path)
                spark.createDataFrame([(name, state, path)], kept).coalesce(1).write.mode("append").parquet(records)
            rows.append((attempt, name, path, spark.read.parquet(path).count(), known is not None))
    return spark.createDataFrame(rows, "request string, table string, path string, rows bigint, reused boolean")
