"""Ranking-quality, coverage, diversity, novelty and utility metrics.

Metrics are grouped aggregates. Lists carry an optional grouping column (for
example ``model_name``) so one pass scores many lists at once; cut-offs are
exploded from a literal array rather than joined. Per-household means whose
population includes households without a list divide a sum by the size of
the truth population, so no household x model grid is ever built.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.calendar import week_split_label

USER, ITEM = "household_id", "product_id"


def _ks(ks: Sequence[int]):
    return F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k")


def _ideal_dcg(n: F.Column) -> F.Column:
    """sum of 1 / log2(i + 1) for i = 1..n (0 when n <= 0)."""
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc + F.when(i <= n, F.lit(1.0) / F.log2(i + F.lit(1))).otherwise(0.0))


def _hits(lists: DataFrame, truth: DataFrame, ks: Sequence[int], group: list[str],
          key: str = USER, item: str = ITEM) -> DataFrame:
    """Per (group, key, k): distinct truth items at ranks <= k and their DCG."""
    joined = (lists.select(*group, key, item, "rank")
              .join(truth.select(key, item).distinct(), [key, item]))
    return (joined.select("*", _ks(ks)).filter(F.col("rank") <= F.col("k"))
            .groupBy(*group, key, "k").agg(
                F.count_distinct(item).alias("hits"),
                F.sum(F.lit(1.0) / F.log2(F.col("rank") + F.lit(1))).alias("dcg")))


def _truth_sizes(truth: DataFrame, key: str = USER, item: str = ITEM) -> DataFrame:
    return truth.select(key, item).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("t"))


def _evaluated(truth_population: DataFrame) -> DataFrame:
    return truth_population.filter(F.col("evaluated")).select(USER, ITEM)


def recall_at_k(lists: DataFrame, truth_population: DataFrame, ks: Sequence[int] = (10, 20),
                group: Sequence[str] = ()) -> DataFrame:
    """Mean over truth households of truth items found in ranks <= k / truth size."""
    group = list(group)
    truth = _evaluated(truth_population)
    sizes = _truth_sizes(truth)
    n = sizes.count()
    per_user = _hits(lists, truth, ks, group).join(sizes, USER)
    per_k = per_user.groupBy(*group, "k").agg(
        (F.sum(F.col("hits") / F.col("t")) / F.lit(max(n, 1))).alias("recall"))
    return _complete(per_k, lists, group, ks, "recall").withColumn(
        "households", F.lit(n).cast("long"))


def _complete(per_k: DataFrame, lists: DataFrame, group: list[str], ks: Sequence[int],
              value: str) -> DataFrame:
    """Add a zero row for every (group, k) that had no hit at all."""
    if group:
        frame = lists.select(*group).distinct().select(*group, _ks(ks))
    else:
        frame = lists.sparkSession.range(1).select(_ks(ks))
    return (frame.join(per_k, [*group, "k"], "left")
            .select(*group, F.col("k").cast("int"), F.coalesce(value, F.lit(0.0)).alias(value)))


def ndcg_at_k(lists: DataFrame, truth_population: DataFrame, ks: Sequence[int] = (10, 20),
              group: Sequence[str] = ()) -> DataFrame:
    """Binary-gain NDCG with ideal length min(truth size, k), averaged over truth households."""
    group = list(group)
    truth = _evaluated(truth_population)
    sizes = _truth_sizes(truth)
    n = sizes.count()
    per_user = _hits(lists, truth, ks, group).join(sizes, USER).withColumn(
        "ndcg_u", F.col("dcg") / _ideal_dcg(F.least(F.col("t"), F.col("k"))))
    per_k = per_user.groupBy(*group, "k").agg(
        (F.sum("ndcg_u") / F.lit(max(n, 1))).alias("ndcg"))
    return _complete(per_k, lists, group, ks, "ndcg")


def catalog_coverage(lists: DataFrame, train: DataFrame, k: int = 10,
                     group: Sequence[str] = ()) -> DataFrame:
    """Distinct listed catalog products / catalog size (0 for an empty catalog)."""
    group = list(group)
    catalog = train.select(ITEM).distinct()
    size = catalog.count()
    listed = lists.filter(F.col("rank") <= k).select(*group, ITEM).distinct() \
        .join(catalog, ITEM, "left_semi")
    per = listed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    cov = F.col("_n") / F.lit(size) if size else F.lit(0.0)
    if group:
        return (lists.select(*group).distinct().join(per, group, "left").fillna(0, ["_n"])
                .select(*group, cov.alias("coverage"), F.lit(size).cast("long").alias("catalog_size")))
    return listed.agg(F.count(F.lit(1)).alias("_n")).select(
        cov.alias("coverage"), F.lit(size).cast("long").alias("catalog_size"))


def category_diversity(lists: DataFrame, catalog: DataFrame, k: int = 10,
                       group: Sequence[str] = ()) -> DataFrame:
    """Mean over listed households of distinct non-null categories / list length."""
    group = list(group)
    cats = catalog.select(ITEM, "product_category")
    per_user = (lists.filter(F.col("rank") <= k).join(cats, ITEM, "left")
                .groupBy(*group, USER).agg(
                    (F.count_distinct("product_category") / F.count(F.lit(1))).alias("d")))
    return per_user.groupBy(*group).agg(F.avg("d").alias("diversity"))


def novelty(lists: DataFrame, train: DataFrame, k: int = 10, group: Sequence[str] = ()) -> DataFrame:
    """Mean over list rows of -log2(product share of train lines)."""
    group = list(group)
    per_item = train.groupBy(ITEM).agg(F.count(F.lit(1)).alias("c"))
    total, n_items = per_item.agg(F.sum("c"), F.count(F.lit(1))).first()
    total = total or 0
    share = per_item.select(ITEM, (F.col("c") / F.lit(max(total, 1))).alias("share"))
    fallback = 1.0 / n_items if n_items else 1.0
    rows = (lists.filter(F.col("rank") <= k).join(share, ITEM, "left")
            .select(*group, (-F.log2(F.coalesce("share", F.lit(fallback)))).alias("info")))
    return rows.groupBy(*group).agg(F.avg("info").alias("novelty"))


def business_utility(lists: DataFrame, values: DataFrame, truth_population: DataFrame | None,
                     k: int = 10) -> DataFrame:
    """Mean over households with a hit of their summed (revenue - discount cost).

    Without truth every listed product counts and every listed household is
    in the denominator.
    """
    vals = values.select(ITEM, (F.coalesce("mean_sales_train", F.lit(0.0))
                                - F.coalesce("discount_cost_estimate", F.lit(0.0))).alias("v"))
    rows = lists.filter(F.col("rank") <= k).select(USER, ITEM)
    if truth_population is not None:
        rows = rows.join(truth_population.select(USER, ITEM).distinct(), [USER, ITEM], "left_semi")
    per_user = (rows.join(vals, ITEM, "left").groupBy(USER)
                .agg(F.sum(F.coalesce("v", F.lit(0.0))).alias("u")))
    return per_user.agg(F.coalesce(F.avg("u"), F.lit(0.0)).alias("utility"),
                        F.count(F.lit(1)).alias("households"))


def model_scorecard(union: DataFrame, truth_population: DataFrame, train: DataFrame,
                    catalog: DataFrame, ks: Sequence[int] = (10, 20)) -> DataFrame:
    """One row per model: recall and NDCG at each k, coverage, diversity and novelty at max k.

    ``union`` holds every model's list as (model_name, household_id,
    product_id, rank).
    """
    g = ["model_name"]
    top = max(ks)
    rec = recall_at_k(union, truth_population, ks, g)
    nd = ndcg_at_k(union, truth_population, ks, g)
    wide = None
    for k in ks:
        part = (rec.filter(F.col("k") == k).select("model_name", F.col("recall").alias(f"recall_{k}"))
                .join(nd.filter(F.col("k") == k).select("model_name", F.col("ndcg").alias(f"ndcg_{k}")),
                      "model_name"))
        wide = part if wide is None else wide.join(part, "model_name")
    cov = catalog_coverage(union, train, top, g).select(
        "model_name", F.col("coverage").alias(f"coverage_{top}"))
    div = category_diversity(union, catalog, top, g).select(
        "model_name", F.col("diversity").alias(f"diversity_{top}"))
    nov = novelty(union, train, top, g).select("model_name", F.col("novelty").alias(f"novelty_{top}"))
    cols = ["model_name"] + [c for k in ks for c in (f"recall_{k}", f"ndcg_{k}")] + \
        [f"coverage_{top}", f"diversity_{top}", f"novelty_{top}"]
    return wide.join(cov, "model_name").join(div, "model_name").join(nov, "model_name").select(*cols)


# ---------------------------------------------------------------- coupon lists

EVENT = "event_id"


def event_metrics(ranked: DataFrame, truth: DataFrame, events: DataFrame,
                  ks: Sequence[int] = (5, 10, 20), group: Sequence[str] = (),
                  keys: Sequence[int] | None = None) -> DataFrame:
    """Per split and k: recall, NDCG, hit rates, precision and counts of coupon lists.

    ``ranked`` holds (event_id, product_id, rank); ``truth`` (event_id,
    product_id); ``events`` (event_id, split). Recall, NDCG and the positive
    hit rate average over events with truth; the other rates over all events.
    ``group`` may name a column that tells several sets of lists apart. Its
    values are looked up in ``ranked``, which works the lists out once more,
    unless ``keys`` gives them.
    """
    group = list(group)
    sizes = truth.select(EVENT, ITEM).distinct().groupBy(EVENT).agg(F.count(F.lit(1)).alias("t"))
    rows = (ranked.select(*group, EVENT, ITEM, "rank")
            .join(truth.select(EVENT, ITEM).distinct().withColumn("hit", F.lit(1)), [EVENT, ITEM], "left"))
    per_event = (rows.select("*", _ks(ks)).filter(F.col("rank") <= F.col("k"))
                 .groupBy(*group, EVENT, "k").agg(
                     F.count(F.lit(1)).alias("rows"),
                     F.count("hit").alias("hits"),
                     F.sum(F.when(F.col("hit").isNotNull(), F.lit(1.0) / F.log2(F.col("rank") + 1))
                           .otherwise(0.0)).alias("dcg")))
    if group:
        # every list key is scored over every event: the keys are a short literal list
        if keys is None:
            keys = [r[0] for r in ranked.select(*group).distinct().collect()]
        base = events.select(EVENT, "split", F.explode(F.array(*[F.lit(x) for x in keys]))
                             .alias(group[0]))
    else:
        base = events.select(EVENT, "split")
    frame = (base.select("*", _ks(ks)).join(sizes, EVENT, "left")
             .join(per_event, [*group, EVENT, "k"], "left")
             .fillna(0, ["t", "rows", "hits", "dcg"]))
    positive = F.col("t") > 0
    return (frame.groupBy(*group, "split", "k").agg(
        F.avg(F.when(positive, F.col("hits") / F.col("t"))).alias("recall"),
        F.avg(F.when(positive, F.col("dcg") / _ideal_dcg(F.least(F.col("t"), F.col("k")))))
        .alias("ndcg"),
        F.avg(F.when(positive, (F.col("hits") > 0).cast("double"))).alias("hit_rate_positive"),
        F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate_all"),
        (F.sum("hits") / (F.count(F.lit(1)) * F.col("k"))).alias("precision"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(positive).alias("positive_events"),
        F.sum("rows").cast("long").alias("candidates"))
        .select(*group, "split", F.col("k").cast("int"), "recall", "ndcg", "hit_rate_positive",
                "hit_rate_all", "precision", "events", "positive_events", "candidates"))


def intra_list_diversity(ranked: DataFrame, events: DataFrame, catalog: DataFrame,
                         k: int = 10) -> DataFrame:
    """Per split: mean share of top-k pairs whose categories differ."""
    cats = catalog.select(ITEM, F.coalesce("product_category", F.lit("UNKNOWN")).alias("cat"))
    rows = (ranked.filter(F.col("rank") <= k).join(cats, ITEM, "left")
            .withColumn("cat", F.coalesce("cat", F.lit("UNKNOWN"))))
    per_cat = rows.groupBy(EVENT, "cat").agg(F.count(F.lit(1)).alias("c"))
    per_event = per_cat.groupBy(EVENT).agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * (F.col("c") - 1)).alias("same"))
    ild = F.when(F.col("n") < 2, F.lit(0.0)).otherwise(
        F.lit(1.0) - F.col("same") / (F.col("n") * (F.col("n") - 1)))
    return (per_event.join(events.select(EVENT, "split"), EVENT)
            .groupBy("split").agg(F.avg(ild).alias("ild")))


def event_novelty(ranked: DataFrame, events: DataFrame, k: int = 10) -> DataFrame:
    """Per split: mean over events of mean -log2(share of the split's listed events)."""
    rows = (ranked.filter(F.col("rank") <= k).select(EVENT, ITEM)
            .join(events.select(EVENT, "split"), EVENT))
    n_events = rows.groupBy("split").agg(F.count_distinct(EVENT).alias("ne"))
    per_item = rows.groupBy("split", ITEM).agg(F.count_distinct(EVENT).alias("ni"))
    share = per_item.join(n_events, "split").select(
        "split", ITEM, (F.col("ni") / F.col("ne")).alias("share"))
    per_event = (rows.join(share, ["split", ITEM])
                 .groupBy("split", EVENT)
                 .agg(F.avg(-F.log2(F.greatest(F.col("share"), F.lit(1e-9)))).alias("nov")))
    return per_event.groupBy("split").agg(F.avg("nov").alias("novelty"))


def event_utility(ranked: DataFrame, truth: DataFrame, signals: DataFrame, events: DataFrame,
                  lams: Sequence[float] = (0.0, 0.5, 1.0), k: int = 10) -> DataFrame:
    """Per split and penalty: mean over listed events of hits - lam x summed discount signal."""
    rows = (ranked.filter(F.col("rank") <= k).select(EVENT, ITEM)
            .join(truth.select(EVENT, ITEM).distinct().withColumn("hit", F.lit(1)), [EVENT, ITEM], "left")
            .join(signals.select(EVENT, ITEM, "discount_signal"), [EVENT, ITEM], "left"))
    per_event = rows.groupBy(EVENT).agg(
        F.count("hit").alias("hits"),
        F.sum(F.coalesce("discount_signal", F.lit(0.0))).alias("cost"))
    lam = F.explode(F.array(*[F.lit(float(x)) for x in lams])).alias("lam")
    return (per_event.join(events.select(EVENT, "split"), EVENT)
            .select("split", "hits", "cost", lam)
            .groupBy("split", "lam").agg(
                F.avg(F.col("hits") - F.col("lam") * F.col("cost")).alias("utility")))


def split_drift(events: DataFrame, candidates: DataFrame, truth: DataFrame) -> DataFrame:
    """Per split: events, candidate rows, positives and truth-set sizes."""
    cand = candidates.groupBy(EVENT).agg(F.count(F.lit(1)).alias("cand"))
    tr = truth.groupBy(EVENT).agg(F.count(F.lit(1)).alias("t"))
    frame = (events.select(EVENT, "split").join(cand, EVENT, "left").join(tr, EVENT, "left")
             .fillna(0, ["cand", "t"]))
    agg = frame.groupBy("split").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("cand").cast("long").alias("candidate_rows"),
        F.count_if(F.col("t") > 0).alias("positive_events"),
        F.sum("t").alias("truth_rows"),
        F.max("t").cast("long").alias("max_truth"))
    return agg.select(
        "split", "events", "candidate_rows", "positive_events",
        (F.col("positive_events") / F.col("events")).alias("positive_rate"),
        (F.col("truth_rows") / F.col("events")).alias("mean_truth_all"),
        F.when(F.col("positive_events") > 0, F.col("truth_rows") / F.col("positive_events"))
        .alias("mean_truth_positive"),
        "max_truth")


def pool_coverage(ranked: DataFrame, events: DataFrame, ks: Sequence[int] = (5, 10, 20)) -> DataFrame:
    """Per split and k: distinct products in top-k lists / distinct products in the split's lists."""
    rows = ranked.select(EVENT, ITEM, "rank").join(events.select(EVENT, "split"), EVENT)
    pool = rows.groupBy("split").agg(F.count_distinct(ITEM).alias("pool"))
    listed = (rows.select("split", ITEM, "rank", _ks(ks)).filter(F.col("rank") <= F.col("k"))
              .groupBy("split", "k").agg(F.count_distinct(ITEM).alias("listed")))
    return listed.join(pool, "split").select(
        "split", F.col("k").cast("int"), (F.col("listed") / F.col("pool")).alias("coverage"))


def utility_sensitivity(ranked: DataFrame, truth: DataFrame, signals: DataFrame, events: DataFrame,
                        ks: Sequence[int] = (5, 10, 20),
                        lams: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0)) -> DataFrame:
    """Mean hits - lam x discount signal over listed exposures, per split, campaign type, k and lam.

    Campaign types are compared upper-cased without spaces. ``break_even_lambda``
    = mean hits / mean discount signal (null when no discount).
    """
    kind = F.regexp_replace(F.upper(F.col("campaign_type")), r"\s", "")
    rows = (ranked.select(EVENT, ITEM, "rank", _ks(ks)).filter(F.col("rank") <= F.col("k"))
            .join(truth.select(EVENT, ITEM).distinct().withColumn("hit", F.lit(1)), [EVENT, ITEM], "left")
            .join(signals.select(EVENT, ITEM, "discount_signal"), [EVENT, ITEM], "left"))
    per_event = rows.groupBy(EVENT, "k").agg(
        F.count("hit").alias("hits"), F.sum(F.coalesce("discount_signal", F.lit(0.0))).alias("cost"))
    per_group = (per_event.join(events.select(EVENT, "split", kind.alias("campaign_type")), EVENT)
                 .groupBy("split", "campaign_type", "k")
                 .agg(F.avg("hits").alias("mean_hits"), F.avg("cost").alias("mean_cost")))
    lam = F.explode(F.array(*[F.lit(float(x)) for x in lams])).alias("lam")
    grid = per_group.select("split", "campaign_type", F.col("k").cast("int"), "mean_hits", "mean_cost", lam)
    return grid.select(
        "split", "campaign_type", "k", "lam",
        (F.col("mean_hits") - F.col("lam") * F.col("mean_cost")).alias("utility"),
        F.when(F.col("mean_cost") > 0, F.col("mean_hits") / F.col("mean_cost")).alias("break_even_lambda"))


def list_lift(lists: Mapping[str, DataFrame], truth: DataFrame, events: DataFrame) -> DataFrame:
    """Recall, NDCG and hit rate of several sets of lists, and their lift over the first set.

    Rates are means over exposures with truth, 0 where there are none.
    """
    union = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("list_name"), EVENT, ITEM, "rank")
                                           for name, df in lists.items()])
    found = event_metrics(union, truth, events, (10, 20), ["list_name"])
    names = {"recall": "recall", "ndcg": "ndcg", "hit": "hit_rate_positive"}
    values = found.groupBy("list_name").agg(*[F.max(F.when(F.col("k") == k, F.col(src))).alias(f"{name}_{k}")
                                              for k in (10, 20) for name, src in names.items()])
    frame = truth.sparkSession.createDataFrame([(n,) for n in lists], "list_name string")
    table = frame.join(values, "list_name", "left").fillna(0.0)
    is_first = F.col("list_name") == next(iter(lists))
    of_first = {m: F.max(F.when(is_first, F.col(m))).over(Window.partitionBy()) for m in ("recall_10", "hit_10")}
    return table.select(
        "list_name", "recall_10", "ndcg_10", "hit_10", "recall_20", "ndcg_20", "hit_20",
        (F.col("recall_10") - of_first["recall_10"]).alias("recall_lift"),
        (F.col("hit_10") - of_first["hit_10"]).alias("hit_lift"))


def weekly_backtest(lists: DataFrame, truth: DataFrame) -> DataFrame:
    """Metrics per model and target week, with the plain means of each model's weeks per split.

    ``lists`` holds (model_name, target_week, household_id, product_id, rank);
    ``truth`` (target_week, household_id, product_id). Each household and week
    is scored like one exposure.
    """
    key = F.concat_ws("_", "target_week", USER).alias(EVENT)
    pairs = truth.select(key, ITEM)
    cases = truth.select(key, F.col("target_week").alias("split")).distinct()
    found = event_metrics(lists.select("model_name", key, ITEM, "rank"), pairs, cases, (10, 20), ["model_name"])
    weeks = found.groupBy("model_name", F.col("split").alias("target_week")).agg(
        F.max("events").alias("households"),
        *[F.max(F.when(F.col("k") == k, F.col(m))).alias(f"{m}_{k}") for k in (10, 20) for m in ("recall", "ndcg")])
    of_split = Window.partitionBy("model_name", "split")
    return weeks.withColumn("split", week_split_label("target_week")).select(
        "model_name", "target_week", "split", "households", "recall_10", "ndcg_10", "recall_20", "ndcg_20",
        F.avg("recall_10").over(of_split).alias("split_recall_10"), F.avg("ndcg_10").over(of_split).alias("split_ndcg_10"))
