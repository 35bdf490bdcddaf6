"""Next-basket candidate models over household-product interactions.

Every model returns (household_id, product_id, score, rank) with rank 1..k per
household, score descending and product id ascending. Lists that must skip a
household's own products never enumerate households x catalog: the catalog is
numbered once by popularity, and each household only looks at the first
``k + (its own product count)`` positions, which always hold its k best unseen
products. That keeps the work linear in the number of interaction edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.ranking import global_rank, stable, top_k
from basketlab.operators.cleaning import clean_products, train_lines, valid_lines
from basketlab.operators.similarity import cosine_neighbors

USER, ITEM = "household_id", "product_id"


def _rank_list(df: DataFrame, k: int, score: str = "score") -> DataFrame:
    return top_k(df, USER, [stable(score).desc(), F.col(ITEM).asc()], k)


def interaction_edges(train: DataFrame, weight: str | None = "quantity",
                      alpha: float = 1.0) -> DataFrame:
    """Summed weight per (household, product); rows with weight <= 0 are dropped."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    return (train.select(USER, ITEM, w.alias("w"))
            .filter(F.col(USER).isNotNull() & F.col(ITEM).isNotNull() & (F.col("w") > 0))
            .groupBy(USER, ITEM).agg((F.sum("w") * F.lit(alpha)).alias("weight")))


def _popular_unseen(users: DataFrame, ranked_items: DataFrame, seen: DataFrame, k: int,
                    n_items: int) -> DataFrame:
    """First k items of ``ranked_items`` (item, pos, score) that a user has not seen.

    ``users`` holds (household_id, seen_count); each user scans positions
    1..k + seen_count, an equi-join on position instead of a cross product.
    """
    scan = users.select(USER, F.explode(F.sequence(
        F.lit(1), F.least(F.lit(k) + F.col("seen_count"), F.lit(max(n_items, 1))))).alias("pos"))
    cands = (scan.join(ranked_items, "pos")
             .join(seen.select(USER, ITEM), [USER, ITEM], "left_anti"))
    return top_k(cands, USER, [F.col("pos").asc()], k, rank_col="_r").drop("_r")


def popularity(edges: DataFrame, k: int = 10, exclude_seen: bool = True) -> DataFrame:
    """Global weight-sum popularity; each household gets the top k it has not bought."""
    pop = edges.groupBy(ITEM).agg(F.sum("weight").alias("score"))
    ranked = global_rank(pop, [F.col("score").desc(), F.col(ITEM).asc()], "pos")
    n_items = pop.count()
    users = edges.groupBy(USER).agg(F.count(F.lit(1)).alias("seen_count"))
    if not exclude_seen:
        users = users.withColumn("seen_count", F.lit(0))
        seen = edges.limit(0)
    else:
        seen = edges
    picks = _popular_unseen(users, ranked, seen, k, n_items)
    return _rank_list(picks.select(USER, ITEM, "score"), k).select(
        USER, ITEM, "score", F.col("rank").cast("int"))


def personal_top_frequency(train: DataFrame, k: int = 10, recency_weight: float = 0.01,
                           fill_scale: float = 1e-6) -> DataFrame:
    """Own quantity plus a recency bonus, short lists filled from global popularity."""
    own = train.groupBy(USER, ITEM).agg(
        (F.sum("quantity") + F.lit(recency_weight) * F.max("week")).alias("score"))
    pop = train.groupBy(ITEM).agg(F.sum("quantity").cast("double").alias("popularity"))
    ranked = global_rank(pop, [F.col("popularity").desc(), F.col(ITEM).asc()], "pos") \
        .withColumn("score", F.col("popularity") * F.lit(fill_scale))
    n_items = pop.count()
    short = (own.groupBy(USER).agg(F.count(F.lit(1)).alias("seen_count"))
             .filter(F.col("seen_count") < k))
    fill = _popular_unseen(short, ranked, own, k, n_items)
    # a short list needs k - seen_count fill items; the picks are in popularity order
    fill = (top_k(fill.join(short, USER), USER, [F.col("pos").asc()], None, "_r")
            .filter(F.col("_r") <= F.lit(k) - F.col("seen_count")))
    scored = own.select(USER, ITEM, "score").unionByName(fill.select(USER, ITEM, "score"))
    return _rank_list(scored, k).select(USER, ITEM, "score", F.col("rank").cast("int"))


def category_popularity(edges: DataFrame, train: DataFrame, products: DataFrame,
                        k: int = 10, fill_scale: float = 1e-6) -> DataFrame:
    """Popularity within the categories a household buys, backfilled globally.

    Primary score = popularity x the household's train line count in the
    product's category, for unseen products of its categories. Fill rows come
    from products outside its categories (inside them every unseen product is
    already primary) at popularity x smallest positive primary score x 1e-6.
    """
    cats = clean_products(products).select(
        ITEM, F.coalesce("product_category", F.lit("unknown")).alias("category"))
    pop = edges.groupBy(ITEM).agg(F.sum("weight").alias("popularity")) \
        .join(cats, ITEM, "left").withColumn("category", F.coalesce("category", F.lit("unknown")))
    user_cat = (train.select(USER, ITEM).join(cats, ITEM, "left")
                .withColumn("category", F.coalesce("category", F.lit("unknown")))
                .groupBy(USER, "category").agg(F.count(F.lit(1)).alias("cat_lines")))
    # only categories holding an edge count as bought categories
    edge_cats = edges.join(pop.select(ITEM, "category"), ITEM)
    bought_cats = edge_cats.groupBy(USER, "category").agg(F.count(F.lit(1)).alias("seen_in_cat"))
    user_cat = user_cat.join(bought_cats, [USER, "category"])
    # products numbered by popularity inside their category
    in_cat = top_k(pop, "category", [F.col("popularity").desc(), F.col(ITEM).asc()], None, "cpos")
    scan = user_cat.select(USER, "category", "cat_lines", F.explode(F.sequence(
        F.lit(1), F.lit(k) + F.col("seen_in_cat"))).alias("cpos"))
    primary = (scan.join(in_cat, ["category", "cpos"])
               .join(edges.select(USER, ITEM), [USER, ITEM], "left_anti")
               .select(USER, ITEM, (F.col("popularity") * F.col("cat_lines")).alias("score")))
    primary = _rank_list(primary, k).drop("rank").withColumn("source", F.lit("category"))
    # Smallest positive primary score over all (not just the kept) candidates:
    # per (household, category) the least popular unseen product sits among the
    # category's bottom seen_in_cat + 1 positions.
    bottom = top_k(pop, "category", [F.col("popularity").asc(), F.col(ITEM).desc()], None, "bpos")
    bscan = user_cat.select(USER, "category", "cat_lines", F.explode(F.sequence(
        F.lit(1), F.col("seen_in_cat") + 1)).alias("bpos"))
    lowest = (bscan.join(bottom, ["category", "bpos"])
              .join(edges.select(USER, ITEM), [USER, ITEM], "left_anti")
              .select((F.col("popularity") * F.col("cat_lines")).alias("score"))
              .filter(F.col("score") > 0))
    min_primary = lowest.agg(F.min("score")).first()[0]
    # Fill: heads of every category (k each) numbered globally; a household
    # skips at most k heads per bought category before finding k fill items.
    heads = in_cat.filter(F.col("cpos") <= k)
    ranked_heads = global_rank(heads, [F.col("popularity").desc(), F.col(ITEM).asc()], "pos")
    n_heads = heads.count()
    # Only households with fewer than k category rows get fill rows, and as many as they lack.
    users = edges.select(USER).distinct()
    lacking = (users.join(primary.groupBy(USER).agg(F.count(F.lit(1)).alias("n")), USER, "left")
               .select(USER, (F.lit(k) - F.coalesce("n", F.lit(0))).alias("lacks")).filter(F.col("lacks") > 0))
    n_cats = user_cat.groupBy(USER).agg(F.count(F.lit(1)).alias("n_cats")).join(lacking, USER)
    hscan = n_cats.select(USER, "lacks", F.explode(F.sequence(
        F.lit(1), F.least(F.lit(k) * (F.col("n_cats") + 1), F.lit(max(n_heads, 1))))).alias("pos"))
    fill = (hscan.join(ranked_heads, "pos")
            .join(user_cat.select(USER, "category"), [USER, "category"], "left_anti")
            .select(USER, ITEM, "lacks", (F.col("popularity") * F.lit((min_primary or 1.0) * fill_scale)).alias("score"))
            .withColumn("source", F.lit("global_fallback")))
    fill = _rank_list(fill, k).filter(F.col("rank") <= F.col("lacks")).drop("rank", "lacks")
    return _rank_list(primary.unionByName(fill), k).select(USER, ITEM, "score", F.col("rank").cast("int"), "source")


def decayed_frequency(train: DataFrame, decay: float = 0.95) -> DataFrame:
    """pif(u, p) = sum quantity x decay^baskets_ago, baskets by (week, basket_id) desc."""
    baskets = train.select(USER, "week", "basket_id").distinct()
    w = Window.partitionBy(USER).orderBy(F.col("week").desc(), F.col("basket_id").desc())
    ago = baskets.withColumn("baskets_ago", F.dense_rank().over(w) - 1)
    return (train.join(ago, [USER, "week", "basket_id"])
            .groupBy(USER, ITEM).agg(
                F.sum(F.col("quantity") * F.pow(F.lit(decay), F.col("baskets_ago"))).alias("pif")))


def item_similarity(edges: DataFrame, max_neighbors: int = 100) -> DataFrame:
    """Top cosine neighbours of each product over household weight vectors."""
    sims = cosine_neighbors(edges, ITEM, USER, "weight", max_neighbors)
    return sims.select(ITEM, F.col("neighbor").alias("neighbor_id"), "similarity", "rank")


def item_knn(edges: DataFrame, similarity: DataFrame, k: int = 10) -> DataFrame:
    """score(u, j) = sum over u's edges (i, w) of w x sim(i, j), unseen j, positive only."""
    contrib = (edges.join(similarity.select(F.col(ITEM), F.col("neighbor_id"), "similarity"), ITEM)
               .groupBy(USER, F.col("neighbor_id").alias(ITEM))
               .agg(F.sum(F.col("weight") * F.col("similarity")).alias("score")))
    unseen = contrib.join(edges.select(USER, ITEM), [USER, ITEM], "left_anti") \
        .filter(F.col("score") > 0)
    return _rank_list(unseen, k).select(USER, ITEM, "score", F.col("rank").cast("int"))


def tifu_knn(pif: DataFrame, k: int = 10, n_neighbors: int = 100, alpha: float = 0.7,
             neighbors: DataFrame | None = None) -> DataFrame:
    """Blend own decayed frequency with the cosine-weighted mean of the nearest households.

    ``neighbors`` may hold ranked neighbours found before, as many as are needed or more.
    """
    nbrs = (cosine_neighbors(pif, USER, ITEM, "pif", n_neighbors) if neighbors is None
            else neighbors.filter(F.col("rank") <= n_neighbors))
    weight_sum = nbrs.groupBy(USER).agg(F.sum("similarity").alias("wsum"))
    borrowed = (nbrs.join(pif.select(F.col(USER).alias("neighbor"), ITEM, F.col("pif").alias("npif")),
                          "neighbor")
                .groupBy(USER, ITEM).agg(F.sum(F.col("similarity") * F.col("npif")).alias("num"))
                .join(weight_sum, USER)
                .select(USER, ITEM, (F.lit(1 - alpha) * F.col("num") / F.col("wsum")).alias("part")))
    own = pif.select(USER, ITEM, (F.lit(alpha) * F.col("pif")).alias("part"))
    scored = (own.unionByName(borrowed).groupBy(USER, ITEM).agg(F.sum("part").alias("score"))
              .filter(F.col("score") > 0))
    return _rank_list(scored, k).select(USER, ITEM, "score", F.col("rank").cast("int"))


def recent_shares(train: DataFrame, recency: int = 1) -> DataFrame:
    """(household_id, target, pop): share of the household's last ``recency`` baskets (0: all) with the product."""
    baskets = train.select(USER, "week", "basket_id").distinct()
    w = Window.partitionBy(USER).orderBy(F.col("week").desc(), F.col("basket_id").desc())
    recent = baskets.withColumn("ago", F.row_number().over(w))
    if recency > 0:
        recent = recent.filter(F.col("ago") <= recency)
    n_recent = recent.groupBy(USER).agg(F.count(F.lit(1)).alias("nb"))
    return (train.select(USER, "week", "basket_id", ITEM).distinct()
            .join(recent, [USER, "week", "basket_id"])
            .groupBy(USER, ITEM).agg(F.count(F.lit(1)).alias("hits"))
            .join(n_recent, USER)
            .select(USER, F.col(ITEM).alias("target"), (F.col("hits") / F.col("nb")).alias("pop")))


def upcf(train: DataFrame, k: int = 10, recency: int = 1, asymmetry: float = 0.25) -> DataFrame:
    """Recency-aware user CF, factorised through a product x product table.

    score(u, i) = n_u^-a x sum over u's products j of
    M(j, i), where M(j, i) = sum over households v holding j of
    n_v^-(1-a) x pop(v, i). M is built from each household's products times
    its recent-basket products, so no household pairs are formed. A power of
    the similarity needs them: ``overlap.powered_upcf``.
    """
    items = train.select(USER, ITEM).distinct()
    n_u = items.groupBy(USER).agg(F.count(F.lit(1)).alias("n"))
    weighted = recent_shares(train, recency).join(n_u, USER).select(
        USER, "target", (F.col("pop") * F.pow(F.col("n"), F.lit(-(1 - asymmetry)))).alias("wp"))
    m = (items.join(weighted, USER).groupBy(ITEM, "target").agg(F.sum("wp").alias("m")))
    scores = (items.join(m, ITEM).groupBy(USER, "target").agg(F.sum("m").alias("s"))
              .join(n_u, USER)
              .select(USER, F.col("target").alias(ITEM),
                      (F.col("s") * F.pow(F.col("n"), F.lit(-asymmetry))).alias("score"))
              .filter(F.col("score") > 0))
    return _rank_list(scores, k).select(USER, ITEM, "score", F.col("rank").cast("int"))


def rank_ensemble(lists: list[tuple[DataFrame, float]], k: int = 10) -> DataFrame:
    """score(u, p) = sum over lists of weight / rank; zero-weight lists are skipped."""
    parts = [df.select(USER, ITEM, (F.lit(float(wt)) / F.col("rank")).alias("part"))
             for df, wt in lists if wt != 0]
    if not parts:
        raise ValueError("at least one list needs a non-zero weight")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    scored = union.groupBy(USER, ITEM).agg(F.sum("part").alias("score"))
    return _rank_list(scored, k).select(USER, ITEM, "score", F.col("rank").cast("int"))


def evaluation_population(clean: DataFrame) -> DataFrame:
    """Validation truth pairs and whether each household is evaluated.

    Evaluated households bought in both train and validation weeks; when no
    household did, every train household is evaluated.
    """
    train_users = train_lines(clean).select(USER).distinct()
    valid = valid_lines(clean)
    truth = valid.select(USER, ITEM).distinct()
    both = valid.select(USER).distinct().join(train_users, USER, "left_semi")
    evaluated = both if both.limit(1).count() > 0 else train_users
    return (truth.join(evaluated.withColumn("evaluated", F.lit(True)), USER, "left")
            .select(USER, ITEM, F.coalesce("evaluated", F.lit(False)).alias("evaluated")))


def grouped_basket_vectors(train: DataFrame, n_groups: int = 7, within_decay: float = 0.9,
                           group_decay: float = 0.7) -> DataFrame:
    """Temporal item-frequency vectors (household_id, product_id, value).

    A household's baskets, ordered by (week, basket_id), are cut into at most
    ``n_groups`` consecutive groups of near-equal size. Inside a group, basket
    j of L counts ``within_decay^(L-1-j)`` (a weighted mean of 0/1 basket
    vectors); groups are averaged with weights ``group_decay^(G-1-g)``, the
    latest group weighing most.
    """
    baskets = train.select(USER, "week", "basket_id").distinct()
    w = Window.partitionBy(USER).orderBy(F.col("week").asc(), F.col("basket_id").asc())
    b = (baskets.withColumn("i", F.row_number().over(w) - 1)
         .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(USER))))
    b = b.withColumn("g", F.floor(F.col("i") * F.least(F.col("n"), F.lit(n_groups)) / F.col("n")))
    wg = Window.partitionBy(USER, "g")
    b = (b.withColumn("j", F.col("i") - F.min("i").over(wg))
         .withColumn("glen", F.count(F.lit(1)).over(wg))
         .withColumn("ng", F.least(F.col("n"), F.lit(n_groups)))
         .withColumn("bw", F.pow(F.lit(within_decay), F.col("glen") - 1 - F.col("j"))))
    group_norm = b.groupBy(USER, "g").agg(F.sum("bw").alias("bw_sum"), F.first("ng").alias("ng"))
    group_norm = group_norm.withColumn("gw", F.pow(F.lit(group_decay), F.col("ng") - 1 - F.col("g")))
    gw_sum = group_norm.groupBy(USER).agg(F.sum("gw").alias("gw_sum"))
    items = train.select(USER, "week", "basket_id", ITEM).distinct()
    per_group = (items.join(b.select(USER, "week", "basket_id", "g", "bw"), [USER, "week", "basket_id"])
                 .groupBy(USER, "g", ITEM).agg(F.sum("bw").alias("s")))
    return (per_group.join(group_norm, [USER, "g"]).join(gw_sum, USER)
            .groupBy(USER, ITEM).agg(
                F.sum(F.col("gw") * F.col("s") / F.col("bw_sum") / F.col("gw_sum")).alias("value")))


def tifu_knn_grouped(train: DataFrame, k: int = 10, n_neighbors: int = 300, alpha: float = 0.7,
                     **grouping) -> DataFrame:
    """alpha x own grouped vector + (1 - alpha) x mean vector of the Euclidean nearest households.

    Neighbours come from an exact blocked search over all households (those
    sharing no product with the household included); the top k positive
    scores are returned, bought products included.
    """
    vec = grouped_basket_vectors(train, **grouping)
    nbrs = cosine_neighbors(vec, USER, ITEM, "value", n_neighbors, euclidean=True)
    n = nbrs.groupBy(USER).agg(F.count(F.lit(1)).alias("nn"))
    shared = (nbrs.select(USER, F.col("neighbor").alias("nb"))
              .join(vec.select(F.col(USER).alias("nb"), ITEM, F.col("value").alias("v")), "nb")
              .groupBy(USER, ITEM).agg(F.sum("v").alias("v_sum"))
              .join(n, USER).select(USER, ITEM, (F.col("v_sum") / F.col("nn")).alias("nbr")))
    own = vec.select(USER, ITEM, F.col("value").alias("own"))
    scored = (own.join(shared, [USER, ITEM], "full").fillna(0.0, ["own", "nbr"])
              .withColumn("score", F.lit(alpha) * F.col("own") + F.lit(1 - alpha) * F.col("nbr"))
              .filter(F.col("score") > 0))
    return _rank_list(scored, k).select(USER, ITEM, "score", F.col("rank").cast("int"))
