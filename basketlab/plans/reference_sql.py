"""Plain SQL statements of what the queries compute, for cross-checking.

Each constant is a complete DuckDB query over views named after the raw
tables (basket_lines, products, ...). They restate the definitions directly,
with nested loops and correlated subqueries where that is the clearest
reading, and are meant for small test data only. Tests compare every Spark
query that has an entry in ``STATEMENTS`` against it.
"""

from __future__ import annotations

# Clean purchase lines: valid rows, discounts filled, exact duplicates dropped,
# repeated scans of a line key merged.
CLEAN_LINES = """
SELECT household_id, store_id, basket_id, product_id, week, transaction_timestamp,
       min(day) AS day, sum(quantity) AS quantity, sum(sales_value) AS sales_value,
       sum(retail_disc) AS retail_disc, sum(coupon_disc) AS coupon_disc,
       sum(coupon_match_disc) AS coupon_match_disc
FROM (SELECT DISTINCT household_id, basket_id, product_id, store_id, transaction_timestamp, day,
             week, quantity, sales_value, coalesce(retail_disc, 0) AS retail_disc,
             coalesce(coupon_disc, 0) AS coupon_disc, coalesce(coupon_match_disc, 0) AS coupon_match_disc
      FROM basket_lines
      WHERE household_id IS NOT NULL AND product_id IS NOT NULL AND basket_id IS NOT NULL
        AND quantity > 0 AND sales_value >= 0 AND week BETWEEN 1 AND 53
        AND transaction_timestamp IS NOT NULL)
GROUP BY household_id, store_id, basket_id, product_id, week, transaction_timestamp
"""

_BASE = f"""
clean AS ({CLEAN_LINES}),
train AS (SELECT * FROM clean WHERE week <= 40),
catalog AS (SELECT DISTINCT * FROM products WHERE product_id IS NOT NULL),
edges AS (SELECT household_id, product_id, sum(quantity)::DOUBLE AS weight
          FROM train WHERE quantity > 0 GROUP BY household_id, product_id)
"""

CLEAN_TRANSACTIONS = f"WITH {_BASE} SELECT * FROM clean"

WEEK_SPLIT = f"""WITH {_BASE}
SELECT household_id, store_id, basket_id, product_id, week, transaction_timestamp,
       CASE WHEN week <= 40 THEN 'train' WHEN week <= 46 THEN 'valid' ELSE 'test' END AS split
FROM clean"""

INTERACTION_EDGES = f"WITH {_BASE} SELECT * FROM edges"

FREQUENT_PRODUCTS = f"""WITH {_BASE},
counts AS (SELECT product_id, count(*) AS train_count FROM train GROUP BY product_id
           HAVING count(*) >= 2 ORDER BY train_count DESC, product_id LIMIT 10000)
SELECT c.household_id, c.store_id, c.basket_id, c.product_id, c.week, c.transaction_timestamp,
       CASE WHEN c.week <= 40 THEN 'train' WHEN c.week <= 46 THEN 'valid' ELSE 'test' END AS split,
       n.train_count
FROM clean c JOIN counts n USING (product_id)"""

PRODUCT_FEATURES = f"""WITH {_BASE}
SELECT t.product_id, count(*) AS rows_train, sum(quantity) AS units_train,
       sum(sales_value) AS revenue_train, count(DISTINCT household_id) AS households_train,
       count(DISTINCT basket_id) AS baskets_train, avg(quantity) AS mean_units_train,
       avg(sales_value) AS mean_sales_train, sum(retail_disc) AS retail_disc_train,
       sum(coupon_disc) AS coupon_disc_train, sum(coupon_match_disc) AS coupon_match_disc_train,
       any_value(c.department) AS department, any_value(c.brand) AS brand,
       any_value(c.product_category) AS product_category
FROM train t LEFT JOIN catalog c USING (product_id) GROUP BY t.product_id"""

HOUSEHOLD_FEATURES = f"""WITH {_BASE},
demo AS (SELECT DISTINCT * FROM households WHERE household_id IS NOT NULL),
stats AS (SELECT household_id, count(*) AS rows_train, sum(quantity) AS units_train,
                 sum(sales_value) AS spend_train, count(DISTINCT product_id) AS products_train,
                 count(DISTINCT basket_id) AS baskets_train,
                 min(transaction_timestamp) AS first_purchase, max(transaction_timestamp) AS last_purchase
          FROM train GROUP BY household_id)
SELECT s.*, s.spend_train / greatest(s.baskets_train, 1) AS spend_per_basket,
       d.age, d.income, d.home_ownership, d.marital_status, d.household_size, d.household_comp,
       d.kids_count, d.household_id IS NOT NULL AS demographics_available
FROM stats s LEFT JOIN demo d USING (household_id)"""

HOUSEHOLD_PREFERENCES = f"""WITH {_BASE},
lines AS (SELECT t.household_id, coalesce(c.department, 'Unknown') AS dep,
                 coalesce(c.product_category, 'Unknown') AS cat
          FROM train t LEFT JOIN catalog c USING (product_id)),
d AS (SELECT household_id, dep, count(*) AS n,
             row_number() OVER (PARTITION BY household_id ORDER BY count(*) DESC, dep) AS r
      FROM lines GROUP BY household_id, dep),
k AS (SELECT household_id, cat, count(*) AS n,
             row_number() OVER (PARTITION BY household_id ORDER BY count(*) DESC, cat) AS r
      FROM lines GROUP BY household_id, cat)
SELECT d.household_id, d.dep AS top_department, d.n AS top_department_rows,
       k.cat AS top_category, k.n AS top_category_rows
FROM d JOIN k ON d.household_id = k.household_id AND d.r = 1 AND k.r = 1"""

PROMOTION_FEATURES = f"""WITH {_BASE}
SELECT product_id, week, dr AS display_rate, mr AS mailer_rate, (dr + mr) / 2 AS promotion_score,
       dr > 0 AS has_display, mr > 0 AS has_mailer, n AS promo_rows
FROM (SELECT product_id, week,
             count(*) FILTER (WHERE display_location IS NOT NULL AND display_location <> '0')
               / count(DISTINCT store_id) AS dr,
             count(*) FILTER (WHERE mailer_location IS NOT NULL AND mailer_location <> '0')
               / count(DISTINCT store_id) AS mr,
             count(*) AS n
      FROM store_promotions
      WHERE week BETWEEN 1 AND 53 AND product_id IN (SELECT product_id FROM clean)
      GROUP BY product_id, week)"""

_WEEK = "(floor(datediff('day', DATE '2017-01-01', {d}) / 7) + 1)::INTEGER"
# clipped into 1..53; DuckDB's greatest skips nulls, so null is kept explicitly
_CLIPPED = ("CASE WHEN {d} IS NULL THEN NULL ELSE least(greatest("
            "(floor(datediff('day', DATE '2017-01-01', {d}) / 7) + 1)::INTEGER, 1), 53) END")

REDEMPTION_RATE = f"""WITH
a AS (SELECT DISTINCT m.household_id, m.campaign_id FROM campaign_members m
      JOIN campaign_info c USING (campaign_id)
      WHERE {_CLIPPED.format(d='c.start_date')} <= 40),
r AS (SELECT DISTINCT household_id, campaign_id FROM redemptions
      WHERE {_WEEK.format(d='redemption_date')} <= 40)
SELECT a.household_id, count(*) AS assigned_campaigns, count(r.household_id) AS redeemed_campaigns,
       count(r.household_id) / count(*) AS redemption_rate
FROM a LEFT JOIN r USING (household_id, campaign_id) GROUP BY a.household_id"""

DISCOUNT_COST = f"""WITH {_BASE},
l AS (SELECT t.product_id, c.product_category AS cat,
             abs(retail_disc) + abs(coupon_disc) + abs(coupon_match_disc) AS cost
      FROM train t LEFT JOIN catalog c USING (product_id)),
pm AS (SELECT product_id, any_value(cat) AS cat, avg(cost) AS pmc, avg((cost > 0)::DOUBLE) AS ds
       FROM l GROUP BY product_id),
cm AS (SELECT cat, avg(cost) AS cmc FROM l WHERE cat IS NOT NULL GROUP BY cat)
SELECT pm.product_id, pm.pmc AS product_mean_cost, pm.ds AS discounted_share,
       CASE WHEN pm.cat IS NULL THEN (SELECT avg(cost) FROM l) ELSE cm.cmc END AS category_mean_cost,
       coalesce(pm.pmc, CASE WHEN pm.cat IS NULL THEN (SELECT avg(cost) FROM l) ELSE cm.cmc END, 0)
         AS discount_cost_estimate
FROM pm LEFT JOIN cm USING (cat)"""

CAMPAIGN_WEEKS = f"""
SELECT 'campaign' AS kind, campaign_id AS ref_id, NULL::BIGINT AS household_id,
       NULL::BIGINT AS coupon_upc, start_date AS event_date,
       {_CLIPPED.format(d='start_date')} AS start_week,
       {_CLIPPED.format(d='end_date')} AS end_week
FROM campaign_info
UNION ALL
SELECT 'redemption', campaign_id, household_id, coupon_upc, redemption_date,
       {_WEEK.format(d='redemption_date')}, NULL::INTEGER
FROM (SELECT DISTINCT * FROM redemptions)"""

COUPON_FEATURES = f"""WITH {_BASE},
rate AS ({REDEMPTION_RATE}),
camp AS (SELECT campaign_id, {_CLIPPED.format(d='start_date')} AS sw,
                {_CLIPPED.format(d='end_date')} AS ew FROM campaign_info),
rows_ AS (SELECT DISTINCT p.household_id, p.product_id, w.week, m.campaign_id, c.sw,
                 0.75 + 0.25 * coalesce(r.redemption_rate, 0) AS coupon_score
          FROM (SELECT DISTINCT household_id, product_id FROM train) p
          JOIN (SELECT DISTINCT household_id, campaign_id FROM campaign_members) m USING (household_id)
          JOIN (SELECT DISTINCT campaign_id, product_id FROM coupon_products) cp
            ON cp.campaign_id = m.campaign_id AND cp.product_id = p.product_id
          JOIN camp c ON c.campaign_id = m.campaign_id
          JOIN (SELECT unnest(range(41, 54)) AS week) w ON w.week BETWEEN c.sw AND c.ew
          LEFT JOIN rate r ON r.household_id = p.household_id)
SELECT household_id, product_id, week::INTEGER AS week, campaign_id, coupon_score FROM (
  SELECT *, row_number() OVER (PARTITION BY household_id, product_id, week
                               ORDER BY coupon_score DESC, sw DESC, campaign_id) AS r FROM rows_)
WHERE r = 1"""

PROMOTION_FLAGS = f"""WITH {_BASE}
SELECT c.household_id, c.store_id, c.basket_id, c.product_id, c.week, c.transaction_timestamp,
  EXISTS (SELECT 1 FROM store_promotions p WHERE p.product_id = c.product_id
          AND p.store_id = c.store_id AND p.week = c.week) AS has_promotion,
  EXISTS (SELECT 1 FROM campaign_members m JOIN coupon_products k USING (campaign_id)
          WHERE m.household_id = c.household_id AND k.product_id = c.product_id) AS has_coupon,
  EXISTS (SELECT 1 FROM redemptions r JOIN coupon_products k USING (coupon_upc)
          WHERE r.household_id = c.household_id AND k.product_id = c.product_id
            AND {_WEEK.format(d='r.redemption_date')} = c.week) AS redeemed_coupon
FROM clean c"""

_PTF = """
own_{k} AS (SELECT household_id, product_id, sum(quantity) + 0.01 * max(week) AS score
            FROM train GROUP BY household_id, product_id),
pop_{k} AS (SELECT product_id, sum(quantity)::DOUBLE AS p FROM train GROUP BY product_id),
users_{k} AS (SELECT household_id, count(*) AS n FROM own_{k} GROUP BY household_id),
fillc_{k} AS (SELECT u.household_id, p.product_id, p.p * 1e-6 AS score, u.n,
                     row_number() OVER (PARTITION BY u.household_id ORDER BY p.p DESC, p.product_id) AS r
              FROM users_{k} u, pop_{k} p
              WHERE u.n < {k} AND NOT EXISTS (SELECT 1 FROM own_{k} o
                    WHERE o.household_id = u.household_id AND o.product_id = p.product_id)),
all_{k} AS (SELECT household_id, product_id, score FROM own_{k}
            UNION ALL SELECT household_id, product_id, score FROM fillc_{k} WHERE r <= {k} - n),
ptf_{k} AS (SELECT * FROM (SELECT household_id, product_id, score,
                row_number() OVER (PARTITION BY household_id ORDER BY round(score, 9) DESC, product_id) AS rank
              FROM all_{k}) WHERE rank <= {k})
"""

PERSONAL_TOP_FREQUENCY = f"WITH {_BASE}, {_PTF.format(k=10)} SELECT * FROM ptf_10"

POPULARITY = f"""WITH {_BASE},
pop AS (SELECT product_id, sum(weight) AS score FROM edges GROUP BY product_id)
SELECT * FROM (
  SELECT u.household_id, p.product_id, p.score,
         row_number() OVER (PARTITION BY u.household_id ORDER BY round(p.score, 9) DESC, p.product_id) AS rank
  FROM (SELECT DISTINCT household_id FROM edges) u, pop p
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.household_id = u.household_id
                    AND e.product_id = p.product_id))
WHERE rank <= 10"""

DECAYED_FREQUENCY = f"""WITH {_BASE},
b AS (SELECT household_id, week, basket_id,
             dense_rank() OVER (PARTITION BY household_id ORDER BY week DESC, basket_id DESC) - 1 AS ago
      FROM (SELECT DISTINCT household_id, week, basket_id FROM train))
SELECT t.household_id, t.product_id, sum(t.quantity * pow(0.95, b.ago)) AS pif
FROM train t JOIN b USING (household_id, week, basket_id) GROUP BY t.household_id, t.product_id"""

_EVALPOP = """
tr_hh AS (SELECT DISTINCT household_id FROM clean WHERE week <= 40),
va AS (SELECT DISTINCT household_id, product_id FROM clean WHERE week BETWEEN 41 AND 46),
both_hh AS (SELECT DISTINCT household_id FROM va WHERE household_id IN (SELECT household_id FROM tr_hh)),
ev_hh AS (SELECT household_id FROM both_hh
          UNION ALL SELECT household_id FROM tr_hh WHERE NOT EXISTS (SELECT 1 FROM both_hh)),
evalpop AS (SELECT va.household_id, va.product_id,
                   va.household_id IN (SELECT household_id FROM ev_hh) AS evaluated FROM va),
truth AS (SELECT household_id, product_id FROM evalpop WHERE evaluated),
tsize AS (SELECT household_id, count(*) AS t FROM truth GROUP BY household_id)
"""

EVALUATION_POPULATION = f"WITH {_BASE}, {_EVALPOP} SELECT * FROM evalpop"

RECALL_AT_K = f"""WITH {_BASE}, {_PTF.format(k=20)}, {_EVALPOP}
SELECT k, avg(r) AS recall, count(*) AS households FROM (
  SELECT s.household_id, ks.k,
         (SELECT count(DISTINCT l.product_id) FROM ptf_20 l JOIN truth t
            ON l.household_id = t.household_id AND l.product_id = t.product_id
          WHERE l.household_id = s.household_id AND l.rank <= ks.k)::DOUBLE / s.t AS r
  FROM tsize s, (SELECT unnest([10, 20]) AS k) ks)
GROUP BY k"""

NDCG_AT_K = f"""WITH {_BASE}, {_PTF.format(k=20)}, {_EVALPOP}
SELECT k, avg(g) AS ndcg FROM (
  SELECT s.household_id, ks.k,
         coalesce((SELECT sum(1 / log2(l.rank + 1)) FROM ptf_20 l JOIN truth t
            ON l.household_id = t.household_id AND l.product_id = t.product_id
          WHERE l.household_id = s.household_id AND l.rank <= ks.k), 0)
         / (SELECT sum(1 / log2(i + 1)) FROM range(1, least(s.t, ks.k) + 1) r(i)) AS g
  FROM tsize s, (SELECT unnest([10, 20]) AS k) ks)
GROUP BY k"""

CATALOG_COVERAGE = f"""WITH {_BASE}, {_PTF.format(k=10)}
SELECT (SELECT count(DISTINCT product_id) FROM ptf_10
        WHERE product_id IN (SELECT product_id FROM train))::DOUBLE
       / (SELECT count(DISTINCT product_id) FROM train) AS coverage,
       (SELECT count(DISTINCT product_id) FROM train) AS catalog_size"""

NOVELTY = f"""WITH {_BASE}, {_PTF.format(k=10)},
sh AS (SELECT product_id, count(*) / (SELECT count(*) FROM train) AS s FROM train GROUP BY product_id)
SELECT avg(-log2(coalesce(sh.s, 1.0 / (SELECT count(DISTINCT product_id) FROM train)))) AS novelty
FROM ptf_10 l LEFT JOIN sh USING (product_id)"""

CATEGORY_DIVERSITY = f"""WITH {_BASE}, {_PTF.format(k=10)}
SELECT avg(d) AS diversity FROM (
  SELECT l.household_id, count(DISTINCT c.product_category) / count(*) AS d
  FROM ptf_10 l LEFT JOIN catalog c USING (product_id) GROUP BY l.household_id)"""

# Campaign exposures with their split, from clean-line time bounds.
_EVENTS = """
bounds AS (SELECT min(transaction_timestamp) AS f,
                  min(CASE WHEN week BETWEEN 41 AND 46 THEN transaction_timestamp END) AS vs,
                  min(CASE WHEN week >= 47 THEN transaction_timestamp END) AS ts,
                  max(transaction_timestamp) AS l FROM clean),
ex AS (SELECT DISTINCT m.household_id, m.campaign_id, c.campaign_type, c.start_date,
              c.start_date::TIMESTAMP AS start, c.start_date::TIMESTAMP + INTERVAL 5 DAY AS window_end
       FROM campaign_members m JOIN campaign_info c USING (campaign_id)),
events AS (SELECT * FROM (
  SELECT household_id::VARCHAR || '_' || campaign_id::VARCHAR || '_' || strftime(start_date, '%Y%m%d')
           AS event_id, household_id, campaign_id, campaign_type, start, window_end,
         CASE WHEN start >= f AND window_end < vs THEN 'train'
              WHEN start >= vs AND start < ts THEN 'valid'
              WHEN start >= ts AND window_end <= l THEN 'test' END AS split
  FROM ex, bounds) WHERE split IS NOT NULL)
"""

CAMPAIGN_EVENTS = f"WITH {_BASE}, {_EVENTS} SELECT * FROM events"

_TRUTH = """
truth_ev AS (SELECT e.event_id, l.product_id, min(l.transaction_timestamp) AS observed_purchase_time
  FROM events e JOIN clean l ON l.household_id = e.household_id
   AND l.transaction_timestamp BETWEEN e.start AND e.window_end
  WHERE EXISTS (SELECT 1 FROM coupon_products k WHERE k.campaign_id = e.campaign_id
                AND k.product_id = l.product_id)
  GROUP BY e.event_id, l.product_id)
"""

RESPONSE_TRUTH = f"WITH {_BASE}, {_EVENTS}, {_TRUTH} SELECT * FROM truth_ev"

_CADENCE = """
hist AS (SELECT e.event_id, e.start, l.product_id, l.transaction_timestamp AS ts
         FROM events e JOIN clean l ON l.household_id = e.household_id AND l.transaction_timestamp < e.start),
gaps AS (SELECT event_id, product_id,
                (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY event_id, product_id ORDER BY ts)))
                  / 1e6 / 86400.0 AS gap FROM hist),
cad AS (SELECT h.event_id, h.product_id, h.n AS history_rows, h.last AS last_purchase,
               (epoch_us(h.start) - epoch_us(h.last)) / 1e6 / 86400.0 AS days_since_last,
               g.med AS median_interval_days
        FROM (SELECT event_id, product_id, count(*) AS n, max(ts) AS last, any_value(start) AS start
              FROM hist GROUP BY event_id, product_id) h
        LEFT JOIN (SELECT event_id, product_id, median(gap) AS med FROM gaps
                   WHERE gap IS NOT NULL GROUP BY event_id, product_id) g USING (event_id, product_id))
"""

REPURCHASE_CADENCE = f"WITH {_BASE}, {_EVENTS}, {_CADENCE} SELECT * FROM cad"

_SIGNALS = """
pairs AS (SELECT DISTINCT k.campaign_id, k.product_id, c.start_date
          FROM coupon_products k JOIN campaign_info c USING (campaign_id)),
prior AS (SELECT p.campaign_id, p.product_id, count(l.product_id) AS n,
                 coalesce(avg(l.retail_disc + l.coupon_disc + l.coupon_match_disc), 0) AS md
          FROM pairs p LEFT JOIN clean l ON l.product_id = p.product_id
           AND l.transaction_timestamp < p.start_date::TIMESTAMP
          GROUP BY p.campaign_id, p.product_id),
mx AS (SELECT campaign_id, max(ln(1 + n)) AS ml, max(md) AS mm FROM prior GROUP BY campaign_id),
psig AS (SELECT campaign_id, product_id, n AS prior_rows,
                ln(1 + n) / CASE WHEN ml > 0 THEN ml ELSE 1 END AS global_signal,
                md / CASE WHEN mm > 0 THEN mm ELSE 1 END AS discount_signal
         FROM prior JOIN mx USING (campaign_id))
"""

CAMPAIGN_PRODUCT_SIGNALS = f"WITH {_BASE}, {_SIGNALS} SELECT * FROM psig"

_CANDIDATES = """
cats AS (SELECT DISTINCT product_id, coalesce(product_category, 'UNKNOWN') AS category FROM catalog),
sigr AS (SELECT s.*, coalesce(c.category, 'UNKNOWN') AS category,
                row_number() OVER (PARTITION BY s.campaign_id ORDER BY s.global_signal DESC, s.product_id) AS gr,
                row_number() OVER (PARTITION BY s.campaign_id, coalesce(c.category, 'UNKNOWN')
                                   ORDER BY s.global_signal DESC, s.product_id) AS cr
         FROM psig s LEFT JOIN cats c USING (product_id)),
hcat AS (SELECT h.event_id, coalesce(c.category, 'UNKNOWN') AS category, count(*) AS n
         FROM hist h LEFT JOIN cats c USING (product_id) GROUP BY 1, 2),
hcs AS (SELECT event_id, category, n / sum(n) OVER (PARTITION BY event_id) AS share,
               row_number() OVER (PARTITION BY event_id ORDER BY n DESC, category) AS r FROM hcat),
bought AS (SELECT event_id, product_id, count(*) AS n FROM hist GROUP BY 1, 2),
pool AS (SELECT e.event_id, s.product_id FROM events e JOIN sigr s ON s.campaign_id = e.campaign_id AND s.gr <= 1000
         UNION SELECT b.event_id, b.product_id FROM bought b JOIN events e USING (event_id)
               JOIN sigr s ON s.campaign_id = e.campaign_id AND s.product_id = b.product_id
         UNION SELECT h.event_id, s.product_id FROM hcs h JOIN events e USING (event_id)
               JOIN sigr s ON s.campaign_id = e.campaign_id AND s.category = h.category AND s.cr <= 250
               WHERE h.r <= 3),
cand AS (SELECT p.event_id, p.product_id, s.global_signal, s.discount_signal, s.category,
                coalesce(b.n, 0) AS n, coalesce(h.share, 0) AS share, h.r AS cat_rank,
                2.0 * (coalesce(b.n, 0) > 0)::INTEGER + coalesce(h.share, 0) + s.global_signal AS priority
         FROM pool p JOIN events e USING (event_id)
         JOIN sigr s ON s.campaign_id = e.campaign_id AND s.product_id = p.product_id
         LEFT JOIN bought b ON b.event_id = p.event_id AND b.product_id = p.product_id
         LEFT JOIN hcs h ON h.event_id = p.event_id AND h.category = s.category),
capped AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                          ORDER BY round(priority, 9) DESC, product_id DESC) AS rr FROM cand) WHERE rr <= 600),
rsig AS (SELECT c.event_id, c.product_id, 0.0 AS base_signal,
                ln(1 + c.n) / ln(1 + greatest(1, max(c.n) OVER (PARTITION BY c.event_id))) AS repeat_signal,
                CASE WHEN c.n >= 2 AND d.median_interval_days > 0
                       THEN exp(-abs(d.days_since_last - d.median_interval_days)
                                / greatest(d.median_interval_days, 7))
                     WHEN c.n = 1 THEN 0.5 * exp(-d.days_since_last / 45) ELSE 0 END AS cadence_signal,
                CASE WHEN c.cat_rank <= 3 THEN c.share ELSE 0 END AS category_signal,
                c.global_signal, c.discount_signal
         FROM capped c LEFT JOIN cad d ON d.event_id = c.event_id AND d.product_id = c.product_id),
wr AS (SELECT * FROM (SELECT event_id, product_id, score,
          row_number() OVER (PARTITION BY event_id ORDER BY round(score, 9) DESC, product_id) AS rank
        FROM (SELECT *, 0.45 * repeat_signal + 0.25 * cadence_signal + 0.20 * category_signal
                        + 0.10 * global_signal AS score FROM rsig)) WHERE rank <= 20)
"""

_COUPON_BASE = f"{_BASE}, {_EVENTS}, {_TRUTH}, {_CADENCE}, {_SIGNALS}, {_CANDIDATES}"

EVENT_CANDIDATES = f"WITH {_COUPON_BASE} SELECT event_id, product_id, priority FROM capped"
RESPONSE_SIGNALS = f"WITH {_COUPON_BASE} SELECT * FROM rsig"
WEIGHTED_RANKER = f"WITH {_COUPON_BASE} SELECT * FROM wr"

GRADED_LABELS = f"""WITH {_COUPON_BASE}
SELECT c.event_id, c.product_id,
       CASE WHEN t.event_id IS NULL THEN 0
            WHEN (epoch_us(t.observed_purchase_time) - epoch_us(e.start)) / 1e6 / 86400.0 > 1
             AND (epoch_us(t.observed_purchase_time) - epoch_us(e.start)) / 1e6 / 86400.0 <= 3 THEN 3
            ELSE 2 END AS label,
       (t.event_id IS NOT NULL)::INTEGER AS binary_label
FROM capped c JOIN events e USING (event_id)
LEFT JOIN truth_ev t ON t.event_id = c.event_id AND t.product_id = c.product_id"""

EVENT_METRICS = f"""WITH {_COUPON_BASE},
tsz AS (SELECT event_id, count(*) AS t FROM truth_ev GROUP BY event_id),
pe AS (SELECT e.event_id, e.split, ks.k, coalesce(z.t, 0) AS t,
              (SELECT count(*) FROM wr w JOIN truth_ev v USING (event_id, product_id)
               WHERE w.event_id = e.event_id AND w.rank <= ks.k) AS hits,
              coalesce((SELECT sum(1 / log2(w.rank + 1)) FROM wr w JOIN truth_ev v USING (event_id, product_id)
               WHERE w.event_id = e.event_id AND w.rank <= ks.k), 0) AS dcg,
              (SELECT count(*) FROM wr w WHERE w.event_id = e.event_id AND w.rank <= ks.k) AS nrows
       FROM events e CROSS JOIN (SELECT unnest([5, 10, 20]) AS k) ks LEFT JOIN tsz z USING (event_id))
SELECT split, k, avg(CASE WHEN t > 0 THEN hits / t END) AS recall,
       avg(CASE WHEN t > 0 THEN dcg / (SELECT sum(1 / log2(i + 1)) FROM range(1, least(t, k) + 1) r(i)) END) AS ndcg,
       avg(CASE WHEN t > 0 THEN (hits > 0)::DOUBLE END) AS hit_rate_positive,
       avg((hits > 0)::DOUBLE) AS hit_rate_all, sum(hits) / (count(*) * k) AS precision,
       count(*) AS events, count(*) FILTER (WHERE t > 0) AS positive_events, sum(nrows) AS candidates
FROM pe GROUP BY split, k"""

SPLIT_DRIFT = f"""WITH {_COUPON_BASE},
pe AS (SELECT e.event_id, e.split,
              (SELECT count(*) FROM capped c WHERE c.event_id = e.event_id) AS cand,
              (SELECT count(*) FROM truth_ev t WHERE t.event_id = e.event_id) AS t FROM events e)
SELECT split, count(*) AS events, sum(cand) AS candidate_rows, count(*) FILTER (WHERE t > 0) AS positive_events,
       count(*) FILTER (WHERE t > 0) / count(*) AS positive_rate, sum(t) / count(*) AS mean_truth_all,
       CASE WHEN count(*) FILTER (WHERE t > 0) > 0 THEN sum(t) / count(*) FILTER (WHERE t > 0) END
         AS mean_truth_positive,
       max(t) AS max_truth
FROM pe GROUP BY split"""


_ITEM_SIM = """
inrm AS (SELECT product_id, sqrt(sum(weight * weight)) AS n FROM edges GROUP BY product_id),
idot AS (SELECT a.product_id AS p, b.product_id AS q, sum(a.weight * b.weight) AS d
         FROM edges a JOIN edges b ON a.household_id = b.household_id AND a.product_id <> b.product_id
         GROUP BY 1, 2),
isim AS (SELECT * FROM (
           SELECT p AS product_id, q AS neighbor_id, round(d / (x.n * y.n), 12) AS similarity,
                  row_number() OVER (PARTITION BY p ORDER BY round(d / (x.n * y.n), 12) DESC, q) AS rank
           FROM idot JOIN inrm x ON x.product_id = p JOIN inrm y ON y.product_id = q
           WHERE d / (x.n * y.n) > 0) WHERE rank <= 100)
"""

ITEM_SIMILARITY = f"WITH {_BASE}, {_ITEM_SIM} SELECT * FROM isim"

ITEM_KNN = f"""WITH {_BASE}, {_ITEM_SIM},
sc AS (SELECT e.household_id, s.neighbor_id AS product_id, sum(e.weight * s.similarity) AS score
       FROM edges e JOIN isim s USING (product_id) GROUP BY 1, 2)
SELECT * FROM (SELECT household_id, product_id, score,
    row_number() OVER (PARTITION BY household_id ORDER BY round(score, 9) DESC, product_id) AS rank
  FROM sc WHERE score > 0 AND NOT EXISTS (SELECT 1 FROM edges e
        WHERE e.household_id = sc.household_id AND e.product_id = sc.product_id))
WHERE rank <= 10"""

_PIF = """
pb AS (SELECT household_id, week, basket_id,
              dense_rank() OVER (PARTITION BY household_id ORDER BY week DESC, basket_id DESC) - 1 AS ago
       FROM (SELECT DISTINCT household_id, week, basket_id FROM train)),
pif AS (SELECT t.household_id, t.product_id, sum(t.quantity * pow(0.95, pb.ago)) AS pif
        FROM train t JOIN pb USING (household_id, week, basket_id) GROUP BY 1, 2)
"""

TIFU_KNN = f"""WITH {_BASE}, {_PIF},
unrm AS (SELECT household_id, sqrt(sum(pif * pif)) AS n FROM pif GROUP BY 1),
udot AS (SELECT a.household_id AS u, b.household_id AS v, sum(a.pif * b.pif) AS d
         FROM pif a JOIN pif b ON a.product_id = b.product_id AND a.household_id <> b.household_id
         GROUP BY 1, 2),
ucos AS (SELECT u, v, round(d / (x.n * y.n), 12) AS c FROM udot
         JOIN unrm x ON x.household_id = u JOIN unrm y ON y.household_id = v),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY u ORDER BY c DESC, v) AS r
                      FROM ucos WHERE c > 0) WHERE r <= 100),
ws AS (SELECT u, sum(c) AS w FROM nb GROUP BY u),
borrowed AS (SELECT nb.u AS household_id, p.product_id, sum(nb.c * p.pif) AS num
             FROM nb JOIN pif p ON p.household_id = nb.v GROUP BY 1, 2),
sc AS (SELECT household_id, product_id, sum(part) AS score FROM (
         SELECT household_id, product_id, 0.7 * pif AS part FROM pif
         UNION ALL SELECT b.household_id, b.product_id, 0.3 * b.num / ws.w
         FROM borrowed b JOIN ws ON ws.u = b.household_id) GROUP BY 1, 2)
SELECT * FROM (SELECT household_id, product_id, score,
    row_number() OVER (PARTITION BY household_id ORDER BY round(score, 9) DESC, product_id) AS rank
  FROM sc WHERE score > 0) WHERE rank <= 10"""

UPCF = f"""WITH {_BASE},
items AS (SELECT DISTINCT household_id, product_id FROM train),
nu AS (SELECT household_id, count(*) AS n FROM items GROUP BY 1),
lastb AS (SELECT household_id, week, basket_id FROM (
            SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY week DESC, basket_id DESC) AS r
            FROM (SELECT DISTINCT household_id, week, basket_id FROM train)) WHERE r = 1),
pop AS (SELECT DISTINCT t.household_id, t.product_id FROM train t JOIN lastb USING (household_id, week, basket_id)),
common AS (SELECT a.household_id AS u, b.household_id AS v, count(*) AS c
           FROM items a JOIN items b ON a.product_id = b.product_id GROUP BY 1, 2),
usim AS (SELECT u, v, c / (pow(x.n, 0.25) * pow(y.n, 0.75)) AS s FROM common
         JOIN nu x ON x.household_id = u JOIN nu y ON y.household_id = v),
sc AS (SELECT usim.u AS household_id, pop.product_id, sum(usim.s) AS score
       FROM usim JOIN pop ON pop.household_id = usim.v GROUP BY 1, 2)
SELECT * FROM (SELECT household_id, product_id, score,
    row_number() OVER (PARTITION BY household_id ORDER BY round(score, 9) DESC, product_id) AS rank
  FROM sc WHERE score > 0) WHERE rank <= 10"""

CATEGORY_POPULARITY = f"""WITH {_BASE},
cats AS (SELECT DISTINCT product_id, coalesce(product_category, 'unknown') AS category FROM catalog),
pop AS (SELECT e.product_id, sum(e.weight) AS popularity,
               coalesce(any_value(c.category), 'unknown') AS category
        FROM edges e LEFT JOIN cats c USING (product_id) GROUP BY e.product_id),
uc AS (SELECT t.household_id, coalesce(c.category, 'unknown') AS category, count(*) AS n
       FROM train t LEFT JOIN cats c USING (product_id) GROUP BY 1, 2),
prim AS (SELECT u.household_id, p.product_id, p.popularity * u.n AS score, 'category' AS source
         FROM uc u JOIN pop p ON p.category = u.category
         WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.household_id = u.household_id
                           AND e.product_id = p.product_id)),
minp AS (SELECT coalesce(min(score), 1) AS m FROM prim WHERE score > 0),
fallback AS (SELECT * FROM (
  SELECT u.household_id, p.product_id, p.popularity * (SELECT m FROM minp) * 1e-6 AS score,
         'global_fallback' AS source,
         row_number() OVER (PARTITION BY u.household_id ORDER BY p.popularity DESC, p.product_id) AS r
  FROM (SELECT DISTINCT household_id FROM edges) u, pop p
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.household_id = u.household_id
                    AND e.product_id = p.product_id)
    AND NOT EXISTS (SELECT 1 FROM prim x WHERE x.household_id = u.household_id
                    AND x.product_id = p.product_id)) WHERE r <= 10),
have AS (SELECT household_id, count(*) AS n FROM prim GROUP BY 1),
allc AS (SELECT household_id, product_id, score, source FROM prim
         UNION ALL SELECT f.household_id, product_id, score, source
         FROM fallback f LEFT JOIN have h USING (household_id) WHERE r + coalesce(h.n, 0) <= 10)
SELECT household_id, product_id, score, rank, source FROM (
  SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY round(score, 9) DESC, product_id) AS rank
  FROM allc) WHERE rank <= 10"""


# Test exposures: the 30 latest prior lines with product metadata and the prior count.
RECENT_HISTORY = f"""WITH {_COUPON_BASE},
h AS (SELECT e.event_id, l.product_id, l.transaction_timestamp, l.quantity,
             row_number() OVER (PARTITION BY e.event_id ORDER BY l.transaction_timestamp DESC,
                                l.basket_id DESC, l.product_id DESC) AS position,
             count(*) OVER (PARTITION BY e.event_id) AS prior_lines
      FROM events e JOIN clean l ON l.household_id = e.household_id AND l.transaction_timestamp < e.start
      WHERE e.split = 'test')
SELECT h.event_id, h.position::INTEGER AS position, h.product_id, h.transaction_timestamp, h.quantity,
       c.department, c.product_category, h.prior_lines
FROM h LEFT JOIN catalog c USING (product_id) WHERE h.position <= 30"""

# Weighted-ranker rows with the first three reasons that apply.
RECOMMENDATION_REASONS = f"""WITH {_COUPON_BASE}
SELECT w.event_id, w.product_id, w.rank::INTEGER AS rank,
       array_to_string(list_slice(list_filter([
         CASE WHEN coalesce(d.history_rows, 0) > 0 THEN 'Bought before' END,
         CASE WHEN r.cadence_signal >= 0.5 THEN 'Due for repurchase' END,
         CASE WHEN r.global_signal >= 0.7 THEN 'Popular coupon item' END,
         'Eligible coupon product'], lambda x: x IS NOT NULL), 1, 3), '; ') AS reasons
FROM wr w JOIN rsig r USING (event_id, product_id)
LEFT JOIN cad d USING (event_id, product_id)"""

_PORTFOLIOS = """
prow AS (SELECT w.event_id, w.product_id, w.score, w.rank, e.household_id, e.start::DATE AS start_date,
                c.n, r.repeat_signal, r.cadence_signal
         FROM wr w JOIN events e USING (event_id) JOIN rsig r USING (event_id, product_id)
         JOIN capped c USING (event_id, product_id) WHERE e.split = 'test'),
pfirst AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY household_id, start_date, product_id
             ORDER BY round(score, 9) DESC, (n > 0) DESC, repeat_signal DESC, cadence_signal DESC, rank,
                      event_id) AS f FROM prow) WHERE f = 1),
port AS (SELECT * FROM (SELECT household_id, start_date, product_id, event_id, score,
           row_number() OVER (PARTITION BY household_id, start_date ORDER BY round(score, 9) DESC,
             (n > 0) DESC, repeat_signal DESC, cadence_signal DESC, rank, event_id) AS slot
         FROM pfirst) WHERE slot <= 10)
"""

ROLLING_PORTFOLIOS = f"""WITH {_COUPON_BASE}, {_PORTFOLIOS}
SELECT household_id, start_date, slot::INTEGER AS slot, product_id, event_id, score FROM port"""

LATE_EVIDENCE_SUMMARY = f"""WITH {_COUPON_BASE}, {_PORTFOLIOS},
pw AS (SELECT DISTINCT household_id, start_date, start_date::TIMESTAMP AS ws,
              start_date::TIMESTAMP + INTERVAL 5 DAY AS we FROM port),
nohit AS (SELECT * FROM pw WHERE NOT EXISTS (
            SELECT 1 FROM port p JOIN clean l ON l.household_id = p.household_id AND l.product_id = p.product_id
            WHERE p.household_id = pw.household_id AND p.start_date = pw.start_date
              AND l.transaction_timestamp BETWEEN pw.ws AND pw.we)),
flags AS (SELECT n.*,
            EXISTS (SELECT 1 FROM port p JOIN clean l ON l.household_id = p.household_id
                      AND l.product_id = p.product_id
                    WHERE p.household_id = n.household_id AND p.start_date = n.start_date
                      AND l.transaction_timestamp > n.we) AS lp,
            EXISTS (SELECT 1 FROM port p JOIN catalog c1 ON c1.product_id = p.product_id
                    JOIN catalog c2 ON c2.product_category = c1.product_category
                    JOIN clean l ON l.household_id = p.household_id AND l.product_id = c2.product_id
                    WHERE p.household_id = n.household_id AND p.start_date = n.start_date
                      AND l.transaction_timestamp > n.we) AS lc
          FROM nohit n)
SELECT count(*) AS no_hit_portfolios, count(*) FILTER (WHERE lp) AS late_product_count,
       count(*) FILTER (WHERE lc) AS late_category_count,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE lp) / count(*) END AS late_product_share,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE lc) / count(*) END AS late_category_share
FROM flags"""

# Share of the household's prior lines sharing each attribute with the candidate.
CONTENT_AFFINITY = f"""WITH {_COUPON_BASE},
hc AS (SELECT h.event_id, c.department, c.brand, c.product_category, c.product_type
       FROM hist h LEFT JOIN catalog c USING (product_id)),
tot AS (SELECT event_id, count(*) AS n FROM hc GROUP BY event_id),
x AS (SELECT k.event_id, k.product_id, c.department, c.brand, c.product_category, c.product_type
      FROM capped k LEFT JOIN catalog c USING (product_id)),
aff AS (SELECT x.event_id, x.product_id,
  coalesce((SELECT count(*) FROM hc WHERE hc.event_id = x.event_id AND hc.department = x.department)
           / (SELECT n FROM tot WHERE tot.event_id = x.event_id), 0) AS department_affinity,
  coalesce((SELECT count(*) FROM hc WHERE hc.event_id = x.event_id AND hc.brand = x.brand)
           / (SELECT n FROM tot WHERE tot.event_id = x.event_id), 0) AS brand_affinity,
  coalesce((SELECT count(*) FROM hc WHERE hc.event_id = x.event_id AND hc.product_category = x.product_category)
           / (SELECT n FROM tot WHERE tot.event_id = x.event_id), 0) AS category_affinity,
  coalesce((SELECT count(*) FROM hc WHERE hc.event_id = x.event_id AND hc.product_type = x.product_type)
           / (SELECT n FROM tot WHERE tot.event_id = x.event_id), 0) AS type_affinity
  FROM x)
SELECT *, greatest(department_affinity, brand_affinity, category_affinity, type_affinity) AS max_affinity
FROM aff"""

# Coupon families of the event's campaign covering each candidate, best value over coupons.
COUPON_FAMILY = f"""WITH {_COUPON_BASE},
cpd AS (SELECT DISTINCT campaign_id, coupon_upc, product_id FROM coupon_products),
fam AS (SELECT k.event_id, k.product_id,
          (SELECT count(*) FROM cpd s WHERE s.campaign_id = e.campaign_id AND s.coupon_upc = f.coupon_upc) AS size,
          (SELECT count(DISTINCT s.product_id) FROM cpd s WHERE s.campaign_id = e.campaign_id
             AND s.coupon_upc = f.coupon_upc
             AND EXISTS (SELECT 1 FROM hist h WHERE h.event_id = k.event_id AND h.product_id = s.product_id)) AS fb,
          (SELECT count(*) FROM cpd s WHERE s.campaign_id = e.campaign_id AND s.product_id = k.product_id) AS nc,
          (EXISTS (SELECT 1 FROM hist h WHERE h.event_id = k.event_id AND h.product_id = k.product_id))::INTEGER AS own
        FROM capped k JOIN events e USING (event_id)
        JOIN cpd f ON f.campaign_id = e.campaign_id AND f.product_id = k.product_id),
agg AS (SELECT event_id, product_id, max(ln(1 + size)) AS family_size_log, max((fb > 0)::DOUBLE) AS family_bought,
               max(ln(1 + greatest(0, fb - own))) AS family_substitute, max(ln(1 + nc)) AS coupon_count_log
        FROM fam GROUP BY event_id, product_id)
SELECT k.event_id, k.product_id, coalesce(a.family_size_log, 0) AS family_size_log,
       coalesce(a.family_bought, 0) AS family_bought, coalesce(a.family_substitute, 0) AS family_substitute,
       coalesce(a.coupon_count_log, 0) AS coupon_count_log
FROM capped k LEFT JOIN agg a USING (event_id, product_id)"""

# Prior redemptions (deduplicated, dated before the start) counted four ways.
REDEMPTION_FEATURES = f"""WITH {_COUPON_BASE},
red AS (SELECT DISTINCT * FROM redemptions WHERE redemption_date IS NOT NULL),
rprior AS (SELECT e.event_id, r.coupon_upc FROM events e JOIN red r ON r.household_id = e.household_id
          AND r.redemption_date < e.start::DATE),
cover AS (SELECT DISTINCT coupon_upc, product_id FROM coupon_products),
x AS (SELECT k.event_id, k.product_id, e.campaign_id, c.product_category
      FROM capped k JOIN events e USING (event_id) LEFT JOIN catalog c USING (product_id))
SELECT x.event_id, x.product_id,
  ln(1 + (SELECT count(*) FROM rprior p WHERE p.event_id = x.event_id)) AS hh_redemptions_log,
  ln(1 + (SELECT count(*) FROM rprior p WHERE p.event_id = x.event_id AND EXISTS (
           SELECT 1 FROM cover v WHERE v.coupon_upc = p.coupon_upc AND v.product_id = x.product_id))) AS hh_product_log,
  ln(1 + (SELECT count(*) FROM rprior p WHERE p.event_id = x.event_id AND EXISTS (
           SELECT 1 FROM cover v JOIN catalog c2 ON c2.product_id = v.product_id
           WHERE v.coupon_upc = p.coupon_upc AND c2.product_category = x.product_category))) AS hh_category_log,
  ln(1 + (SELECT count(*) FROM rprior p WHERE p.event_id = x.event_id AND EXISTS (
           SELECT 1 FROM coupon_products q WHERE q.campaign_id = x.campaign_id
           AND q.product_id = x.product_id AND q.coupon_upc = p.coupon_upc))) AS hh_coupon_log
FROM x"""

# Product description TF-IDF over unigrams and bigrams.
PRODUCT_TFIDF = r"""WITH prods AS (SELECT DISTINCT * FROM products WHERE product_id IS NOT NULL),
txt AS (SELECT product_id, concat_ws(' ',
          CASE WHEN department = 'UNKNOWN' THEN NULL ELSE department END,
          CASE WHEN product_category = 'UNKNOWN' THEN NULL ELSE product_category END,
          CASE WHEN product_type = 'UNKNOWN' THEN NULL ELSE product_type END,
          CASE WHEN brand = 'UNKNOWN' THEN NULL ELSE brand END,
          CASE WHEN package_size = 'UNKNOWN' THEN NULL ELSE package_size END) AS t FROM prods),
tok AS (SELECT product_id, regexp_extract_all(lower(CASE WHEN trim(t) = '' THEN 'unknown product' ELSE t END),
                                              '[\p{L}\p{Nd}_/&:-]+') AS toks FROM txt),
grams AS (SELECT product_id, unnest(toks) AS term FROM tok
          UNION ALL
          SELECT product_id, unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]))
          FROM tok),
counts AS (SELECT product_id, term, count(*) AS c FROM grams GROUP BY product_id, term),
nd AS (SELECT count(DISTINCT product_id) AS n FROM prods),
st AS (SELECT term, count(*) AS df, sum(c) AS total FROM counts GROUP BY term),
vocab AS (SELECT * FROM st WHERE df >= 2 OR (SELECT n FROM nd) < 50 ORDER BY total DESC, term LIMIT 8192),
w AS (SELECT c.product_id, c.term, c.c * (ln((1 + nd.n) / (1 + v.df)) + 1) AS w
      FROM counts c JOIN vocab v USING (term) CROSS JOIN nd)
SELECT product_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY product_id)) AS weight FROM w"""


_SCORED = """
scored AS (SELECT event_id, product_id, global_signal, discount_signal,
                  0.45 * repeat_signal + 0.25 * cadence_signal + 0.20 * category_signal
                  + 0.10 * global_signal AS score FROM rsig)
"""

# Per-exposure min-max of the weighted score over all candidates (0 for a constant event).
MINMAX_BY_EVENT = f"""WITH {_COUPON_BASE}, {_SCORED}
SELECT event_id, product_id,
       CASE WHEN max(score) OVER w > min(score) OVER w
            THEN (score - min(score) OVER w) / (max(score) OVER w - min(score) OVER w) ELSE 0 END AS norm_score
FROM scored WINDOW w AS (PARTITION BY event_id)"""

_RANK_FUSION = """
rpos AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY round(score, 9) DESC, product_id) AS rh,
                row_number() OVER (PARTITION BY event_id ORDER BY round(global_signal, 9) DESC, product_id) AS rg
         FROM scored),
rfused AS (SELECT event_id, product_id, 0.5 / (60 + rh) + 0.5 / (60 + rg) AS fused FROM rpos),
rf AS (SELECT * FROM (SELECT event_id, product_id, fused,
         row_number() OVER (PARTITION BY event_id ORDER BY round(fused, 9) DESC, product_id) AS rank
       FROM rfused) WHERE rank <= 20)
"""

RANK_FUSION = f"""WITH {_COUPON_BASE}, {_SCORED}, {_RANK_FUSION}
SELECT event_id, product_id, fused, rank::INTEGER AS rank FROM rf"""

# Weighted-ranker head of 8, then the fusion list, then the rest of the weighted list.
TAIL_FUSION = f"""WITH {_COUPON_BASE}, {_SCORED}, {_RANK_FUSION},
tiers AS (SELECT event_id, product_id, 0 AS tier, rank AS r0, 'primary_head' AS source FROM wr WHERE rank <= 8
          UNION ALL
          SELECT event_id, product_id, 1, rank, 'secondary_tail' FROM rf
          WHERE event_id IN (SELECT event_id FROM wr)
          UNION ALL
          SELECT event_id, product_id, 2, rank, 'primary_backfill' FROM wr WHERE rank > 8),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id, product_id ORDER BY tier, r0) AS f
                          FROM tiers) WHERE f = 1),
fused AS (SELECT event_id, product_id, source,
                 row_number() OVER (PARTITION BY event_id ORDER BY tier, r0) AS rank FROM firsts)
SELECT event_id, product_id, rank::INTEGER AS rank, source FROM fused WHERE rank <= 20"""

INTRA_LIST_DIVERSITY = f"""WITH {_COUPON_BASE},
top AS (SELECT w.event_id, coalesce(c.product_category, 'UNKNOWN') AS cat
        FROM wr w LEFT JOIN catalog c USING (product_id) WHERE w.rank <= 10),
cc AS (SELECT event_id, cat, count(*) AS c FROM top GROUP BY event_id, cat),
pe AS (SELECT event_id, sum(c) AS n, sum(c * (c - 1)) AS same FROM cc GROUP BY event_id)
SELECT e.split, avg(CASE WHEN n < 2 THEN 0.0 ELSE 1 - same / (n * (n - 1)) END) AS ild
FROM pe JOIN events e USING (event_id) GROUP BY e.split"""

EVENT_NOVELTY = f"""WITH {_COUPON_BASE},
top AS (SELECT w.event_id, w.product_id, e.split FROM wr w JOIN events e USING (event_id) WHERE w.rank <= 10),
ne AS (SELECT split, count(DISTINCT event_id) AS ne FROM top GROUP BY split),
ni AS (SELECT split, product_id, count(DISTINCT event_id) AS ni FROM top GROUP BY split, product_id),
pe AS (SELECT t.split, t.event_id, avg(-log2(greatest(ni.ni / ne.ne, 1e-9))) AS nov
       FROM top t JOIN ni USING (split, product_id) JOIN ne USING (split) GROUP BY t.split, t.event_id)
SELECT split, avg(nov) AS novelty FROM pe GROUP BY split"""

EVENT_UTILITY = f"""WITH {_COUPON_BASE},
top AS (SELECT event_id, product_id FROM wr WHERE rank <= 10),
pe AS (SELECT t.event_id, count(v.product_id) AS hits, sum(coalesce(r.discount_signal, 0)) AS cost
       FROM top t LEFT JOIN truth_ev v USING (event_id, product_id)
       LEFT JOIN rsig r USING (event_id, product_id) GROUP BY t.event_id)
SELECT e.split, l.lam, avg(pe.hits - l.lam * pe.cost) AS utility
FROM pe JOIN events e USING (event_id) CROSS JOIN (SELECT unnest([0.0, 0.5, 1.0]) AS lam) l
GROUP BY e.split, l.lam"""

_COHORT = """
coh AS (SELECT m.household_id, m.campaign_id, c.start_date, count(DISTINCT l.basket_id) AS prior_baskets
        FROM (SELECT DISTINCT household_id, campaign_id FROM campaign_members) m
        JOIN campaign_info c USING (campaign_id)
        JOIN clean l ON l.household_id = m.household_id AND l.transaction_timestamp < c.start_date::TIMESTAMP
        WHERE c.start_date >= DATE '2017-03-01'
        GROUP BY m.household_id, m.campaign_id, c.start_date
        HAVING count(DISTINCT l.basket_id) BETWEEN 10 AND 35)
"""

EVENT_COHORT = f"""WITH {_BASE}, {_COHORT}
SELECT household_id, campaign_id, start_date, prior_baskets,
       row_number() OVER (ORDER BY prior_baskets, start_date, household_id, campaign_id) AS ordinal
FROM coh"""

# Cohort exposures: top 5 past products by cadence, with eligibility and the first in-window purchase.
TIME_PRODUCT_PAIRS = f"""WITH {_BASE}, {_COHORT},
hh AS (SELECT c.household_id, c.campaign_id, c.start_date::TIMESTAMP AS start, l.product_id,
              l.transaction_timestamp AS ts
       FROM coh c JOIN clean l ON l.household_id = c.household_id
        AND l.transaction_timestamp < c.start_date::TIMESTAMP),
g AS (SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY household_id, campaign_id, product_id
                                                         ORDER BY ts))) / 1e6 / 86400.0 AS gap FROM hh),
cd AS (SELECT household_id, campaign_id, product_id, count(*) AS n, max(ts) AS last, any_value(start) AS start,
              median(gap) AS med FROM g GROUP BY household_id, campaign_id, product_id),
cadv AS (SELECT household_id, campaign_id, product_id, start,
                CASE WHEN n >= 2 AND med > 0
                       THEN exp(-abs((epoch_us(start) - epoch_us(last)) / 1e6 / 86400.0 - med) / greatest(med, 7))
                     WHEN n = 1 THEN 0.5 * exp(-((epoch_us(start) - epoch_us(last)) / 1e6 / 86400.0) / 45)
                     ELSE 0 END AS cadence FROM cd),
top5 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY household_id, campaign_id
                                                      ORDER BY round(cadence, 9) DESC, product_id) AS rank
                        FROM cadv) WHERE rank <= 5)
SELECT t.household_id, t.campaign_id, t.rank::INTEGER AS rank, t.product_id, t.cadence,
       t.start + INTERVAL 5 DAY AS predicted_time,
       EXISTS (SELECT 1 FROM coupon_products k WHERE k.campaign_id = t.campaign_id
               AND k.product_id = t.product_id) AS eligible,
       (SELECT min(l.transaction_timestamp) FROM clean l WHERE l.household_id = t.household_id
         AND l.product_id = t.product_id
         AND l.transaction_timestamp BETWEEN t.start AND t.start + INTERVAL 5 DAY) AS observed_time
FROM top5 t"""


_SPLIT = "CASE WHEN week <= 40 THEN 'train' WHEN week <= 46 THEN 'valid' ELSE 'test' END"

TRANSACTION_AUDIT = f"""WITH {_BASE},
fp AS (SELECT product_id FROM train GROUP BY product_id HAVING count(*) >= 2
       ORDER BY count(*) DESC, product_id LIMIT 10000)
SELECT 'raw_rows' AS metric, (SELECT count(*) FROM basket_lines) AS value
UNION ALL SELECT 'nonpositive_quantity', (SELECT count(*) FROM basket_lines WHERE quantity <= 0)
UNION ALL SELECT 'negative_sales', (SELECT count(*) FROM basket_lines WHERE sales_value < 0)
UNION ALL SELECT 'invalid_week', (SELECT count(*) FROM basket_lines WHERE week IS NULL OR week NOT BETWEEN 1 AND 53)
UNION ALL SELECT 'exact_duplicates',
  (SELECT count(*) FROM basket_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM basket_lines))
UNION ALL SELECT 'repeated_basket_product', (SELECT count(*) FROM basket_lines)
  - (SELECT count(*) FROM (SELECT DISTINCT household_id, basket_id, product_id FROM basket_lines))
UNION ALL SELECT 'clean_rows', (SELECT count(*) FROM clean)
UNION ALL SELECT 'catalog_rows', (SELECT count(*) FROM clean WHERE product_id IN (SELECT product_id FROM fp))"""

SPLIT_AUDIT = f"""WITH {_BASE},
per AS (SELECT {_SPLIT} AS split, count(*) AS rows, min(week)::INTEGER AS min_week,
               max(week)::INTEGER AS max_week FROM clean GROUP BY 1),
seq AS (SELECT *, lag(max_week) OVER (ORDER BY CASE split WHEN 'train' THEN 1 WHEN 'valid' THEN 2 ELSE 3 END)
                  AS prev_max FROM per),
o AS (SELECT bool_and(coalesce(prev_max < min_week, true) AND min_week <= max_week) AS ordered FROM seq)
SELECT per.split, per.rows, per.min_week, per.max_week, o.ordered FROM per, o"""

REFERENTIAL_INTEGRITY = f"""WITH {_BASE},
sp AS (SELECT household_id, {_SPLIT} AS split FROM clean),
known AS (SELECT product_id FROM products WHERE product_id IS NOT NULL)
SELECT 'line_products_missing' AS metric,
       (SELECT count(DISTINCT product_id) FROM clean WHERE product_id NOT IN (SELECT product_id FROM known)) AS value
UNION ALL SELECT 'coupon_products_missing', (SELECT count(DISTINCT product_id) FROM coupon_products
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM known))
UNION ALL SELECT 'redeemed_coupons_missing', (SELECT count(DISTINCT coupon_upc) FROM redemptions
  WHERE coupon_upc NOT IN (SELECT coupon_upc FROM coupon_products WHERE coupon_upc IS NOT NULL))
UNION ALL SELECT 'valid_households_no_train', (SELECT count(DISTINCT household_id) FROM sp WHERE split = 'valid'
  AND household_id NOT IN (SELECT household_id FROM sp WHERE split = 'train'))
UNION ALL SELECT 'test_households_no_train', (SELECT count(DISTINCT household_id) FROM sp WHERE split = 'test'
  AND household_id NOT IN (SELECT household_id FROM sp WHERE split = 'train'))"""

CLEAN_CATALOG = """WITH cnt AS (SELECT count(*) AS raw_rows, count(*) FILTER (WHERE product_id IS NULL) AS invalid_rows
             FROM products),
cl AS (SELECT DISTINCT * FROM products WHERE product_id IS NOT NULL),
cc AS (SELECT count(*) AS clean_rows FROM cl)
SELECT cl.*, cnt.raw_rows, cnt.invalid_rows, cnt.raw_rows - cnt.invalid_rows - cc.clean_rows AS duplicate_rows,
       cc.clean_rows
FROM cl, cnt, cc"""

# 70/15/15 over distinct timestamps, with the cut points computed in doubles.
FRACTION_SPLIT = f"""WITH {_BASE},
ts AS (SELECT transaction_timestamp, row_number() OVER (ORDER BY transaction_timestamp) AS pos
       FROM (SELECT DISTINCT transaction_timestamp FROM clean)),
cuts AS (SELECT greatest(1, count(*) * 70 // 100) AS a, greatest(1, count(*) * 85 // 100) AS b FROM ts)
SELECT c.household_id, c.store_id, c.basket_id, c.product_id, c.week, c.transaction_timestamp,
       CASE WHEN t.pos <= cuts.a THEN 'train' WHEN t.pos <= cuts.b THEN 'valid' ELSE 'test' END AS split
FROM clean c JOIN ts t USING (transaction_timestamp) CROSS JOIN cuts"""

RAW_TABLE_LOAD = """
SELECT 'basket_lines' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE household_id IS NULL OR product_id IS NULL OR basket_id IS NULL) AS null_key_rows
FROM basket_lines
UNION ALL SELECT 'products', count(*), count(*) FILTER (WHERE product_id IS NULL) FROM products
UNION ALL SELECT 'households', count(*), count(*) FILTER (WHERE household_id IS NULL) FROM households
UNION ALL SELECT 'store_promotions', count(*), count(*) FILTER (WHERE product_id IS NULL OR store_id IS NULL)
  FROM store_promotions
UNION ALL SELECT 'campaign_info', count(*), count(*) FILTER (WHERE campaign_id IS NULL) FROM campaign_info
UNION ALL SELECT 'coupon_products', count(*),
  count(*) FILTER (WHERE coupon_upc IS NULL OR product_id IS NULL OR campaign_id IS NULL) FROM coupon_products
UNION ALL SELECT 'campaign_members', count(*), count(*) FILTER (WHERE campaign_id IS NULL OR household_id IS NULL)
  FROM campaign_members
UNION ALL SELECT 'redemptions', count(*),
  count(*) FILTER (WHERE household_id IS NULL OR coupon_upc IS NULL OR campaign_id IS NULL) FROM redemptions"""


# Product values: mean train sales, and the discount-cost estimate with its fallbacks.
_VALUES = """
pmean AS (SELECT product_id, avg(sales_value) AS mean_sales_train FROM train GROUP BY product_id),
dcl AS (SELECT t.product_id, c.product_category AS cat,
               abs(retail_disc) + abs(coupon_disc) + abs(coupon_match_disc) AS cost
        FROM train t LEFT JOIN catalog c USING (product_id)),
dpm AS (SELECT product_id, any_value(cat) AS cat, avg(cost) AS pmc FROM dcl GROUP BY product_id),
dcm AS (SELECT cat, avg(cost) AS cmc FROM dcl WHERE cat IS NOT NULL GROUP BY cat),
dce AS (SELECT pm.product_id,
               coalesce(pm.pmc, CASE WHEN pm.cat IS NULL THEN (SELECT avg(cost) FROM dcl) ELSE cm.cmc END, 0)
                 AS discount_cost_estimate
        FROM dpm pm LEFT JOIN dcm cm USING (cat)),
pvals AS (SELECT product_id, a.mean_sales_train, b.discount_cost_estimate
          FROM pmean a FULL JOIN dce b USING (product_id))
"""

BUSINESS_UTILITY = f"""WITH {_BASE}, {_PTF.format(k=10)}, {_EVALPOP}, {_VALUES},
hits AS (SELECT p.household_id,
                coalesce(v.mean_sales_train, 0) - coalesce(v.discount_cost_estimate, 0) AS val
         FROM ptf_10 p JOIN (SELECT DISTINCT household_id, product_id FROM evalpop) t
              USING (household_id, product_id)
         LEFT JOIN pvals v USING (product_id)),
per AS (SELECT household_id, sum(val) AS u FROM hits GROUP BY household_id)
SELECT coalesce(avg(u), 0) AS utility, count(*) AS households FROM per"""

# Portfolios: coupons for slots 1..5 (budget 50 / 10), sales over all ten slots.
COUPON_ALLOCATION = f"""WITH {_COUPON_BASE}, {_PORTFOLIOS}, {_VALUES},
pv AS (SELECT p.household_id, p.start_date, p.slot, coalesce(v.mean_sales_train, 0) AS sales,
              CASE WHEN p.slot <= 5 THEN coalesce(v.discount_cost_estimate, 0) ELSE 0 END AS cost
       FROM port p LEFT JOIN pvals v USING (product_id))
SELECT household_id, start_date, count(*) FILTER (WHERE slot <= 5) AS coupons, sum(sales) AS expected_sales,
       sum(cost) AS discount_cost, sum(sales) - sum(cost) AS net
FROM pv GROUP BY household_id, start_date"""

# Input columns of each raw table, in file order.
_TABLE_COLUMNS = {
    "basket_lines": ["household_id", "basket_id", "product_id", "store_id", "transaction_timestamp", "day",
                     "week", "quantity", "sales_value", "retail_disc", "coupon_disc", "coupon_match_disc"],
    "products": ["product_id", "manufacturer_id", "department", "brand", "product_category", "product_type",
                 "package_size"],
    "households": ["household_id", "age", "income", "home_ownership", "marital_status", "household_size",
                   "household_comp", "kids_count"],
    "store_promotions": ["product_id", "store_id", "week", "display_location", "mailer_location"],
    "campaign_info": ["campaign_id", "campaign_type", "start_date", "end_date"],
    "coupon_products": ["coupon_upc", "product_id", "campaign_id"],
    "campaign_members": ["campaign_id", "household_id"],
    "redemptions": ["household_id", "coupon_upc", "campaign_id", "redemption_date"],
}

MISSING_VALUES = "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in _TABLE_COLUMNS.items() for c in cols) + ") WHERE null_rows > 0"

CONTRACT_VIOLATIONS = f"""WITH {_BASE},
checks AS (
  SELECT 'clean_lines.household_id.nulls' AS check_name, (SELECT count(*) FROM clean WHERE household_id IS NULL) AS violations
  UNION ALL SELECT 'clean_lines.product_id.nulls', (SELECT count(*) FROM clean WHERE product_id IS NULL)
  UNION ALL SELECT 'clean_lines.basket_id.nulls', (SELECT count(*) FROM clean WHERE basket_id IS NULL)
  UNION ALL SELECT 'clean_lines.transaction_timestamp.nulls',
    (SELECT count(*) FROM clean WHERE transaction_timestamp IS NULL)
  UNION ALL SELECT 'clean_lines.week.nulls', (SELECT count(*) FROM clean WHERE week IS NULL)
  UNION ALL SELECT 'product_features.product_id.duplicates',
    (SELECT count(*) - count(DISTINCT product_id) FROM ({PRODUCT_FEATURES}))
  UNION ALL SELECT 'household_features.household_id.duplicates',
    (SELECT count(*) - count(DISTINCT household_id) FROM ({HOUSEHOLD_FEATURES})))
SELECT check_name, violations, violations = 0 AS passed FROM checks"""


# The same lists cut at 50 ranks instead of 10.
_TIFU_50 = "WHERE rank <= 50".join(TIFU_KNN.rsplit("WHERE rank <= 10", 1))
_ITEM_KNN_50 = "WHERE rank <= 50".join(ITEM_KNN.rsplit("WHERE rank <= 10", 1))

RANK_ENSEMBLE = f"""WITH {_BASE}, {_PTF.format(k=50)},
tl AS ({_TIFU_50}),
il AS ({_ITEM_KNN_50}),
parts AS (SELECT household_id, product_id, 0.5 / rank AS part FROM tl
          UNION ALL SELECT household_id, product_id, 0.4 / rank FROM ptf_50
          UNION ALL SELECT household_id, product_id, 0.1 / rank FROM il),
sc AS (SELECT household_id, product_id, sum(part) AS score FROM parts GROUP BY household_id, product_id)
SELECT * FROM (SELECT household_id, product_id, score,
    row_number() OVER (PARTITION BY household_id ORDER BY round(score, 9) DESC, product_id)::INTEGER AS rank
  FROM sc) WHERE rank <= 10"""

# Personal-frequency lists (50 deep) with promotion, coupon, cost and category-first terms.
PROMOTION_RERANK = f"""WITH {_BASE}, {_PTF.format(k=50)}, {_VALUES},
promo AS (SELECT product_id, max(promotion_score) AS promotion FROM ({PROMOTION_FEATURES})
          WHERE week BETWEEN 41 AND 46 GROUP BY product_id),
coup AS (SELECT household_id, product_id, max(coupon_score) AS coupon FROM ({COUPON_FEATURES})
         WHERE week BETWEEN 41 AND 46 GROUP BY household_id, product_id),
rr AS (SELECT p.household_id, p.product_id, p.score, p.rank, coalesce(pr.promotion, 0) AS promotion,
              coalesce(cu.coupon, 0) AS coupon, coalesce(d.discount_cost_estimate, 0) AS cost, c.product_category
       FROM ptf_50 p LEFT JOIN promo pr USING (product_id) LEFT JOIN coup cu USING (household_id, product_id)
       LEFT JOIN dce d USING (product_id) LEFT JOIN catalog c USING (product_id)),
rb AS (SELECT *, (row_number() OVER (PARTITION BY household_id, product_category,
                   CASE WHEN product_category IS NULL THEN product_id END ORDER BY rank) = 1)::DOUBLE AS bonus
       FROM rr),
rf AS (SELECT household_id, product_id, score,
              score + 0.2 * promotion + 0.2 * coupon - 0.1 * cost + 0.05 * bonus AS final_score FROM rb)
SELECT household_id, product_id, final_score, rank FROM (
  SELECT household_id, product_id, final_score,
         row_number() OVER (PARTITION BY household_id ORDER BY round(final_score, 9) DESC, round(score, 9) DESC,
                            product_id)::INTEGER AS rank FROM rf) WHERE rank <= 10"""


# Two-list ensemble of TIFU-kNN and personal frequency at every weight 0, 0.01, ..., 1.
ENSEMBLE_WEIGHT_SEARCH = f"""WITH {_BASE}, {_PTF.format(k=50)}, {_EVALPOP},
tl AS ({_TIFU_50}),
ws AS (SELECT i / 100 AS w FROM range(0, 101) r(i)),
both_lists AS (SELECT coalesce(a.household_id, b.household_id) AS household_id,
                      coalesce(a.product_id, b.product_id) AS product_id, a.rank AS r1, b.rank AS r2
               FROM tl a FULL JOIN ptf_50 b ON a.household_id = b.household_id AND a.product_id = b.product_id),
sc AS (SELECT ws.w, household_id, product_id,
              CASE WHEN ws.w > 0 AND r1 IS NOT NULL THEN ws.w / r1 ELSE 0 END
              + CASE WHEN 1 - ws.w > 0 AND r2 IS NOT NULL THEN (1 - ws.w) / r2 ELSE 0 END AS score
       FROM both_lists, ws WHERE (ws.w > 0 AND r1 IS NOT NULL) OR (1 - ws.w > 0 AND r2 IS NOT NULL)),
lists AS (SELECT * FROM (SELECT w, household_id, product_id,
            row_number() OVER (PARTITION BY w, household_id ORDER BY round(score, 9) DESC, product_id) AS rank
          FROM sc) WHERE rank <= 20),
kk AS (SELECT unnest([10, 20]) AS k),
hitsk AS (SELECT l.w, l.household_id, kk.k, count(DISTINCT l.product_id) AS hits,
                 sum(1 / log2(l.rank + 1)) AS dcg
          FROM lists l JOIN truth t USING (household_id, product_id) CROSS JOIN kk
          WHERE l.rank <= kk.k GROUP BY l.w, l.household_id, kk.k),
grid AS (SELECT ws.w, s.household_id, s.t, kk.k FROM ws, tsize s, kk),
per AS (SELECT g.w, g.k, coalesce(h.hits, 0) / g.t AS r,
               coalesce(h.dcg, 0) / (SELECT sum(1 / log2(i + 1)) FROM range(1, least(g.t, g.k) + 1) q(i)) AS nd
        FROM grid g LEFT JOIN hitsk h USING (w, household_id, k)),
agg AS (SELECT w, avg(nd) FILTER (WHERE k = 10) AS ndcg_10, avg(r) FILTER (WHERE k = 10) AS recall_10,
               avg(nd) FILTER (WHERE k = 20) AS ndcg_20 FROM per GROUP BY w)
SELECT w, ndcg_10, recall_10, ndcg_20,
       row_number() OVER (ORDER BY round(ndcg_10, 12) DESC, round(recall_10, 12) DESC, round(ndcg_20, 12) DESC,
                          w) = 1 AS chosen
FROM agg"""


def _last_cut(statement: str, old: str, new: str) -> str:
    """``statement`` with its final ``old`` list cut replaced by ``new``."""
    return new.join(statement.rsplit(old, 1))


# Every next-basket model cut at 20 ranks (category popularity also fills 20 deep).
_POP_20 = _last_cut(POPULARITY, "WHERE rank <= 10", "WHERE rank <= 20")
_CATPOP_20 = _last_cut(_last_cut(CATEGORY_POPULARITY, "WHERE rank <= 10", "WHERE rank <= 20"),
                       "WHERE r <= 10", "WHERE r <= 20").replace("coalesce(h.n, 0) <= 10", "coalesce(h.n, 0) <= 20")
_ITEM_KNN_20 = _last_cut(ITEM_KNN, "WHERE rank <= 10", "WHERE rank <= 20")
_TIFU_20 = _last_cut(TIFU_KNN, "WHERE rank <= 10", "WHERE rank <= 20")
_UPCF_20 = _last_cut(UPCF, "WHERE rank <= 10", "WHERE rank <= 20")
_ENSEMBLE_20 = _last_cut(RANK_ENSEMBLE, "WHERE rank <= 10", "WHERE rank <= 20")

MODEL_SCORECARD = f"""WITH {_BASE}, {_PTF.format(k=20)}, {_EVALPOP},
m_pop AS ({_POP_20}), m_cat AS ({_CATPOP_20}), m_item AS ({_ITEM_KNN_20}), m_tifu AS ({_TIFU_20}),
m_upcf AS ({_UPCF_20}), m_ens AS ({_ENSEMBLE_20}),
lists AS (SELECT 'popularity' AS model_name, household_id, product_id, rank FROM m_pop
          UNION ALL SELECT 'category_popularity', household_id, product_id, rank FROM m_cat
          UNION ALL SELECT 'personal_top_frequency', household_id, product_id, rank FROM ptf_20
          UNION ALL SELECT 'item_knn', household_id, product_id, rank FROM m_item
          UNION ALL SELECT 'tifu_knn', household_id, product_id, rank FROM m_tifu
          UNION ALL SELECT 'upcf', household_id, product_id, rank FROM m_upcf
          UNION ALL SELECT 'rank_ensemble', household_id, product_id, rank FROM m_ens),
kk AS (SELECT unnest([10, 20]) AS k),
hitsk AS (SELECT l.model_name, l.household_id, kk.k, count(DISTINCT l.product_id) AS hits,
                 sum(1 / log2(l.rank + 1)) AS dcg
          FROM lists l JOIN truth t USING (household_id, product_id) CROSS JOIN kk
          WHERE l.rank <= kk.k GROUP BY l.model_name, l.household_id, kk.k),
grid AS (SELECT m.model_name, s.household_id, s.t, kk.k
         FROM (SELECT DISTINCT model_name FROM lists) m, tsize s, kk),
per AS (SELECT g.model_name, g.k, coalesce(h.hits, 0) / g.t AS r,
               coalesce(h.dcg, 0) / (SELECT sum(1 / log2(i + 1)) FROM range(1, least(g.t, g.k) + 1) q(i)) AS nd
        FROM grid g LEFT JOIN hitsk h USING (model_name, household_id, k)),
acc AS (SELECT model_name, avg(r) FILTER (WHERE k = 10) AS recall_10, avg(nd) FILTER (WHERE k = 10) AS ndcg_10,
               avg(r) FILTER (WHERE k = 20) AS recall_20, avg(nd) FILTER (WHERE k = 20) AS ndcg_20
        FROM per GROUP BY model_name),
cov AS (SELECT model_name, count(DISTINCT product_id) FILTER (WHERE product_id IN (SELECT product_id FROM train))::DOUBLE
                 / (SELECT count(DISTINCT product_id) FROM train) AS coverage_20
        FROM lists GROUP BY model_name),
dv AS (SELECT model_name, avg(d) AS diversity_20 FROM (
         SELECT l.model_name, l.household_id, count(DISTINCT c.product_category) / count(*) AS d
         FROM lists l LEFT JOIN catalog c USING (product_id) GROUP BY l.model_name, l.household_id)
       GROUP BY model_name),
sh AS (SELECT product_id, count(*) / (SELECT count(*) FROM train) AS s FROM train GROUP BY product_id),
nov AS (SELECT model_name, avg(-log2(coalesce(sh.s, 1.0 / (SELECT count(DISTINCT product_id) FROM train))))
                 AS novelty_20
        FROM lists l LEFT JOIN sh USING (product_id) GROUP BY model_name)
SELECT * FROM acc JOIN cov USING (model_name) JOIN dv USING (model_name) JOIN nov USING (model_name)"""


_LATE = """
pw AS (SELECT p.*, start_date::TIMESTAMP AS ws, start_date::TIMESTAMP + INTERVAL 5 DAY AS we, c.product_category
       FROM port p LEFT JOIN catalog c USING (product_id)),
later AS (SELECT w.household_id, w.start_date, w.slot, w.product_id, w.we, w.product_category,
                 l.product_id AS bought, l.transaction_timestamp AS bought_at, c.product_category AS bought_category,
                 EXISTS (SELECT 1 FROM port p WHERE p.household_id = w.household_id
                           AND p.start_date = w.start_date AND p.product_id = l.product_id) AS listed
          FROM pw w JOIN clean l ON l.household_id = w.household_id AND l.transaction_timestamp > w.we
          LEFT JOIN catalog c ON c.product_id = l.product_id),
kinds AS (SELECT *, 'product' AS kind, product_id::VARCHAR AS part FROM later WHERE bought = product_id
          UNION ALL SELECT *, 'category', product_category FROM later WHERE bought_category = product_category
          UNION ALL SELECT *, 'category_only', product_category FROM later
          WHERE bought_category = product_category AND NOT listed),
late AS (SELECT household_id, start_date, kind, slot, product_id, bought AS purchased_product_id, bought_at AS purchased_at,
                (epoch_us(bought_at) - epoch_us(we)) / 1e6 / 86400.0 AS days_late,
                NOT EXISTS (SELECT 1 FROM pw JOIN clean l ON l.household_id = pw.household_id
                              AND l.product_id = pw.product_id AND l.transaction_timestamp BETWEEN pw.ws AND pw.we
                            WHERE pw.household_id = k.household_id AND pw.start_date = k.start_date) AS no_hit
         FROM (SELECT *, row_number() OVER (PARTITION BY household_id, start_date, kind, part
                                            ORDER BY slot, bought_at, bought) AS r FROM kinds) k WHERE r = 1)
"""

LATE_EVIDENCE = f"WITH {_COUPON_BASE}, {_PORTFOLIOS}, {_LATE} SELECT * FROM late"

LATE_EVIDENCE_EXAMPLES = f"""WITH {_COUPON_BASE}, {_PORTFOLIOS}, {_LATE},
cases AS (SELECT household_id, start_date, kind, count(*) AS cases FROM late WHERE no_hit GROUP BY ALL),
a AS (SELECT *, row_number() OVER (ORDER BY cases DESC, start_date, household_id) AS position
      FROM cases WHERE kind = 'product'),
b AS (SELECT *, row_number() OVER (ORDER BY cases DESC, start_date, household_id) AS position FROM cases
      WHERE kind = 'category_only'
        AND (household_id, start_date) NOT IN (SELECT (household_id, start_date) FROM a WHERE position <= 3)),
c AS (SELECT *, row_number() OVER (ORDER BY cases DESC, start_date, household_id)
                + (SELECT count(*) FROM b WHERE position <= 3) AS position FROM cases
      WHERE kind = 'category'
        AND (household_id, start_date) NOT IN (SELECT (household_id, start_date) FROM a WHERE position <= 3)
        AND (household_id, start_date) NOT IN (SELECT (household_id, start_date) FROM b WHERE position <= 3))
SELECT 'late_product' AS evidence, * FROM a WHERE position <= 3
UNION ALL SELECT 'late_category', * FROM b WHERE position <= 3
UNION ALL SELECT 'late_category', * FROM c WHERE position <= 3"""

_TERMS = """
listed AS (SELECT w.event_id, w.product_id, w.rank, e.split, e.campaign_id, w.score, r.global_signal, r.discount_signal,
                  coalesce(c.product_category, 'UNKNOWN') AS cat
           FROM wr w JOIN events e USING (event_id) JOIN rsig r USING (event_id, product_id)
           LEFT JOIN catalog c USING (product_id)),
terms AS (SELECT event_id, product_id, rank, split, true AS coupon_flag, discount_signal,
            coalesce((score - min(score) OVER e) / nullif(max(score) OVER e - min(score) OVER e, 0), 0.5) AS base,
            coalesce((global_signal - min(global_signal) OVER e)
                     / nullif(max(global_signal) OVER e - min(global_signal) OVER e, 0), 0.5) AS popularity,
            1.0::DOUBLE AS coupon,
            coalesce(abs(discount_signal) / nullif((SELECT max(abs(p.discount_signal)) FROM psig p
                                                    WHERE p.campaign_id = listed.campaign_id), 0), 0) AS discount,
            1 - count(*) OVER (PARTITION BY event_id, cat) / count(*) OVER e AS variety
          FROM listed WINDOW e AS (PARTITION BY event_id))
"""

RECOMMENDATION_PROFILE = f"""WITH {_COUPON_BASE}, {_TERMS},
long AS (UNPIVOT terms ON discount_signal, base, popularity, coupon, discount, variety INTO NAME term VALUE v),
counts AS (SELECT split, count(DISTINCT event_id) AS events,
                  count(DISTINCT event_id) FILTER (WHERE t.product_id IS NOT NULL) AS hit_events
           FROM terms LEFT JOIN truth_ev t USING (event_id, product_id) GROUP BY split)
SELECT split, term, coupon_flag, any_value(events) AS events, any_value(hit_events) AS hit_events,
       count(*) AS row_count, avg(v) AS mean, stddev_samp(v) AS deviation, min(v) AS lowest,
       quantile_cont(v, 0.25) AS quartile_1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS quartile_3,
       max(v) AS highest
FROM long JOIN counts USING (split) GROUP BY split, term, coupon_flag"""

RERANK_ABLATION = f"""WITH {_COUPON_BASE}, {_TERMS},
settings(setting, beta, gamma, lam, rho) AS (VALUES (1, 0.0, 0.0, 0.0, 0.0), (2, 0.1, 0.0, 0.0, 0.0),
  (3, 0.0, 0.1, 0.0, 0.0), (4, 0.0, 0.0, 0.5, 0.0), (5, 0.0, 0.0, 0.0, 0.1), (6, 0.1, 0.1, 0.5, 0.1),
  (7, 0.0, 0.0, 0.05, 0.0), (8, 0.0, 0.0, 0.1, 0.0), (9, 0.0, 0.0, 0.2, 0.0), (10, 0.0, 0.0, 1.0, 0.0),
  (11, 0.0, 0.0, 1.5, 0.0), (12, 0.0, 0.0, 2.0, 0.0)),
again AS (SELECT s.setting, t.event_id, t.discount, v.product_id IS NOT NULL AS hit,
                 row_number() OVER (PARTITION BY s.setting, t.event_id ORDER BY round(t.base + s.beta * t.popularity
                   + s.gamma * t.coupon - s.lam * t.discount + s.rho * t.variety, 9) DESC, t.rank) AS r
          FROM terms t CROSS JOIN settings s LEFT JOIN truth_ev v USING (event_id, product_id) WHERE t.split = 'test'),
sizes AS (SELECT event_id, count(*) AS t FROM truth_ev GROUP BY event_id),
pe AS (SELECT setting, event_id, any_value(t) AS t, count(*) FILTER (WHERE hit AND r <= 10) AS h10,
              count(*) FILTER (WHERE hit AND r <= 20) AS h20,
              coalesce(sum(1 / log2(r + 1)) FILTER (WHERE hit AND r <= 10), 0) AS d10,
              coalesce(sum(1 / log2(r + 1)) FILTER (WHERE hit AND r <= 20), 0) AS d20,
              sum(discount) FILTER (WHERE r <= 10) AS cost
       FROM again JOIN sizes USING (event_id) GROUP BY setting, event_id),
ideal AS (SELECT n, (SELECT sum(1 / log2(i + 1)) FROM range(1, n + 1) q(i)) AS d FROM range(1, 21) x(n))
SELECT s.setting, s.beta::DOUBLE AS beta, s.gamma::DOUBLE AS gamma, s.lam::DOUBLE AS lam, s.rho::DOUBLE AS rho,
       avg(h10 / t) AS recall_10, avg(d10 / a.d) AS ndcg_10, avg((h10 > 0)::DOUBLE) AS hit_10,
       avg(h10 - 0.5 * cost) AS utility_10, avg(h20 / t) AS recall_20, avg(d20 / b.d) AS ndcg_20
FROM settings s LEFT JOIN pe USING (setting) LEFT JOIN ideal a ON a.n = least(t, 10)
LEFT JOIN ideal b ON b.n = least(t, 20) GROUP BY ALL"""

EVENT_CATEGORY_SIGNALS = f"""WITH {_COUPON_BASE},
named AS (SELECT r.event_id, r.product_id, r.global_signal,
                 coalesce(nullif(trim(c.product_category, E' \\t\\n\\r'), ''), 'UNKNOWN') AS cat
          FROM rsig r LEFT JOIN catalog c USING (product_id)),
per AS (SELECT event_id, cat, count(*) AS n, avg(global_signal) AS m, max(global_signal) AS x FROM named GROUP BY ALL),
placed AS (SELECT *, dense_rank() OVER (PARTITION BY event_id ORDER BY round(m, 9) DESC) AS p,
                  count(*) OVER (PARTITION BY event_id) AS k, sum(n) OVER (PARTITION BY event_id) AS total FROM per)
SELECT event_id, product_id, ln(1 + n) AS size_log, n / total AS share, m AS popularity_mean, x AS popularity_max,
       1 - (p - 1) / greatest(k - 1, 1) AS standing
FROM named JOIN placed USING (event_id, cat)"""

_BLANK = "E' \\t\\n\\r'"
PUBLISHED_COUPON_LISTS = f"""WITH fused_lists AS ({TAIL_FUSION}), {_COUPON_BASE}
SELECT f.event_id, f.rank, e.household_id, e.campaign_id, e.split, e.start::DATE AS start_date, f.product_id,
       CASE WHEN c.product_id IS NULL THEN '' ELSE regexp_replace(
         trim(coalesce(c.brand, 'UNKNOWN'), {_BLANK}) || ' / ' || trim(coalesce(c.product_category, 'UNKNOWN'), {_BLANK})
         || ' / ' || trim(coalesce(c.product_type, ''), {_BLANK}), '( / )+$', '') END AS product_name,
       c.department, f.source, t.observed_purchase_time, t.event_id IS NOT NULL AS bought
FROM fused_lists f JOIN events e USING (event_id) LEFT JOIN catalog c USING (product_id)
LEFT JOIN truth_ev t ON t.event_id = f.event_id AND t.product_id = f.product_id"""

WEEKLY_HISTORY_REFRESH = f"""WITH {_BASE}
SELECT household_id, product_id, count(*) AS line_count, sum(quantity) AS units,
       min(transaction_timestamp) AS first_purchase, max(transaction_timestamp) AS last_purchase,
       (epoch_us(max(transaction_timestamp)) - epoch_us(min(transaction_timestamp))) / 1e6 / 86400.0
         / nullif(count(*) - 1, 0) AS mean_gap_days
FROM clean GROUP BY household_id, product_id"""

LIVE_CAMPAIGN_RESPONSE = f"""WITH {_BASE}
SELECT c.campaign_id, floor((epoch_us(l.transaction_timestamp) - epoch_us(c.start_date::TIMESTAMP)) / 86400e6)::INTEGER
         AS response_day,
       count(DISTINCT l.household_id) AS buyers, count(DISTINCT l.product_id) AS products,
       sum(l.quantity) AS units, sum(l.sales_value) AS sales
FROM clean l JOIN campaign_info c ON l.transaction_timestamp
       BETWEEN c.start_date::TIMESTAMP AND c.start_date::TIMESTAMP + INTERVAL 5 DAY
WHERE EXISTS (SELECT 1 FROM campaign_members m WHERE m.campaign_id = c.campaign_id AND m.household_id = l.household_id)
  AND EXISTS (SELECT 1 FROM coupon_products k WHERE k.campaign_id = c.campaign_id AND k.product_id = l.product_id)
GROUP BY ALL"""


STATEMENTS: dict[str, str] = {
    "weekly_history_refresh": WEEKLY_HISTORY_REFRESH,
    "live_campaign_response": LIVE_CAMPAIGN_RESPONSE,
    "item_similarity": ITEM_SIMILARITY,
    "item_knn": ITEM_KNN,
    "tifu_knn": TIFU_KNN,
    "upcf": UPCF,
    "category_popularity": CATEGORY_POPULARITY,
    "clean_transactions": CLEAN_TRANSACTIONS,
    "week_split": WEEK_SPLIT,
    "interaction_edges": INTERACTION_EDGES,
    "frequent_products": FREQUENT_PRODUCTS,
    "product_features": PRODUCT_FEATURES,
    "household_features": HOUSEHOLD_FEATURES,
    "household_preferences": HOUSEHOLD_PREFERENCES,
    "promotion_features": PROMOTION_FEATURES,
    "redemption_rate": REDEMPTION_RATE,
    "discount_cost": DISCOUNT_COST,
    "campaign_weeks": CAMPAIGN_WEEKS,
    "coupon_features": COUPON_FEATURES,
    "promotion_flags": PROMOTION_FLAGS,
    "personal_top_frequency": PERSONAL_TOP_FREQUENCY,
    "popularity": POPULARITY,
    "decayed_frequency": DECAYED_FREQUENCY,
    "evaluation_population": EVALUATION_POPULATION,
    "recall_at_k": RECALL_AT_K,
    "ndcg_at_k": NDCG_AT_K,
    "catalog_coverage": CATALOG_COVERAGE,
    "novelty": NOVELTY,
    "category_diversity": CATEGORY_DIVERSITY,
    "campaign_events": CAMPAIGN_EVENTS,
    "response_truth": RESPONSE_TRUTH,
    "repurchase_cadence": REPURCHASE_CADENCE,
    "campaign_product_signals": CAMPAIGN_PRODUCT_SIGNALS,
    "event_candidates": EVENT_CANDIDATES,
    "response_signals": RESPONSE_SIGNALS,
    "weighted_ranker": WEIGHTED_RANKER,
    "graded_labels": GRADED_LABELS,
    "event_metrics": EVENT_METRICS,
    "split_drift": SPLIT_DRIFT,
    "minmax_by_event": MINMAX_BY_EVENT,
    "rank_fusion": RANK_FUSION,
    "tail_fusion": TAIL_FUSION,
    "intra_list_diversity": INTRA_LIST_DIVERSITY,
    "event_novelty": EVENT_NOVELTY,
    "event_utility": EVENT_UTILITY,
    "event_cohort": EVENT_COHORT,
    "time_product_pairs": TIME_PRODUCT_PAIRS,
    "transaction_audit": TRANSACTION_AUDIT,
    "split_audit": SPLIT_AUDIT,
    "referential_integrity": REFERENTIAL_INTEGRITY,
    "clean_catalog": CLEAN_CATALOG,
    "fraction_split": FRACTION_SPLIT,
    "raw_table_load": RAW_TABLE_LOAD,
    "business_utility": BUSINESS_UTILITY,
    "missing_values": MISSING_VALUES,
    "contract_violations": CONTRACT_VIOLATIONS,
    "rank_ensemble": RANK_ENSEMBLE,
    "promotion_rerank": PROMOTION_RERANK,
    "ensemble_weight_search": ENSEMBLE_WEIGHT_SEARCH,
    "model_scorecard": MODEL_SCORECARD,
}
