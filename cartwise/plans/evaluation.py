"""Jobs that split the training table in time and measure the popularity ranker.

The popularity ranker orders each snapshot's candidates by catalogue
popularity (ties by item id).  Every metric is computed per snapshot first,
then averaged without weights, so a snapshot with many candidates counts
as much as one with few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import cohorts as K
from cartwise.operators import metrics as M
from cartwise.operators import replay as R
from cartwise.operators import segments as G
from cartwise.operators import splits as S
from cartwise.operators import training as T
from cartwise.operators.joins import dimension_join
from cartwise.operators.ranking import recommend_top_k
from cartwise.plans.carts import TRAINING_CTE
from cartwise.plans.context import Marketplace
from cartwise.sources import workspace as W

POPULARITY = "candidate_popularity"
K_TOP = 10
REPLAY_SAMPLE_SIZE = 200

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), built on the training-table fragments.
# ---------------------------------------------------------------------------

_SPLIT_CTE = TRAINING_CTE + """,
hdr AS (
  SELECT snapshot_id, min(order_timestamp) AS order_timestamp, min(cart_value) AS cart_value,
         min(cart_item_count) AS cart_item_count, count(*) AS n_candidates,
         CAST(sum(label) AS BIGINT) AS n_positives
  FROM training GROUP BY snapshot_id),
cut AS (
  SELECT order_timestamp AS cutoff
  FROM (SELECT order_timestamp, row_number() OVER (ORDER BY order_timestamp) - 1 AS pos FROM hdr)
  WHERE pos = (SELECT floor(count(*) * 0.8) FROM hdr)),
spl AS (
  SELECT h.snapshot_id, h.order_timestamp,
         CASE WHEN h.order_timestamp < c.cutoff THEN 'train' ELSE 'test' END AS split, c.cutoff
  FROM hdr h, cut c),
test AS (SELECT t.* FROM training t JOIN spl s USING (snapshot_id) WHERE s.split = 'test'),
prank AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id
                               ORDER BY candidate_popularity DESC, candidate_item_id) AS rank
  FROM test),
pm0 AS (
  SELECT snapshot_id, count(*) FILTER (WHERE label = 1 AND rank <= 10) AS n_hits,
         sum(label) AS npos,
         coalesce(sum(CAST(candidate_price AS DECIMAL(18, 2)))
                  FILTER (WHERE label = 1 AND rank <= 10), 0) AS hit_revenue,
         min(cart_value) AS cart_value, min(cart_item_count) AS cart_item_count
  FROM prank GROUP BY snapshot_id),
pm AS (
  SELECT snapshot_id, n_hits / 10.0 AS precision_at_k,
         CASE WHEN npos > 0 THEN n_hits / npos ELSE 0.0 END AS recall_at_k,
         CAST(n_hits > 0 AS INTEGER) AS any_hit, CAST(hit_revenue AS DOUBLE) AS hit_revenue,
         CAST(n_hits AS BIGINT) AS n_hits, cart_value, cart_item_count
  FROM pm0)
"""

SPLIT_CTE = _SPLIT_CTE

SNAPSHOT_HEADERS_SQL = "WITH " + _SPLIT_CTE + """
SELECT snapshot_id, order_timestamp, cart_value, cart_item_count, n_candidates, n_positives FROM hdr
"""

SNAPSHOT_TIME_SPLIT_SQL = "WITH " + _SPLIT_CTE + "SELECT * FROM spl"

SPLIT_SUMMARY_SQL = "WITH " + _SPLIT_CTE + """,
side AS (
  SELECT s.split, any_value(s.cutoff) AS cutoff, count(*) AS n_rows,
         count(DISTINCT t.snapshot_id) AS n_snapshots
  FROM training t JOIN spl s USING (snapshot_id) GROUP BY s.split)
SELECT split, cutoff, n_rows, n_snapshots, n_rows / sum(n_rows) OVER () AS row_share,
       n_snapshots / sum(n_snapshots) OVER () AS snapshot_share
FROM side
"""

POPULARITY_RECOMMENDATIONS_SQL = "WITH " + TRAINING_CTE + """,
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_id
                 ORDER BY candidate_popularity DESC, candidate_item_id) AS INTEGER) AS rank
      FROM training)
SELECT snapshot_id, rank, candidate_item_id, candidate_popularity, candidate_price, label
FROM r WHERE rank <= 10
"""

POPULARITY_SNAPSHOT_METRICS_SQL = "WITH " + _SPLIT_CTE + "SELECT * FROM pm"

POPULARITY_EVALUATION_SQL = "WITH " + _SPLIT_CTE + """
SELECT avg(precision_at_k) AS precision_at_10, avg(recall_at_k) AS recall_at_10,
       avg(any_hit) AS acceptance_rate, count(*) AS n_snapshots
FROM pm
"""

POPULARITY_BUSINESS_METRICS_SQL = "WITH " + _SPLIT_CTE + """
SELECT avg(precision_at_k) AS precision_at_10, avg(recall_at_k) AS recall_at_10,
       avg(any_hit) AS acceptance_rate, avg(cart_value + hit_revenue) AS avg_order_value,
       avg(cart_item_count + n_hits) AS avg_items, count(*) AS n_snapshots
FROM pm
"""

_SEGMENT_CTE = _SPLIT_CTE + """,
tv AS (SELECT snapshot_id, cart_value FROM hdr JOIN spl USING (snapshot_id) WHERE split = 'test'),
thr AS (SELECT quantile_cont(cart_value, 0.75) AS threshold FROM tv),
seg AS (
  SELECT tv.snapshot_id, tv.cart_value, thr.threshold,
         CASE WHEN tv.cart_value >= thr.threshold THEN 'High-Value' ELSE 'Casual' END AS segment
  FROM tv, thr)
"""

CART_VALUE_SEGMENTS_SQL = "WITH " + _SEGMENT_CTE + "SELECT * FROM seg"

SEGMENT_POPULARITY_REPORT_SQL = "WITH " + _SEGMENT_CTE + """
SELECT seg.segment, avg(pm.precision_at_k) AS precision_at_10, avg(pm.any_hit) AS acceptance_rate,
       avg(pm.cart_value + pm.hit_revenue) AS avg_order_value, count(*) AS n_snapshots
FROM pm JOIN seg USING (snapshot_id) GROUP BY seg.segment
"""

_COHORT_CTE = _SPLIT_CTE + """,
uo AS (SELECT user_id, count(DISTINCT order_id) AS n FROM food_orders
       WHERE user_id IS NOT NULL GROUP BY user_id),
coh AS (
  SELECT pm.snapshot_id, pm.any_hit,
         CASE WHEN coalesce(uo.n, 0) <= 5 THEN 'Cold-Start' ELSE 'Warm' END AS cohort
  FROM pm JOIN (SELECT DISTINCT snapshot_id, user_id FROM test) tu USING (snapshot_id)
  LEFT JOIN uo ON uo.user_id = tu.user_id)
"""

COLD_START_POPULARITY_REPORT_SQL = "WITH " + _COHORT_CTE + """
SELECT cohort, avg(any_hit) AS baseline_acceptance, count(*) AS n_snapshots
FROM coh GROUP BY cohort
"""

COLD_START_PRIOR_ORDERS_SQL = "WITH " + _SPLIT_CTE + """,
tsnap AS (SELECT DISTINCT snapshot_id, user_id, order_timestamp FROM test),
uo AS (SELECT DISTINCT order_id, user_id, order_timestamp FROM food_orders
       WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL),
pc AS (
  SELECT t.snapshot_id, t.user_id,
         (SELECT count(DISTINCT uo.order_id) FROM uo
           WHERE uo.user_id = t.user_id AND uo.order_timestamp < t.order_timestamp) AS prior_orders
  FROM tsnap t)
SELECT snapshot_id, user_id, CAST(coalesce(prior_orders, 0) AS BIGINT) AS prior_orders,
       CASE WHEN coalesce(prior_orders, 0) <= 5 THEN 'Cold-Start' ELSE 'Warm' END AS cohort
FROM pc
"""

# With a static score, removing an accepted row moves every later row up by
# one, so the j-th bought row (in score order) is accepted in round j exactly
# when its rank minus (j - 1) is within the top 10.
_REPLAY_CTE = _SPLIT_CTE + """,
pos AS (
  SELECT snapshot_id, rank,
         row_number() OVER (PARTITION BY snapshot_id ORDER BY rank) AS j
  FROM prank WHERE label = 1),
acc AS (SELECT snapshot_id, j FROM pos WHERE rank - (j - 1) <= 10 AND j <= 3),
snaps AS (SELECT DISTINCT snapshot_id FROM test),
grid AS (
  SELECT snapshot_id, 1 AS round FROM snaps UNION ALL
  SELECT snapshot_id, 2 AS round FROM snaps UNION ALL
  SELECT snapshot_id, 3 AS round FROM snaps),
rep AS (
  SELECT g.snapshot_id, CAST(g.round AS INTEGER) AS round,
         CAST(count(acc.j) AS BIGINT) AS cumulative_accepts
  FROM grid g LEFT JOIN acc ON acc.snapshot_id = g.snapshot_id AND acc.j <= g.round
  GROUP BY g.snapshot_id, g.round)
"""

POPULARITY_REPLAY_SQL = "WITH " + _REPLAY_CTE + "SELECT * FROM rep"

POPULARITY_REPLAY_SUMMARY_SQL = "WITH " + _REPLAY_CTE + """
SELECT round, avg(cumulative_accepts) AS mean_accepts, count(*) AS n_snapshots
FROM rep GROUP BY round
"""

REPLAY_SNAPSHOT_SAMPLE_SQL = "WITH " + _SPLIT_CTE + """,
ts AS (SELECT snapshot_id,
              (CAST(('0x' || substr(md5('42|replay|' || snapshot_id), 1, 8)) AS BIGINT) + 0.5)
                / 4294967296.0 AS u
       FROM spl WHERE split = 'test'),
chosen AS (SELECT snapshot_id FROM ts ORDER BY u, snapshot_id LIMIT 200)
SELECT snapshot_id, candidate_item_id FROM training
WHERE snapshot_id IN (SELECT snapshot_id FROM chosen)
"""

ORDER_POPULARITY_EVALUATION_SQL = "WITH " + _SPLIT_CTE + """,
oc AS (SELECT bl.item_id, count(*) AS n FROM bl JOIN fo USING (order_id)
       WHERE fo.order_timestamp < (SELECT cutoff FROM cut) GROUP BY bl.item_id),
t2 AS (SELECT test.*, coalesce(oc.n, 0) AS op FROM test
       LEFT JOIN oc ON oc.item_id = test.candidate_item_id),
r2 AS (SELECT *, row_number() OVER (PARTITION BY snapshot_id
                                    ORDER BY op DESC, candidate_item_id) AS rank FROM t2),
m0 AS (
  SELECT snapshot_id, count(*) FILTER (WHERE label = 1 AND rank <= 10) AS n_hits,
         sum(label) AS npos,
         coalesce(sum(CAST(candidate_price AS DECIMAL(18, 2)))
                  FILTER (WHERE label = 1 AND rank <= 10), 0) AS hit_revenue,
         min(cart_value) AS cart_value, min(cart_item_count) AS cart_item_count
  FROM r2 GROUP BY snapshot_id),
both_ AS (
  SELECT 'catalogue_popularity' AS ranker, precision_at_k, recall_at_k, any_hit, hit_revenue,
         n_hits, cart_value, cart_item_count FROM pm
  UNION ALL
  SELECT 'order_popularity', n_hits / 10.0, CASE WHEN npos > 0 THEN n_hits / npos ELSE 0.0 END,
         CAST(n_hits > 0 AS INTEGER), CAST(hit_revenue AS DOUBLE), n_hits, cart_value,
         cart_item_count FROM m0)
SELECT ranker, avg(precision_at_k) AS precision_at_10, avg(recall_at_k) AS recall_at_10,
       avg(any_hit) AS acceptance_rate, avg(cart_value + hit_revenue) AS avg_order_value,
       avg(cart_item_count + n_hits) AS avg_items, count(*) AS n_snapshots
FROM both_ GROUP BY ranker
"""

_PREVIEW_CTE = """
po AS (SELECT DISTINCT order_id, user_id, order_timestamp FROM food_orders
       WHERE order_timestamp IS NOT NULL),
pr AS (SELECT *, row_number() OVER (ORDER BY order_timestamp, order_id) - 1 AS pos FROM po),
pv AS (
  SELECT order_id, user_id, order_timestamp,
         CASE WHEN pos < floor((SELECT count(*) FROM po) * 0.8) THEN 'train' ELSE 'test' END AS split
  FROM pr),
psd AS (SELECT min(order_timestamp) AS split_date FROM pr
        WHERE pos = floor((SELECT count(*) FROM po) * 0.8)),
census AS (
  SELECT count(*) AS test_users, count(*) FILTER (WHERE prior < 3) AS cold_users
  FROM (SELECT u.user_id,
               (SELECT count(DISTINCT t.order_id) FROM pv t
                 WHERE t.split = 'train' AND t.user_id = u.user_id) AS prior
        FROM (SELECT DISTINCT user_id FROM pv WHERE split = 'test' AND user_id IS NOT NULL) u))
"""

ORDER_SPLIT_PREVIEW_SQL = "WITH " + _PREVIEW_CTE + """
SELECT pv.order_id, pv.order_timestamp, pv.split, psd.split_date FROM pv, psd
"""

COLD_START_CENSUS_SQL = "WITH " + _PREVIEW_CTE + """
SELECT test_users, cold_users, cold_users / test_users AS cold_share FROM census
"""

TRAINING_DATA_SUMMARY_SQL = "WITH " + TRAINING_CTE + "," + _PREVIEW_CTE + """
SELECT (SELECT count(*) FROM training) AS n_rows,
       (SELECT count(DISTINCT snapshot_id) FROM training) AS n_snapshots,
       (SELECT CAST(sum(label) AS BIGINT) FROM training) AS n_positive,
       (SELECT sum(label) / count(*) FROM training) AS positive_rate,
       (SELECT split_date FROM psd) AS split_date,
       (SELECT count(*) FROM pv WHERE split = 'train') AS train_orders,
       (SELECT count(*) FROM pv WHERE split = 'test') AS test_orders,
       test_users, cold_users, cold_users / test_users AS cold_share
FROM census
"""


# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------

def popularity_metrics(mk: Marketplace, k: int = K_TOP) -> DataFrame:
    """Per test snapshot metrics of the popularity ranking."""
    return M.snapshot_metrics(mk.rows_by_cart(mk.test_carts), POPULARITY, k)


def snapshot_headers(spark: SparkSession, base: str) -> DataFrame:
    """One row per training snapshot: time, cart value and size, candidates, positives."""
    return Marketplace(spark, base).headers


def snapshot_time_split(spark: SparkSession, base: str) -> DataFrame:
    """Each training snapshot labelled train or test around an 80% cutoff in time."""
    return Marketplace(spark, base).split


def order_split_preview(spark: SparkSession, base: str) -> DataFrame:
    """All timed orders split 80/20 by position in (time, order id)."""
    return Marketplace(spark, base).order_split


def split_summary(spark: SparkSession, base: str) -> DataFrame:
    """Cutoff, rows, snapshots and shares on each side of the snapshot split."""
    mk = Marketplace(spark, base)
    return S.split_summary_from_headers(mk.headers, mk.cutoff)


def popularity_recommendations(spark: SparkSession, base: str, k: int = K_TOP) -> DataFrame:
    """The popularity top k of every training snapshot."""
    mk = Marketplace(spark, base)
    return recommend_top_k(mk.rows_by_cart(mk.training_carts), POPULARITY, k,
                           extra=["candidate_popularity", "candidate_price", "label"])


def popularity_snapshot_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per test snapshot: hits, precision, recall, any hit and hit revenue at 10."""
    return popularity_metrics(Marketplace(spark, base))


def popularity_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Mean precision, recall and acceptance at 10 of the popularity ranker."""
    return M.evaluation_means(popularity_metrics(Marketplace(spark, base)))


def popularity_business_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The popularity ranker's means plus the order-value and basket-size proxies."""
    return M.business_metrics(popularity_metrics(Marketplace(spark, base)))


def cart_value_segments(spark: SparkSession, base: str) -> DataFrame:
    """Each test snapshot labelled High-Value or Casual at the exact 75th percentile."""
    mk = Marketplace(spark, base)
    return G.value_segments(test_headers(mk))


def approx_cart_value_segments(spark: SparkSession, base: str) -> DataFrame:
    """Value segments with a bounded-error 75th percentile (one pass, no exact search)."""
    mk = Marketplace(spark, base)
    return G.value_segments(test_headers(mk), exact=False)


def test_headers(mk: Marketplace) -> DataFrame:
    return mk.test_headers


def segment_popularity_report(spark: SparkSession, base: str) -> DataFrame:
    """Per value segment: the popularity ranker's precision, acceptance and order value."""
    mk = Marketplace(spark, base)
    segs = G.value_segments(test_headers(mk)).select("snapshot_id", "segment")
    return M.segment_metrics(popularity_metrics(mk).join(segs, "snapshot_id"), "segment")


def snapshot_users(mk: Marketplace) -> DataFrame:
    """snapshot_id, order_id, user_id of every test snapshot (one row per snapshot)."""
    return mk.test_carts.select("snapshot_id", "order_id", "user_id")


def cold_start_popularity_report(spark: SparkSession, base: str) -> DataFrame:
    """Popularity acceptance of diners with at most five orders against the rest."""
    mk = Marketplace(spark, base)
    metrics = M.ranking_metrics(mk.rows_by_cart(mk.test_carts), {"popularity": POPULARITY}, keep=("user_id",))
    return K.lifetime_cohorts(metrics, mk.orders).groupBy("cohort").agg(
        F.avg("popularity.any_hit").alias("baseline_acceptance"), F.count(F.lit(1)).alias("n_snapshots"))


def cold_start_prior_orders(spark: SparkSession, base: str) -> DataFrame:
    """Each test snapshot's diner cohort from orders placed strictly before it."""
    mk = Marketplace(spark, base)
    return K.prior_order_cohorts(snapshot_users(mk), mk.orders, since=mk.cutoff).select(
        "snapshot_id", "user_id", "prior_orders", "cohort")


def popularity_replay(spark: SparkSession, base: str) -> DataFrame:
    """Three rounds of popularity recommendations per test snapshot, with running accepts."""
    mk = Marketplace(spark, base)
    rows = mk.rows_by_cart(mk.test_carts).select(
        "snapshot_id", "candidate_item_id", "label", "cart_item_count", POPULARITY)
    return R.static_replay(rows, POPULARITY, K_TOP, 3)


def popularity_replay_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean cumulative accepts per round of the popularity replay."""
    return R.replay_summary(popularity_replay(spark, base))


def replay_snapshot_sample(spark: SparkSession, base: str,
                           n: int = REPLAY_SAMPLE_SIZE) -> DataFrame:
    """A repeatable sample of n test snapshots, with all their training rows."""
    mk = Marketplace(spark, base)
    rows = mk.test_rows.select("snapshot_id", "candidate_item_id")
    return T.sample_groups(rows, "snapshot_id", n, salt="replay")


def order_popularity_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue popularity against popularity measured from train-period orders.

    The order-based score of an item is its number of basket lines in orders
    placed before the split cutoff, so no test-period purchase leaks into it.
    Returns the business metrics of both rankings over the test snapshots.
    """
    mk = Marketplace(spark, base)
    before = ~S.is_test(mk.cutoff)
    train_orders = mk.timed_orders.where(before).select("order_id")
    counts = (mk.basket_lines.join(train_orders, "order_id", "left_semi")
              .groupBy("item_id").agg(F.count(F.lit(1)).alias("_op"))
              .withColumnRenamed("item_id", "candidate_item_id"))
    # Stored, the counts have a size that Spark knows: one row per item, so they can be broadcast.
    counts = spark.read.parquet(W.publish(counts, mk.output_path("item_line_counts")))
    test_rows = mk.rows_by_cart(mk.test_carts)
    rows = dimension_join(test_rows, counts, "candidate_item_id", "left",
                          salt_cols=["snapshot_id"]).withColumn(
        "_op", F.coalesce(F.col("_op"), F.lit(0)))
    out = None
    for name, frame, score in (("catalogue_popularity", test_rows, POPULARITY),
                               ("order_popularity", rows, "_op")):
        m = M.business_metrics(M.snapshot_metrics(frame, score)).select(
            F.lit(name).alias("ranker"), "*")
        out = m if out is None else out.unionByName(m)
    return out


def cold_start_census(spark: SparkSession, base: str) -> DataFrame:
    """Test-period diners (order split) with fewer than three train-period orders."""
    mk = Marketplace(spark, base)
    return K.census(mk.order_split, mk.timed_orders)


def training_data_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row: training-table size and balance, order split preview and cold-start census."""
    mk = Marketplace(spark, base)
    balance = T.label_balance_from_headers(mk.headers).withColumn(
        "n_snapshots", F.lit(mk.headers.count()))
    preview = mk.order_split.agg(
        F.first("split_date").alias("split_date"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train_orders"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_orders"))
    census = K.census(mk.order_split, mk.timed_orders)
    row = {**balance.first().asDict(), **preview.first().asDict(), **census.first().asDict()}
    schema = ("n_rows BIGINT, n_snapshots BIGINT, n_positive BIGINT, positive_rate DOUBLE, "
              "split_date TIMESTAMP_NTZ, train_orders BIGINT, test_orders BIGINT, "
              "test_users BIGINT, cold_users BIGINT, cold_share DOUBLE")
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(row[c] for c in cols)], schema)

