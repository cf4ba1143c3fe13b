"""Jobs from raw feeds to cart snapshots, candidates and the training table.

Each job takes a Spark session and the folder holding the raw feeds and
returns a DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over tables named after the feeds; the test suite runs them in DuckDB and
compares.  Shared SQL steps are the ``_*_CTE`` fragments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.timefn import hour_of_day, weekday_monday0
from cartwise.operators import baskets as B
from cartwise.operators import candidates as C
from cartwise.operators import training as T
from cartwise.plans.context import Marketplace
from cartwise.sources import workspace as W

ORDER_SAMPLE_SIZE = 12_000

# ---------------------------------------------------------------------------
# Reference SQL fragments (DuckDB dialect).
# ---------------------------------------------------------------------------

# Distinct raw rows and the cleaned catalogue.
_CLEAN_CTE = """
ol AS (SELECT DISTINCT * FROM order_lines),
fo AS (SELECT DISTINCT * FROM food_orders),
mi AS (
  SELECT item_id, restaurant_id, price, popularity_score,
         CASE WHEN lower(trim(category)) IN ('main', 'side', 'drink', 'dessert')
              THEN lower(trim(category)) END AS category,
         CASE WHEN lower(trim(veg_or_nonveg)) IN ('veg', 'non-veg')
              THEN lower(trim(veg_or_nonveg)) END AS veg
  FROM menu_items)
"""

# Basket lines in cart order, eligible orders and their two snapshots.
_SNAPSHOT_CTE = _CLEAN_CTE + """,
bl AS (
  SELECT ol.order_id, ol.line_no, ol.item_id, mi.category, mi.price AS cprice
  FROM ol LEFT JOIN mi ON ol.item_id = mi.item_id
  WHERE ol.item_id IS NOT NULL
    AND ol.order_id IN (SELECT order_id FROM fo WHERE order_timestamp IS NOT NULL)),
seq AS (
  SELECT *,
         CAST(row_number() OVER (PARTITION BY order_id ORDER BY
              CASE category WHEN 'main' THEN 0 WHEN 'side' THEN 1 WHEN 'drink' THEN 2
                            WHEN 'dessert' THEN 3 ELSE 4 END, line_no, item_id) AS INTEGER)
           AS position,
         count(*) OVER (PARTITION BY order_id) AS n_lines
  FROM bl),
snap AS (
  SELECT DISTINCT order_id, 1 AS prefix, order_id * 2 AS snapshot_id FROM seq WHERE n_lines >= 2
  UNION ALL
  SELECT DISTINCT order_id, 2 AS prefix, order_id * 2 + 1 AS snapshot_id FROM seq WHERE n_lines >= 2),
cl AS (
  SELECT snap.snapshot_id, snap.order_id, snap.prefix, seq.item_id, seq.category, seq.cprice,
         seq.position
  FROM snap JOIN seq ON seq.order_id = snap.order_id AND seq.position <= snap.prefix),
feat AS (
  SELECT c.snapshot_id, c.order_id, fo.order_timestamp, fo.user_id, fo.restaurant_id,
         CAST(round(sum(coalesce(c.cprice, 0)), 2) AS DOUBLE) AS cart_value,
         CAST(any_value(c.prefix) AS BIGINT) AS cart_item_count,
         CAST(max(CASE WHEN c.category = 'drink' THEN 1 ELSE 0 END) AS INTEGER) AS has_drink,
         CAST(max(CASE WHEN c.category = 'dessert' THEN 1 ELSE 0 END) AS INTEGER) AS has_dessert,
         CAST(hour(fo.order_timestamp) AS INTEGER) AS hour_of_day,
         CAST(isodow(fo.order_timestamp) - 1 AS INTEGER) AS weekday
  FROM cl c JOIN fo ON fo.order_id = c.order_id
  GROUP BY c.snapshot_id, c.order_id, fo.order_timestamp, fo.user_id, fo.restaurant_id)
"""

# The labelled candidate pool with its sample rank.
_POOL_CTE = _SNAPSHOT_CTE + """,
pref AS (
  SELECT fo.order_id,
         coalesce(CASE WHEN lower(trim(d.veg_preference)) IN ('veg', 'non-veg', 'mixed')
                       THEN lower(trim(d.veg_preference)) END, 'mixed') AS veg_preference
  FROM fo LEFT JOIN diners d ON d.user_id = fo.user_id),
fin AS (SELECT DISTINCT order_id, item_id FROM bl),
pool0 AS (
  SELECT f.*, m.item_id AS candidate_item_id, m.price AS candidate_price,
         coalesce(m.category, '') AS candidate_category,
         coalesce(m.popularity_score, 0.0) AS candidate_popularity, m.veg AS item_veg
  FROM feat f JOIN mi m ON m.restaurant_id = f.restaurant_id
  WHERE NOT EXISTS (SELECT 1 FROM cl WHERE cl.snapshot_id = f.snapshot_id
                                       AND cl.item_id = m.item_id)),
pool AS (
  SELECT p.*,
         CAST(CASE WHEN fin.item_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS label,
         CAST(CASE WHEN pr.veg_preference = 'mixed'
                     OR (pr.veg_preference = 'veg' AND p.item_veg = 'veg')
                     OR (pr.veg_preference = 'non-veg' AND p.item_veg = 'non-veg')
                   THEN 1 ELSE 0 END AS INTEGER) AS matches_user_veg_pref,
         (CAST(('0x' || substr(md5('42|cand|' || p.snapshot_id || '|' || p.candidate_item_id), 1, 8))
               AS BIGINT) + 0.5) / 4294967296.0 AS u
  FROM pool0 p
  LEFT JOIN fin ON fin.order_id = p.order_id AND fin.item_id = p.candidate_item_id
  JOIN pref pr ON pr.order_id = p.order_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY
              CASE WHEN candidate_popularity > 0 THEN -ln(u) / candidate_popularity END
              ASC NULLS LAST, u, candidate_item_id) AS INTEGER) AS sample_rank
  FROM pool),
training AS (
  SELECT snapshot_id, order_id, order_timestamp, user_id, restaurant_id, cart_value,
         cart_item_count, has_drink, has_dessert, hour_of_day, weekday, candidate_item_id,
         candidate_price, candidate_category, candidate_popularity, matches_user_veg_pref, label
  FROM ranked WHERE sample_rank <= 40 OR label = 1)
"""

TRAINING_CTE = _POOL_CTE

ENRICH_ORDER_LINES_SQL = "WITH " + _CLEAN_CTE + """
SELECT ol.order_id, ol.line_no, ol.item_id, ol.quantity, ol.item_price, mi.category,
       mi.price AS catalogue_price, mi.popularity_score, mi.veg AS veg_or_nonveg
FROM ol LEFT JOIN mi ON ol.item_id = mi.item_id
"""

ELIGIBLE_BASKETS_SQL = "WITH " + _SNAPSHOT_CTE + """
SELECT order_id, count(*) AS n_lines FROM bl GROUP BY order_id HAVING count(*) >= 2
"""

SEQUENCED_BASKETS_SQL = "WITH " + _SNAPSHOT_CTE + """
SELECT order_id, line_no, item_id, category, position FROM seq
"""

CART_SNAPSHOTS_SQL = "WITH " + _SNAPSHOT_CTE + """
SELECT s.snapshot_id, s.order_id, CAST(s.prefix AS INTEGER) AS prefix,
       (SELECT list(item_id ORDER BY position) FROM cl
         WHERE cl.snapshot_id = s.snapshot_id) AS cart_item_ids,
       (SELECT list(DISTINCT item_id ORDER BY item_id) FROM bl
         WHERE bl.order_id = s.order_id) AS final_item_ids
FROM snap s
"""

SNAPSHOT_CART_FEATURES_SQL = "WITH " + _SNAPSHOT_CTE + """
SELECT snapshot_id, order_id, order_timestamp, user_id, restaurant_id, cart_value,
       cart_item_count, has_drink, has_dessert, hour_of_day, weekday
FROM feat
"""

ORDER_TIME_FEATURES_SQL = "WITH " + _CLEAN_CTE + """
SELECT order_id, order_timestamp, CAST(hour(order_timestamp) AS INTEGER) AS hour_of_day,
       CAST(isodow(order_timestamp) - 1 AS INTEGER) AS weekday
FROM fo WHERE order_timestamp IS NOT NULL
"""

ORDER_USER_PREFERENCES_SQL = "WITH " + _POOL_CTE + """
SELECT fo.order_id, fo.user_id, pref.veg_preference
FROM fo JOIN pref ON pref.order_id = fo.order_id
"""

REMAINING_POSITIVES_SQL = "WITH " + _SNAPSHOT_CTE + """
SELECT DISTINCT s.snapshot_id, bl.item_id
FROM snap s JOIN bl ON bl.order_id = s.order_id
WHERE NOT EXISTS (SELECT 1 FROM cl WHERE cl.snapshot_id = s.snapshot_id AND cl.item_id = bl.item_id)
"""

CANDIDATE_POOL_SQL = "WITH " + _POOL_CTE + """
SELECT snapshot_id, candidate_item_id, candidate_price, candidate_category, candidate_popularity
FROM pool
"""

LABELLED_CANDIDATE_POOL_SQL = "WITH " + _POOL_CTE + """
SELECT snapshot_id, candidate_item_id, candidate_price, candidate_category, candidate_popularity,
       matches_user_veg_pref, label
FROM pool
"""

WEIGHTED_CANDIDATE_SAMPLE_SQL = "WITH " + _POOL_CTE + """
SELECT snapshot_id, candidate_item_id, candidate_popularity, sample_rank
FROM ranked WHERE sample_rank <= 40
"""

CANDIDATE_SAMPLE_AUDIT_SQL = "WITH " + _POOL_CTE + """
SELECT snapshot_id, count(*) AS pool_size, CAST(least(count(*), 40) AS BIGINT) AS n_sampled,
       CAST(sum(label) AS BIGINT) AS positives_in_pool,
       CAST(count(*) FILTER (WHERE label = 1 AND sample_rank > 40) AS BIGINT) AS positives_added,
       CAST(least(count(*), 40) + count(*) FILTER (WHERE label = 1 AND sample_rank > 40) AS BIGINT)
         AS n_rows
FROM ranked GROUP BY snapshot_id
"""

BUILD_TRAINING_TABLE_SQL = "WITH " + _POOL_CTE + "SELECT * FROM training"

ORDER_SAMPLE_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM food_orders),
d AS (SELECT order_id,
             (CAST(('0x' || substr(md5('42|order|' || order_id), 1, 8)) AS BIGINT) + 0.5)
               / 4294967296.0 AS u
      FROM o)
SELECT order_id, u FROM d ORDER BY u, order_id LIMIT 12000
"""

BUILD_TRAINING_TABLE_SAMPLED_SQL = "WITH " + _POOL_CTE + """,
sample AS (""" + ORDER_SAMPLE_SQL + """)
SELECT * FROM training WHERE order_id IN (SELECT order_id FROM sample)
"""

LABEL_BALANCE_SQL = "WITH " + _POOL_CTE + """
SELECT count(*) AS n_rows, CAST(sum(label) AS BIGINT) AS n_positive,
       CAST(count(*) - sum(label) AS BIGINT) AS n_negative,
       sum(label) / count(*) AS positive_rate
FROM training
"""

POPULARITY_TOP10_SQL = """
WITH m AS (
  SELECT restaurant_id, item_id, price,
         coalesce(CASE WHEN lower(trim(category)) IN ('main', 'side', 'drink', 'dessert')
                       THEN lower(trim(category)) END, '') AS category,
         coalesce(popularity_score, 0.0) AS popularity_score
  FROM menu_items),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY restaurant_id
                 ORDER BY popularity_score DESC, item_id) AS INTEGER) AS rank FROM m)
SELECT restaurant_id, rank, item_id, category, price, popularity_score FROM r WHERE rank <= 10
"""


# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------

def enrich_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct order lines with catalogue category, price, popularity and veg flag."""
    return Marketplace(spark, base).lines


def eligible_baskets(spark: SparkSession, base: str) -> DataFrame:
    """Orders with at least two basket lines, with their line count."""
    return B.eligible_baskets(Marketplace(spark, base).basket_lines)


def sequenced_baskets(spark: SparkSession, base: str) -> DataFrame:
    """Every basket line with its position in the assumed cart order."""
    seq = Marketplace(spark, base).sequenced
    return seq.select("order_id", "line_no", "item_id", "category",
                      F.col("position").cast("int").alias("position"))


def cart_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Two partial carts per eligible order, with the final order's items."""
    mk = Marketplace(spark, base)
    carts = B.order_carts(mk.sequenced)
    return B.cart_snapshots(carts).select("snapshot_id", "order_id", "prefix",
                                          "cart_item_ids", "final_item_ids")


def snapshot_cart_features(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot: order context, cart value, size, drink and dessert flags, time."""
    return Marketplace(spark, base).snapshots.select(
        "snapshot_id", "order_id", "order_timestamp", "user_id", "restaurant_id", "cart_value",
        "cart_item_count", "has_drink", "has_dessert", "hour_of_day", "weekday")


def order_time_features(spark: SparkSession, base: str) -> DataFrame:
    """Hour of day and weekday (Monday 0) of every timed order."""
    orders = Marketplace(spark, base).timed_orders
    return orders.select("order_id", "order_timestamp",
                         hour_of_day("order_timestamp").alias("hour_of_day"),
                         weekday_monday0("order_timestamp").alias("weekday"))


def order_user_preferences(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct order with its diner's veg preference, mixed when unknown."""
    mk = Marketplace(spark, base)
    return B.order_preferences(mk.food_orders, mk.diners)


def remaining_positives(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot, the bought items that were not yet in the cart."""
    return C.remaining_positives(Marketplace(spark, base).snapshots)


def candidate_pool(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot, every item of the restaurant's menu that is not in the cart."""
    mk = Marketplace(spark, base)
    pool = C.candidate_pool(mk.snapshots, mk.menu_items)
    return pool.select("snapshot_id", "candidate_item_id", "candidate_price",
                       "candidate_category", "candidate_popularity")


def labelled_candidate_pool(spark: SparkSession, base: str) -> DataFrame:
    """The whole candidate pool with its label and veg-preference match."""
    ranked = Marketplace(spark, base).ranked_pool
    return ranked.select("snapshot_id", "candidate_item_id", "candidate_price",
                         "candidate_category", "candidate_popularity",
                         "matches_user_veg_pref", "label")


def weighted_candidate_sample(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot, up to 40 candidates drawn by popularity without replacement."""
    ranked = Marketplace(spark, base).ranked_pool
    return ranked.where(F.col("sample_rank") <= C.N_CANDIDATES).select(
        "snapshot_id", "candidate_item_id", "candidate_popularity",
        F.col("sample_rank").cast("int").alias("sample_rank"))


def candidate_sample_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot: pool size, sample size, positives in the pool and those forced in.

    Read from the stored training table, which counts each snapshot's pool, so the full
    candidate pool is not built again.  Every positive of a pool is in the
    table (positives are forced in), and a snapshot's rows beyond its sample
    are exactly the positives forced in.
    """
    return C.audit_from_carts(Marketplace(spark, base).training_carts)


def build_training_table(spark: SparkSession, base: str) -> DataFrame:
    """Build and publish the labelled training table over all orders.

    The label balance of the new table is published beside it.
    """
    mk = Marketplace(spark, base)
    rows = mk.rebuild_training()
    W.publish(T.label_balance_from_headers(mk.headers), mk.output_path("training_label_balance"))
    return rows


def order_sample(spark: SparkSession, base: str, n: int = ORDER_SAMPLE_SIZE,
                 seed: int = C.SEED) -> DataFrame:
    """A repeatable uniform sample of exactly min(n, orders) distinct order ids."""
    orders = Marketplace(spark, base).food_orders.select("order_id").distinct()
    return T.sample_rows(orders, "order_id", n, seed, "order")


def build_training_table_sampled(spark: SparkSession, base: str,
                                 n: int = ORDER_SAMPLE_SIZE) -> DataFrame:
    """The training table of a repeatable sample of orders, drawn before eligibility.

    The sample is applied to the raw feeds before any expansion, so only the
    sampled orders are sequenced, snapshotted and given candidates.
    """
    mk = Marketplace(spark, base)
    keys = order_sample(spark, base, n).select("order_id")
    rows = T.build_training_table(mk.food_orders, mk.order_lines, mk.menu_items, mk.diners,
                                  order_ids=keys)
    path = W.publish(rows, mk.output_path("training_table_sampled"))
    return spark.read.parquet(path)


def label_balance(spark: SparkSession, base: str) -> DataFrame:
    """Rows, positives, negatives and the positive rate of the training table.

    Summed from the snapshot headers, one row per snapshot rather than per candidate.
    """
    return T.label_balance_from_headers(Marketplace(spark, base).headers)


def popularity_top10(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Publish and return each restaurant's n most popular menu items."""
    from cartwise.operators.ranking import popularity_top_n
    mk = Marketplace(spark, base)
    path = W.publish(popularity_top_n(mk.menu_items, n), mk.output_path("popularity_top10"))
    return spark.read.parquet(path)

