"""Jobs that draw repeatable weighted samples from the feeds.

These are the sampling steps a marketplace simulation or an A/B allocation
needs: items drawn by popularity with a veg preference, diners drawn by
order frequency, restaurants assigned by budget affinity, and add-ons kept
at category rates.  Every draw is keyed, so reruns give identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.cleaning import clean_text, known_category
from cartwise.functions.draws import keyed_uniform
from cartwise.operators import sampling as SM
from cartwise.plans.context import Marketplace

PER_CATEGORY = 2
DRAWS_PER_DINER = 10

_U = "(CAST(('0x' || substr(md5({key}), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0"

VEG_PREFERRED_MENU_SAMPLE_SQL = """
WITH m AS (
  SELECT restaurant_id, item_id, lower(trim(category)) AS category,
         coalesce(lower(trim(veg_or_nonveg)) = 'veg', false) AS is_veg,
         coalesce(popularity_score, 0.0) AS w
  FROM menu_items WHERE lower(trim(category)) IN ('main', 'side', 'drink', 'dessert')),
g AS (SELECT *, bool_or(is_veg) OVER (PARTITION BY restaurant_id, category) AS any_veg FROM m),
p AS (SELECT *, """ + _U.format(key="'42|pref|' || restaurant_id || '|' || category || '|' || item_id") + """ AS u
      FROM g WHERE is_veg OR NOT any_veg),
r AS (SELECT *, row_number() OVER (PARTITION BY restaurant_id, category ORDER BY
        CASE WHEN w > 0 THEN -ln(u) / w END ASC NULLS LAST, u, item_id) AS sample_rank FROM p)
SELECT restaurant_id, category, CAST(sample_rank AS INTEGER) AS sample_rank, item_id,
       any_veg AS from_veg_pool
FROM r WHERE sample_rank <= 2
"""

FREQUENCY_WEIGHTED_DINER_DRAWS_SQL = """
WITH d AS (SELECT user_id, CAST(order_frequency AS DECIMAL(20, 4)) AS w FROM diners),
c AS (SELECT user_id, w, sum(w) OVER (ORDER BY user_id ROWS UNBOUNDED PRECEDING) AS cum FROM d),
t AS (SELECT sum(w) AS total FROM d),
iv AS (SELECT user_id, CAST(cum - w AS DOUBLE) / CAST(total AS DOUBLE) AS lo,
              CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS hi FROM c, t WHERE w > 0),
dr AS (SELECT draw_id, """ + _U.format(key="'42|draw|' || draw_id") + """ AS u
       FROM (SELECT unnest(range((SELECT 10 * count(*) FROM diners))) AS draw_id))
SELECT dr.draw_id, iv.user_id FROM dr JOIN iv ON iv.lo <= dr.u AND dr.u < iv.hi
"""

RESTAURANT_ASSIGNMENT_BY_AFFINITY_SQL = """
WITH r AS (SELECT restaurant_id, lower(trim(city)) AS city,
                  coalesce(lower(trim(price_range)), 'mid') AS tier FROM restaurants),
segs AS (SELECT * FROM (VALUES ('budget'), ('mid'), ('premium')) s(seg)),
wt AS (SELECT * FROM (VALUES
  ('budget', 'low', 0.60), ('budget', 'mid', 0.30), ('budget', 'high', 0.10),
  ('mid', 'low', 0.20), ('mid', 'mid', 0.55), ('mid', 'high', 0.25),
  ('premium', 'low', 0.05), ('premium', 'mid', 0.30), ('premium', 'high', 0.65)) t(seg, tier, w)),
pools AS (
  SELECT r.city AS pool, segs.seg, r.restaurant_id, r.tier FROM r, segs WHERE r.city IS NOT NULL
  UNION ALL
  SELECT '#all' AS pool, segs.seg, r.restaurant_id, r.tier FROM r, segs),
pw AS (SELECT p.*, CAST(coalesce(wt.w, 0.33) AS DECIMAL(20, 4)) AS w
       FROM pools p LEFT JOIN wt ON wt.seg = p.seg AND wt.tier = p.tier),
c AS (SELECT *, sum(w) OVER (PARTITION BY pool, seg ORDER BY restaurant_id
                             ROWS UNBOUNDED PRECEDING) AS cum,
             sum(w) OVER (PARTITION BY pool, seg) AS total FROM pw),
iv AS (SELECT pool, seg, restaurant_id, CAST(cum - w AS DOUBLE) / CAST(total AS DOUBLE) AS lo,
              CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS hi FROM c),
d AS (SELECT user_id, lower(trim(city)) AS dc,
             CASE WHEN lower(trim(budget_segment)) IN ('budget', 'mid', 'premium')
                  THEN lower(trim(budget_segment)) ELSE 'mid' END AS seg,
             """ + _U.format(key="'42|assign|' || user_id") + """ AS u
      FROM diners),
dp AS (SELECT d.*, CASE WHEN d.dc IN (SELECT city FROM r WHERE city IS NOT NULL) THEN d.dc
                        ELSE '#all' END AS pool FROM d)
SELECT dp.user_id, iv.restaurant_id
FROM dp JOIN iv ON iv.pool = dp.pool AND iv.seg = dp.seg AND iv.lo <= dp.u AND dp.u < iv.hi
"""

ADDON_RATE_SAMPLE_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id FROM food_orders),
om AS (SELECT o.order_id,
              CASE lower(trim(d.budget_segment)) WHEN 'budget' THEN 0.7 WHEN 'premium' THEN 1.3
                   ELSE 1.0 END AS mult
       FROM o LEFT JOIN diners d ON d.user_id = o.user_id),
c AS (SELECT * FROM (VALUES ('side', 0.60), ('drink', 0.55), ('dessert', 0.40)) t(category, rate)),
p AS (SELECT om.order_id, c.category,
             CAST(least(CAST(c.rate AS DECIMAL(10, 4)) * CAST(om.mult AS DECIMAL(10, 4)), 0.95)
                  AS DOUBLE) AS p
      FROM om, c)
SELECT order_id, category, p FROM p
WHERE """ + _U.format(key="'42|addon|' || order_id || '|' || category") + """ < p
"""


def veg_preferred_menu_sample(spark: SparkSession, base: str, n: int = PER_CATEGORY) -> DataFrame:
    """Per restaurant and category, n items by popularity, from veg items when there are any."""
    menu = Marketplace(spark, base).menu_items
    items = menu.select(
        "restaurant_id", known_category("category").alias("category"), "item_id",
        (clean_text("veg_or_nonveg") == "veg").alias("_veg"),
        F.coalesce(F.col("popularity_score"), F.lit(0.0)).alias("_w"),
    ).where(F.col("category").isNotNull())
    u = keyed_uniform(SM.SEED, "pref", "restaurant_id", "category", "item_id")
    items = items.withColumn("_u", u)
    picked = SM.preferred_sample(items, ["restaurant_id", "category"], F.col("_veg"),
                                 F.col("_w"), F.col("_u"), n, "item_id")
    return picked.select("restaurant_id", "category",
                         F.col("sample_rank").cast("int").alias("sample_rank"), "item_id",
                         F.col("from_preferred").alias("from_veg_pool"))


def frequency_weighted_diner_draws(spark: SparkSession, base: str,
                                   per_diner: int = DRAWS_PER_DINER) -> DataFrame:
    """``per_diner`` x diners draws with replacement, in proportion to order frequency."""
    return SM.frequency_weighted_draws(Marketplace(spark, base).diners, per_diner)


def restaurant_assignment_by_affinity(spark: SparkSession, base: str) -> DataFrame:
    """One restaurant per diner from their city, weighted by budget and price tier."""
    mk = Marketplace(spark, base)
    return SM.assign_by_affinity(mk.diners, mk.restaurants)


def addon_rate_sample(spark: SparkSession, base: str) -> DataFrame:
    """Kept (order, add-on category) pairs with their keep probability."""
    mk = Marketplace(spark, base)
    return SM.addon_rate_sample(mk.orders, mk.diners)
