"""Jobs that profile the feeds: catalogue lists, value mixes, sizes, demand and order values.

These are the checks a data team runs after loading new feeds.  Each is a
single aggregate over a feed; none depends on the training table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.cleaning import category_or_empty, clean_text
from cartwise.operators import cohorts as K
from cartwise.operators import profiling as P
from cartwise.operators.baskets import distinct_lines, distinct_orders
from cartwise.operators.quantiles import exact_quantile, percentile_summary
from cartwise.plans.context import Marketplace

PERCENTILES = (0.5, 0.95, 0.99)

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

RESTAURANT_MENUS_SQL = """
SELECT restaurant_id, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids
FROM menu_items GROUP BY restaurant_id
"""

RESTAURANT_CATEGORY_MENUS_SQL = """
SELECT restaurant_id, category, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids
FROM (SELECT restaurant_id, item_id,
             coalesce(CASE WHEN lower(trim(category)) IN ('main', 'side', 'drink', 'dessert')
                           THEN lower(trim(category)) END, '') AS category
      FROM menu_items)
GROUP BY restaurant_id, category
"""

CITY_RESTAURANTS_SQL = """
SELECT city, count(*) AS n_restaurants, list(restaurant_id ORDER BY restaurant_id) AS restaurant_ids
FROM restaurants GROUP BY city
"""


def _mix_sql(table: str, col: str, count_name: str) -> str:
    return f"""
SELECT v AS {col}, count(*) AS {count_name}, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT lower(trim({col})) AS v FROM {table}) WHERE v IS NOT NULL GROUP BY v
"""


DINER_SEGMENT_MIX_SQL = _mix_sql("diners", "budget_segment", "n_diners")
VEG_PREFERENCE_MIX_SQL = _mix_sql("diners", "veg_preference", "n_diners")
RESTAURANT_PRICE_MIX_SQL = _mix_sql("restaurants", "price_range", "n_restaurants")

MENU_LABEL_MIX_SQL = """
WITH l AS (
  SELECT 'category' AS label, lower(trim(category)) AS value FROM menu_items
  UNION ALL
  SELECT 'veg_or_nonveg' AS label, lower(trim(veg_or_nonveg)) AS value FROM menu_items)
SELECT label, value, count(*) AS n_items,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM l WHERE value IS NOT NULL GROUP BY label, value
"""

MENU_SIZE_STATS_SQL = """
SELECT count(*) AS n_restaurants, min(n) AS min_items, max(n) AS max_items, avg(n) AS mean_items
FROM (SELECT restaurant_id, count(*) AS n FROM menu_items GROUP BY restaurant_id)
"""

BASKET_SIZE_STATS_SQL = """
SELECT count(*) AS n_orders, min(n) AS min_lines, max(n) AS max_lines, avg(n) AS mean_lines
FROM (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id)
"""

RESTAURANT_PROFILE_SQL = """
SELECT (SELECT count(*) FROM restaurants) AS n_restaurants,
       (SELECT count(DISTINCT cuisine_type) FROM restaurants) AS n_cuisines,
       (SELECT avg(is_chain) FROM restaurants) AS chain_share,
       (SELECT min(price) FROM menu_items) AS min_price,
       (SELECT max(price) FROM menu_items) AS max_price,
       (SELECT avg(rating) FROM restaurants) AS mean_rating
"""

_TOTALS_CTE = """
fo AS (SELECT DISTINCT * FROM food_orders),
ol AS (SELECT DISTINCT * FROM order_lines),
lt AS (
  SELECT order_id,
         CAST(round(sum(CAST(item_price AS DECIMAL(18, 2)) * coalesce(quantity, 1)), 2) AS DOUBLE)
           AS total_order_value,
         count(*) AS n_lines
  FROM ol GROUP BY order_id),
tot AS (
  SELECT fo.order_id, fo.user_id, fo.restaurant_id, fo.order_timestamp, fo.city,
         lt.total_order_value
  FROM fo LEFT JOIN lt ON lt.order_id = fo.order_id)
"""

TOTALS_CTE = _TOTALS_CTE

ORDER_PROFILE_SQL = "WITH " + _TOTALS_CTE + """
SELECT count(*) AS n_orders, min(order_timestamp) AS first_order, max(order_timestamp) AS last_order,
       avg(total_order_value) AS mean_order_value, median(total_order_value) AS median_order_value
FROM tot
"""

HOURLY_DEMAND_SQL = """
SELECT CAST(hour(order_timestamp) AS INTEGER) AS hour_of_day, count(*) AS n_orders
FROM (SELECT DISTINCT order_id, order_timestamp FROM food_orders WHERE order_timestamp IS NOT NULL)
GROUP BY 1
"""

PEAK_SHARE_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_timestamp FROM food_orders
           WHERE order_timestamp IS NOT NULL)
SELECT 'lunch' AS period, count(*) FILTER (WHERE hour(order_timestamp) BETWEEN 12 AND 14) AS n_orders,
       count(*) FILTER (WHERE hour(order_timestamp) BETWEEN 12 AND 14) / count(*) AS share FROM o
UNION ALL
SELECT 'dinner', count(*) FILTER (WHERE hour(order_timestamp) BETWEEN 19 AND 21),
       count(*) FILTER (WHERE hour(order_timestamp) BETWEEN 19 AND 21) / count(*) FROM o
"""

CART_CATEGORY_MIX_SQL = """
WITH l AS (
  SELECT CASE WHEN lower(trim(m.category)) IN ('main', 'side', 'drink', 'dessert')
              THEN lower(trim(m.category)) END AS category
  FROM (SELECT DISTINCT * FROM order_lines) ol JOIN menu_items m ON m.item_id = ol.item_id),
c AS (SELECT category, count(*) AS n_lines FROM l WHERE category IS NOT NULL GROUP BY category)
SELECT category, n_lines,
       CAST(floor((n_lines * 2000 + sum(n_lines) OVER ()) / (2 * sum(n_lines) OVER ())) / 1000.0
            AS DOUBLE) AS share
FROM c
"""

ORDER_VALUE_PERCENTILES_SQL = "WITH " + _TOTALS_CTE + """
SELECT city, count(*) AS n_orders,
       quantile_cont(total_order_value, 0.5) AS p50,
       quantile_cont(total_order_value, 0.95) AS p95,
       quantile_cont(total_order_value, 0.99) AS p99,
       avg(total_order_value) AS mean_value, max(total_order_value) AS max_value
FROM tot WHERE total_order_value IS NOT NULL GROUP BY city
"""

LOW_ACTIVITY_DINERS_SQL = """
WITH uo AS (SELECT user_id, count(DISTINCT order_id) AS n FROM food_orders
            WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT count(*) AS n_diners, count(*) FILTER (WHERE coalesce(uo.n, 0) < 3) AS n_low,
       count(*) FILTER (WHERE coalesce(uo.n, 0) < 3) / count(*) AS share
FROM diners d LEFT JOIN uo ON uo.user_id = d.user_id
"""


# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------

def restaurant_menus(spark: SparkSession, base: str) -> DataFrame:
    """Each restaurant's menu as an ascending list of item ids."""
    menu = Marketplace(spark, base).menu_items
    return P.group_members(menu, ["restaurant_id"], "item_id", "item_ids", "n_items")


def restaurant_category_menus(spark: SparkSession, base: str) -> DataFrame:
    """Each restaurant's menu per cleaned category (empty when unknown)."""
    menu = Marketplace(spark, base).menu_items.withColumn(
        "category", category_or_empty("category"))
    return P.group_members(menu, ["restaurant_id", "category"], "item_id", "item_ids", "n_items")


def city_restaurants(spark: SparkSession, base: str) -> DataFrame:
    """The restaurants of each city as an ascending id list."""
    rest = Marketplace(spark, base).restaurants
    return P.group_members(rest, ["city"], "restaurant_id", "restaurant_ids", "n_restaurants")


def diner_segment_mix(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of diners per cleaned budget segment."""
    return P.cleaned_distribution(Marketplace(spark, base).diners, "budget_segment", "n_diners")


def veg_preference_mix(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of diners per cleaned veg preference (no default applied)."""
    return P.cleaned_distribution(Marketplace(spark, base).diners, "veg_preference", "n_diners")


def restaurant_price_mix(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of restaurants per cleaned price range."""
    return P.cleaned_distribution(Marketplace(spark, base).restaurants, "price_range",
                                  "n_restaurants")


def menu_label_mix(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of menu items per cleaned category and per cleaned veg flag."""
    menu = Marketplace(spark, base).menu_items
    labels = menu.select(F.explode(F.array(
        F.struct(F.lit("category").alias("label"), clean_text("category").alias("value")),
        F.struct(F.lit("veg_or_nonveg").alias("label"), clean_text("veg_or_nonveg").alias("value")),
    )).alias("l")).select("l.label", "l.value").where(F.col("value").isNotNull())
    counts = labels.groupBy("label", "value").agg(F.count(F.lit(1)).alias("n_items"))
    return counts.withColumn(
        "share", F.col("n_items") / F.sum("n_items").over(Window.partitionBy("label")))


def menu_size_stats(spark: SparkSession, base: str) -> DataFrame:
    """Number of restaurants with items and the least, greatest and mean menu size."""
    return P.group_size_stats(Marketplace(spark, base).menu_items, "restaurant_id",
                              "restaurants", "items")


def basket_size_stats(spark: SparkSession, base: str) -> DataFrame:
    """Number of orders with lines and the least, greatest and mean distinct lines per order."""
    lines = distinct_lines(Marketplace(spark, base).order_lines)
    return P.group_size_stats(lines, "order_id", "orders", "lines")


def restaurant_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row: restaurants, cuisines, chain share, menu price range, mean rating."""
    mk = Marketplace(spark, base)
    rest = mk.restaurants.agg(
        F.count(F.lit(1)).alias("n_restaurants"),
        F.countDistinct("cuisine_type").alias("n_cuisines"),
        F.avg("is_chain").alias("chain_share"),
        F.avg("rating").alias("mean_rating")).first()
    prices = mk.menu_items.agg(F.min("price").alias("lo"), F.max("price").alias("hi")).first()
    return spark.createDataFrame(
        [(rest["n_restaurants"], rest["n_cuisines"], rest["chain_share"], prices["lo"],
          prices["hi"], rest["mean_rating"])],
        "n_restaurants BIGINT, n_cuisines BIGINT, chain_share DOUBLE, min_price DOUBLE, "
        "max_price DOUBLE, mean_rating DOUBLE")


def order_totals_table(mk: Marketplace) -> DataFrame:
    """Distinct orders with their total value from distinct lines (null when unpriced)."""
    return valued_orders(distinct_orders(mk.food_orders, mk.order_lines), mk.order_lines)


def valued_orders(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    lines = distinct_lines(order_lines).where(F.col("item_price").isNotNull())
    totals = P.order_totals(lines).select("order_id", "total_order_value")
    return orders.join(totals, "order_id", "left").select(
        "order_id", "user_id", "restaurant_id", "order_timestamp", "city", "total_order_value")


def order_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row: distinct orders, first and last order time, mean and median order value."""
    totals = order_totals_table(Marketplace(spark, base))
    times = totals.agg(F.count(F.lit(1)).alias("n_orders"),
                       F.min("order_timestamp").alias("first_order"),
                       F.max("order_timestamp").alias("last_order")).first()
    mean = totals.agg(F.avg("total_order_value")).first()[0]
    median = exact_quantile(totals, "total_order_value", 0.5, scale=100)
    return spark.createDataFrame(
        [(times["n_orders"], times["first_order"], times["last_order"], mean, median)],
        "n_orders BIGINT, first_order TIMESTAMP_NTZ, last_order TIMESTAMP_NTZ, "
        "mean_order_value DOUBLE, median_order_value DOUBLE")


def hourly_demand(spark: SparkSession, base: str) -> DataFrame:
    """Distinct timed orders per hour of day."""
    return P.hourly_demand(Marketplace(spark, base).orders)


def peak_share(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of distinct timed orders at lunch (12-14) and dinner (19-21)."""
    return P.peak_share(Marketplace(spark, base).orders)


def cart_category_mix(spark: SparkSession, base: str) -> DataFrame:
    """Share of distinct ordered lines per known menu category, three places."""
    lines = Marketplace(spark, base).lines.where(F.col("category").isNotNull())
    counts = lines.groupBy("category").agg(F.count(F.lit(1)).alias("n_lines"))
    total = F.sum("n_lines").over(Window.partitionBy())
    return counts.select("category", "n_lines", P.rounded_share("n_lines", total).alias("share"))


def _value_percentiles(totals: DataFrame, nearest: bool) -> DataFrame:
    valued = totals.where(F.col("total_order_value").isNotNull())
    s = percentile_summary(valued, "total_order_value", by=["city"], qs=PERCENTILES, nearest=nearest)
    return s.select("city", F.col("n").alias("n_orders"), "p50", "p95", "p99",
                    F.col("mean").alias("mean_value"), F.col("max").alias("max_value"))


def order_value_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Per order city: exact interpolated p50, p95, p99, mean and max order value."""
    return _value_percentiles(order_totals_table(Marketplace(spark, base)), nearest=False)


def approx_order_value_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Per order city: p50, p95, p99 as the actual order value at the nearest rank."""
    return _value_percentiles(order_totals_table(Marketplace(spark, base)), nearest=True)


def low_activity_diners(spark: SparkSession, base: str) -> DataFrame:
    """Diners with fewer than three orders overall, including those with none."""
    mk = Marketplace(spark, base)
    return K.low_activity(mk.diners, mk.orders)


def generation_sanity_report(spark: SparkSession, base: str) -> DataFrame:
    """The load checks in long form: check, item, metric, value.

    Mixes of budget segment, veg preference, price range, category and veg
    flag; menu and basket sizes; restaurant and order profiles; demand by
    hour; peak shares; and the category mix of ordered lines.
    """
    def long(df: DataFrame, check: str, item: str | None, metrics: list[str]) -> DataFrame:
        item_col = F.col(item).cast("string") if item else F.lit("all")
        return df.select(F.lit(check).alias("check"), item_col.alias("item"),
                         *[F.col(m).cast("double").alias(m) for m in metrics]) \
            .unpivot(["check", "item"], metrics, "metric", "value")

    parts = [
        long(diner_segment_mix(spark, base), "diner_segment_mix", "budget_segment",
             ["n_diners", "share"]),
        long(veg_preference_mix(spark, base), "veg_preference_mix", "veg_preference",
             ["n_diners", "share"]),
        long(restaurant_price_mix(spark, base), "restaurant_price_mix", "price_range",
             ["n_restaurants", "share"]),
        long(menu_label_mix(spark, base).select(
            F.concat_ws(":", "label", "value").alias("item"), "n_items", "share"),
            "menu_label_mix", "item", ["n_items", "share"]),
        long(menu_size_stats(spark, base), "menu_size_stats", None,
             ["n_restaurants", "min_items", "max_items", "mean_items"]),
        long(basket_size_stats(spark, base), "basket_size_stats", None,
             ["n_orders", "min_lines", "max_lines", "mean_lines"]),
        long(restaurant_profile(spark, base), "restaurant_profile", None,
             ["n_restaurants", "n_cuisines", "chain_share", "min_price", "max_price",
              "mean_rating"]),
        long(order_profile(spark, base), "order_profile", None,
             ["n_orders", "mean_order_value", "median_order_value"]),
        long(hourly_demand(spark, base), "hourly_demand", "hour_of_day", ["n_orders"]),
        long(peak_share(spark, base), "peak_share", "period", ["n_orders", "share"]),
        long(cart_category_mix(spark, base), "cart_category_mix", "category",
             ["n_lines", "share"]),
        long(low_activity_diners(spark, base), "low_activity_diners", None,
             ["n_diners", "n_low", "share"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
