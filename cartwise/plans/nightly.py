"""The nightly run: from raw feeds to refreshed tables that every other job can read.

Each run writes one folder with the five feeds under their own names, cleaned and with
popularity, diner counts and order totals counted anew.  Such a folder is a feed folder like
any other: given :func:`refreshed_feeds` in place of the raw folder, a job ranks, samples and
trains by what customers buy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import purchases as P
from cartwise.operators.ranking import popularity_top_n
from cartwise.plans.context import Marketplace
from cartwise.plans.ingest import clean_feeds, counted_diners
from cartwise.plans.profiles import valued_orders
from cartwise.sources import workspace as W

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

NIGHTLY_REFRESH_SQL = """
WITH mi AS (
  SELECT DISTINCT item_id, restaurant_id, price, lower(trim(category)) AS category
  FROM menu_items WHERE restaurant_id IN (SELECT restaurant_id FROM restaurants)),
bought AS (
  SELECT DISTINCT o.order_id, o.restaurant_id, l.item_id
  FROM order_lines l JOIN food_orders o USING (order_id)
  WHERE l.item_id IS NOT NULL AND o.order_timestamp IS NOT NULL
    AND o.restaurant_id IN (SELECT restaurant_id FROM restaurants)),
whole AS (SELECT restaurant_id, count(DISTINCT order_id) AS n FROM bought GROUP BY restaurant_id),
per AS (SELECT restaurant_id, item_id, count(*) AS n FROM bought GROUP BY restaurant_id, item_id),
scored AS (
  SELECT mi.*, coalesce((20000 * per.n + whole.n) // (2 * whole.n), 0) / 10000 AS popularity_score
  FROM mi LEFT JOIN per USING (restaurant_id, item_id) LEFT JOIN whole USING (restaurant_id)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY restaurant_id
                 ORDER BY popularity_score DESC, item_id) AS INTEGER) AS rank FROM scored)
SELECT restaurant_id, rank, item_id,
       CASE WHEN category IN ('main', 'side', 'drink', 'dessert') THEN category ELSE '' END AS category,
       price, popularity_score
FROM ranked WHERE rank <= 10
"""

# Tables whose clean rows are refreshed; the others are written to their final place at once.
REFRESHED = {"menu_items", "diners", "food_orders"}
# Written last: a run that holds it is complete.
BASELINE = "baseline.parquet"


# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------

def refreshed_feeds(spark: SparkSession, base: str) -> str | None:
    """Folder with the feeds of the last complete nightly run over ``base``, or None.

    Any job takes it in place of ``base``.
    """
    return W.latest_version(spark, Marketplace(spark, base).nightly_root, BASELINE)


def nightly_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Clean the feeds, refresh what is counted from orders, and rebuild the popularity baseline.

    Popularity is the share of a restaurant's orders that hold the item.  Only clean rows count.
    A run that stops half-way is never read; the next one starts a folder of its own.  Returns the baseline:
    each restaurant's ten most popular items.
    """
    mk = Marketplace(spark, base)
    run = os.path.join(mk.nightly_root, W.new_version_name())

    def place(table: str) -> str:
        return os.path.join(run, "clean" if table in REFRESHED else "", f"{table}.parquet")

    clean_feeds(mk, lambda rows, table: rows.write.parquet(place(table)))
    clean = Marketplace(spark, os.path.join(run, "clean"))
    lines = Marketplace(spark, run).order_lines
    menu = P.refreshed_menu(clean.menu_items, P.purchases(clean.food_orders, lines))
    tables = {"menu_items": menu, "diners": counted_diners(clean),
              "food_orders": valued_orders(clean.orders, lines)}
    for table, rows in tables.items():
        rows.write.parquet(os.path.join(run, f"{table}.parquet"))
    popularity_top_n(Marketplace(spark, run).menu_items).write.parquet(os.path.join(run, BASELINE))
    return spark.read.parquet(os.path.join(run, BASELINE))
