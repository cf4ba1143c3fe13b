"""Jobs that make stand-in tables shaped like the feeds.

Column specifications are fitted from the feeds with small aggregates (the
mix of each category, value ranges per segment, hour-of-day weights), then
tables of the same size are synthesized in parallel from keyed draws.  Such
stand-ins let a team test jobs at any scale without copying diners' data.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.cleaning import category_or_empty, clean_text, known_veg_flag
from cartwise.operators import synthesis as Y
from cartwise.operators.joins import dimension_join
from cartwise.plans.context import Marketplace
from cartwise.sources import workspace as W

MISSING = "unknown"


def _known(col: Column) -> Column:
    return F.coalesce(col, F.lit(MISSING))


def _stored(mk: Marketplace, name: str, fitted: DataFrame) -> DataFrame:
    """A fitted table, written once so that the joins that use it know its size."""
    return mk.spark.read.parquet(W.publish(fitted, os.path.join(mk.output_path("synthetic"), "fitted", name)))


def _mix(mk: Marketplace, table: str, df: DataFrame, column: str, value: Column, by: str | None = None) -> Y.Fitted:
    """The shares of a column's values, nulls read as 'unknown'."""
    intervals = Y.value_intervals(df, _known(value), None if by is None else F.col(by))
    return Y.Fitted(column, _stored(mk, f"{table}-{column}", intervals), by)


def _range(mk: Marketplace, table: str, df: DataFrame, column: str, by: str) -> Y.FittedRange:
    return Y.FittedRange(column, _stored(mk, f"{table}-{column}", Y.value_ranges(df, F.col(by), column)), by)


def _hour_weights(df: DataFrame, ts: str) -> list[float]:
    rows = df.where(F.col(ts).isNotNull()).groupBy(F.hour(ts).alias("h")).count().collect()
    counts = {r["h"]: float(r["count"]) for r in rows}
    return [counts.get(h, 0.0) for h in range(24)]


def diner_specs(mk: Marketplace) -> tuple[int, list]:
    """Row count and column specifications fitted from the diners feed."""
    diners = mk.diners.withColumn("budget_segment", _known(clean_text("budget_segment")))
    stats = diners.agg(F.count(F.lit(1)).alias("n"), F.min("signup_date").alias("lo"),
                       F.max("signup_date").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    days = max(1, (hi - lo).days + 1) if lo is not None else 1
    start = (lo.replace(hour=0, minute=0, second=0, microsecond=0).isoformat(sep=" ")
             if lo is not None else "2000-01-01 00:00:00")
    return stats["n"], [
        _mix(mk, "diners", diners, "budget_segment", F.col("budget_segment")),
        _mix(mk, "diners", diners, "city", clean_text("city")),
        Y.HourWeightedTime("signup_date", start, days, _hour_weights(diners, "signup_date")),
        Y.Constant("total_orders", 0, "bigint"),
        _range(mk, "diners", diners, "avg_order_value", "budget_segment"),
        _range(mk, "diners", diners, "order_frequency", "budget_segment"),
        _mix(mk, "diners", diners, "veg_preference", clean_text("veg_preference")),
    ]


def synthesize_diners(spark: SparkSession, base: str) -> DataFrame:
    """A stand-in diners table of the same size and mixes as the diners feed.

    A restaurants stand-in of the catalogue's size is published beside it.
    """
    mk = Marketplace(spark, base)
    n, specs = diner_specs(mk)
    diners = Y.synthesize_table(spark, n, specs, key="user_id", salt="diners",
                                first_id=100_000_000)
    rest = mk.restaurants
    r_n = rest.count()
    chain = rest.agg(F.avg("is_chain").alias("p")).first()["p"] or 0.0
    r_specs = [
        _mix(mk, "restaurants", rest, "city", clean_text("city")),
        _mix(mk, "restaurants", rest, "cuisine_type", F.col("cuisine_type")),
        _mix(mk, "restaurants", rest, "price_range", clean_text("price_range")),
        Y.UniformBy("rating", {None: (3.0, 4.8)}, places=1),
        Y.Categorical("is_chain", [1, 0], [chain, 1.0 - chain]),
    ]
    restaurants = Y.synthesize_table(spark, r_n, r_specs, key="restaurant_id",
                                     salt="restaurants", first_id=10_000)
    W.publish(restaurants, os.path.join(mk.output_path("synthetic"), "restaurants"))
    out = W.publish(diners.select("user_id", "city", "signup_date", "total_orders",
                                  "avg_order_value", "order_frequency", "budget_segment",
                                  "veg_preference"),
                    os.path.join(mk.output_path("synthetic"), "diners"))
    return spark.read.parquet(out)


def synthesize_menus(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in menus for every restaurant, shaped like the menu feed.

    Menu sizes span the feed's range; categories follow its mix; the veg
    flag follows its mix per category; prices follow its range per price
    tier and category; popularity is Beta(2, 5).
    """
    mk = Marketplace(spark, base)
    tiers = mk.restaurants.select("restaurant_id", _known(clean_text("price_range")).alias("_tier"))
    menu = dimension_join(mk.menu_items, tiers, "restaurant_id", "left").select(
        "price", category_or_empty("category").alias("category"), known_veg_flag("veg_or_nonveg").alias("_veg"),
        F.concat_ws("|", _known(F.col("_tier")), category_or_empty("category")).alias("_tc"))
    # One row: the span of menu sizes and of all prices.
    sizes = mk.menu_items.groupBy("restaurant_id").count().agg(
        F.min("count").alias("lo"), F.max("count").alias("hi")).first()
    low, high = menu.agg(F.min("price"), F.max("price")).first()
    specs = [
        _mix(mk, "menu_items", menu, "category", F.col("category")),
        _mix(mk, "menu_items", menu, "veg_or_nonveg", F.col("_veg"), by="category"),
    ]
    kids = Y.synthesize_children(tiers, "restaurant_id", (sizes["lo"], sizes["hi"]), specs,
                                 child_key="item_id", salt="menus")
    # A pair of tier and category that no menu has takes any price.
    rest = [_range(mk, "menu_items", menu, "price", "_tc"), Y.UniformBy("_any", {None: (low, high)}),
            Y.BetaOrder("popularity_score")]
    kids = kids.withColumn("_tc", F.concat_ws("|", "_tier", "category"))
    for spec in rest:
        kids = Y.add_column(kids, spec, "item_id", Y.SEED, "menus")
    kids = kids.withColumn("price", F.coalesce("price", "_any"))
    out = kids.select("item_id", "restaurant_id", F.concat(F.lit("item "), F.col("item_id"))
                      .alias("item_name"), "category", "veg_or_nonveg", "price",
                      "popularity_score")
    path = W.publish(out, os.path.join(mk.output_path("synthetic"), "menu_items"))
    return spark.read.parquet(path)
