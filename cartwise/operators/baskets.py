"""From raw orders and lines to sequenced baskets and cart snapshots.

A basket line is a distinct order line (exact repeats once) with an item, of
an order that exists with a timestamp.  Each order's lines are put in the
cart order main, side, drink, dessert, unknown last; an eligible order (two
or more basket lines) yields one snapshot after its first line and one after
its second.  Every per-order step runs on data partitioned by ``order_id``,
so after the one shuffle of the lines no further exchange is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.cleaning import (
    CATEGORIES,
    category_priority,
    known_category,
    known_veg_flag,
    veg_preference_or_mixed,
)
from cartwise.functions.timefn import hour_of_day, weekday_monday0
from cartwise.operators.joins import dimension_join, input_bytes

PREFIXES = (1, 2)
# Stored bytes of order lines that one task gets: some 100,000 lines, or two million candidates.
TASK_BYTES = 512 << 10


def distinct_orders(food_orders: DataFrame, beside: DataFrame | None = None) -> DataFrame:
    """One row per order_id; rows sharing an order_id are exact copies.

    With ``beside``, a table of order lines, the orders are dealt over the same tasks as
    :func:`distinct_lines` of it, so that a join of both shuffles neither again.
    """
    tasks = None if beside is None else line_tasks(beside)
    dealt = food_orders if tasks is None else food_orders.repartition(tasks, "order_id")
    return dealt.dropDuplicates(["order_id"])


def line_tasks(order_lines: DataFrame) -> int | None:
    """How many tasks the lines need, or None when Spark's own number of partitions is enough."""
    tasks = math.ceil((input_bytes(order_lines) or 0) / TASK_BYTES)
    return tasks if tasks > int(order_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """One row per (order_id, line_no); rows sharing both are exact copies.

    Lines are hash-partitioned by ``order_id`` once, and the deduplication
    runs inside that partitioning: every later per-order step (sequencing,
    gathering carts, totals) reuses it, so the lines are shuffled only once.
    More lines are dealt over more tasks, so that a task's memory does not grow with them.
    """
    tasks = line_tasks(order_lines)
    dealt = order_lines.repartition("order_id") if tasks is None else order_lines.repartition(tasks, "order_id")
    return dealt.dropDuplicates(["order_id", "line_no"])


def menu_catalogue(menu_items: DataFrame) -> DataFrame:
    """Menu items with cleaned labels, for joins by item_id."""
    return menu_items.select(
        "item_id",
        "restaurant_id",
        known_category("category").alias("category"),
        F.col("price").alias("catalogue_price"),
        "popularity_score",
        known_veg_flag("veg_or_nonveg").alias("veg_or_nonveg"),
    )


def enrich_order_lines(order_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Distinct order lines with their catalogue category, price, popularity and veg flag.

    Lines whose item is null or unknown keep null item columns.
    """
    menu = menu_catalogue(menu_items).drop("restaurant_id")
    lines = distinct_lines(order_lines)
    return dimension_join(lines, menu, "item_id", "left",
                          salt_cols=["order_id", "line_no"]).select(
        "order_id", "line_no", "item_id", "quantity", "item_price",
        "category", "catalogue_price", "popularity_score", "veg_or_nonveg")


def timed_orders(food_orders: DataFrame, beside: DataFrame | None = None) -> DataFrame:
    """Distinct orders that have a timestamp, dealt as by :func:`distinct_orders`."""
    return distinct_orders(food_orders, beside).where(F.col("order_timestamp").isNotNull())


def basket_lines(food_orders: DataFrame, order_lines: DataFrame,
                 menu_items: DataFrame) -> DataFrame:
    """Enriched basket lines: distinct, with an item, of a timed order."""
    lines = enrich_order_lines(order_lines.where(F.col("item_id").isNotNull()), menu_items)
    orders = timed_orders(food_orders, order_lines).select("order_id")
    return lines.join(orders, "order_id", "left_semi")


def eligible_baskets(lines: DataFrame, min_lines: int = 2) -> DataFrame:
    """Orders with at least ``min_lines`` basket lines; a repeated item counts twice."""
    return (lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"))
            .where(F.col("n_lines") >= min_lines))


def sequence_baskets(lines: DataFrame, priority=CATEGORIES) -> DataFrame:
    """Number each order's lines in the assumed cart order.

    Category priority first (unknown last), then ``line_no``, then ``item_id``.
    """
    w = Window.partitionBy("order_id").orderBy(
        category_priority("category", priority).asc_nulls_last(),
        F.col("line_no").asc(), F.col("item_id").asc())
    return lines.withColumn("position", F.row_number().over(w))


def order_carts(sequenced: DataFrame, prefixes=PREFIXES) -> DataFrame:
    """One row per eligible order: its first lines in cart order and its final items.

    Only the first ``max(prefixes)`` lines are collected per order, so the
    arrays stay small however large a basket is.
    """
    top = max(prefixes)
    first = F.when(F.col("position") <= top, F.struct(
        "position", "item_id",
        F.coalesce(F.col("catalogue_price").cast("decimal(18,2)"),
                   F.lit(0).cast("decimal(18,2)")).alias("price"),
        "category"))
    return (sequenced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_set("item_id")).alias("final_item_ids"),
        F.array_sort(F.collect_list(first)).alias("first_lines"))
        .where(F.col("n_lines") >= 2))


def cart_snapshots(carts: DataFrame, prefixes=PREFIXES) -> DataFrame:
    """Two snapshots per eligible order, after its first and its second line.

    ``snapshot_id = order_id * max(prefixes) + prefix - 1`` depends only on the
    order, so ids never change with sampling or partitioning.
    """
    top = max(prefixes)
    snaps = carts.withColumn("prefix", F.explode(F.array(*[F.lit(p) for p in prefixes])))
    cart = F.slice("first_lines", 1, F.col("prefix"))
    return snaps.select(
        (F.col("order_id") * top + F.col("prefix") - 1).alias("snapshot_id"),
        "order_id",
        F.col("prefix").cast("int").alias("prefix"),
        F.transform(cart, lambda x: x["item_id"]).alias("cart_item_ids"),
        "final_item_ids",
        F.aggregate(cart, F.lit(0).cast("decimal(28,2)"),
                    lambda acc, x: (acc + x["price"]).cast("decimal(28,2)")).alias("_cart_value"),
        F.exists(cart, lambda x: F.coalesce(x["category"] == "drink", F.lit(False)))
        .cast("int").alias("has_drink"),
        F.exists(cart, lambda x: F.coalesce(x["category"] == "dessert", F.lit(False)))
        .cast("int").alias("has_dessert"),
    )


def order_context(food_orders: DataFrame, diners: DataFrame, beside: DataFrame | None = None) -> DataFrame:
    """Timed orders with the diner's veg preference (mixed when unknown) and time features.

    ``beside`` names the order lines that the orders are joined to, see :func:`distinct_orders`.
    """
    prefs = diners.select("user_id", veg_preference_or_mixed("veg_preference").alias("_pref"))
    orders = timed_orders(food_orders, beside).select(
        "order_id", "order_timestamp", "user_id", "restaurant_id")
    joined = dimension_join(orders, prefs, "user_id", "left", salt_cols=["order_id"])
    return joined.select(
        "order_id", "order_timestamp", "user_id", "restaurant_id",
        F.coalesce(F.col("_pref"), F.lit("mixed")).alias("veg_preference"),
        hour_of_day("order_timestamp").alias("hour_of_day"),
        weekday_monday0("order_timestamp").alias("weekday"))


def order_preferences(food_orders: DataFrame, diners: DataFrame) -> DataFrame:
    """Every distinct order with its diner's cleaned veg preference, mixed when unknown."""
    prefs = diners.select("user_id", veg_preference_or_mixed("veg_preference").alias("_pref"))
    orders = distinct_orders(food_orders).select("order_id", "user_id")
    joined = dimension_join(orders, prefs, "user_id", "left", salt_cols=["order_id"])
    return joined.select("order_id", "user_id",
                         F.coalesce(F.col("_pref"), F.lit("mixed")).alias("veg_preference"))


def snapshot_features(snapshots: DataFrame, context: DataFrame) -> DataFrame:
    """Snapshots with the order's context and the cart's value, size and flags."""
    return snapshots.join(context, "order_id", "inner").select(
        "snapshot_id", "order_id", "order_timestamp", "user_id", "restaurant_id",
        F.round(F.col("_cart_value"), 2).cast("double").alias("cart_value"),
        F.col("prefix").cast("long").alias("cart_item_count"),
        "has_drink", "has_dessert", "hour_of_day", "weekday",
        "veg_preference", "cart_item_ids", "final_item_ids")


def checkout_carts(food_orders: DataFrame, order_lines: DataFrame, menu_items: DataFrame,
                   diners: DataFrame) -> DataFrame:
    """Every order's whole basket as one cart, with the features of a cart snapshot.

    ``snapshot_id`` is the order's id: an order has one cart at checkout.
    """
    lines = enrich_order_lines(order_lines.where(F.col("item_id").isNotNull()), menu_items)
    price = F.coalesce(F.col("catalogue_price").cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    carts = lines.groupBy("order_id").agg(
        F.collect_set("item_id").alias("cart_item_ids"),
        F.sum(price).cast("double").alias("cart_value"),
        F.count(F.lit(1)).alias("cart_item_count"),
        *[F.max(F.coalesce(F.col("category") == c, F.lit(False)).cast("int")).alias(f"has_{c}")
          for c in ("drink", "dessert")])
    return carts.join(order_context(food_orders, diners, order_lines), "order_id").withColumn(
        "snapshot_id", F.col("order_id"))
