"""Profiles of the feeds: value mixes, group sizes, demand by hour, order values.

Every profile is one aggregate over the feed (partial aggregation on the
map side), followed by arithmetic on its few result rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.cleaning import clean_text
from cartwise.functions.timefn import hour_of_day
from cartwise.operators.ranking import share_of_total

# Peak periods as inclusive ranges of the hour of day.
PEAKS = (("lunch", 12, 14), ("dinner", 19, 21))


def value_distribution(df: DataFrame, value: Column, name: str, count_name: str) -> DataFrame:
    """Count and share of each non-null value; nulls are left out of both."""
    counts = (df.select(value.alias(name)).where(F.col(name).isNotNull())
              .groupBy(name).agg(F.count(F.lit(1)).alias(count_name)))
    return counts.select(name, count_name, share_of_total(count_name).alias("share"))


def cleaned_distribution(df: DataFrame, col: str, count_name: str) -> DataFrame:
    """:func:`value_distribution` of ``col`` trimmed and lower-cased."""
    return value_distribution(df, clean_text(col), col, count_name)


def group_size_stats(df: DataFrame, key: str, prefix: str, unit: str) -> DataFrame:
    """Number of groups and the least, greatest and mean rows per group."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_size"))
    return sizes.agg(
        F.count(F.lit(1)).alias(f"n_{prefix}"),
        F.min("_size").alias(f"min_{unit}"),
        F.max("_size").alias(f"max_{unit}"),
        F.avg("_size").alias(f"mean_{unit}"))


def group_members(df: DataFrame, keys: list[str], value: str, list_name: str,
                  count_name: str) -> DataFrame:
    """Per group, its values as an ascending list and their number.

    Meant for catalogue groups (a menu, a city's restaurants), whose size is
    bounded by the catalogue, not by order volume.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.array_sort(F.collect_list(value)).alias(list_name))


def hourly_demand(orders: DataFrame) -> DataFrame:
    """Distinct timed orders per hour of day."""
    return (orders.where(F.col("order_timestamp").isNotNull())
            .groupBy(hour_of_day("order_timestamp").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("n_orders")))


def peak_share(orders: DataFrame, peaks=PEAKS) -> DataFrame:
    """Count and share of distinct timed orders in each peak period (hours inclusive)."""
    timed = orders.where(F.col("order_timestamp").isNotNull())
    hour = F.hour("order_timestamp")
    aggs = [F.count(F.lit(1)).alias("_all")]
    aggs += [F.count(F.when(hour.between(a, b), 1)).alias(f"_{name}") for name, a, b in peaks]
    wide = timed.agg(*aggs)
    stack = ", ".join(f"'{name}', `_{name}`" for name, _, _ in peaks)
    long = wide.selectExpr("_all", f"stack({len(peaks)}, {stack}) AS (period, n_orders)")
    return long.select("period", F.col("n_orders").cast("long").alias("n_orders"),
                       F.try_divide(F.col("n_orders"), F.col("_all")).cast("double").alias("share"))


def rounded_share(n: str, total: Column, places: int = 3) -> Column:
    """n / total rounded half away from zero, computed exactly in integers."""
    scale = 10 ** places
    num = F.col(n) * F.lit(2 * scale) + total
    return (F.floor(num / (F.lit(2) * total)) / F.lit(scale)).cast("double")


def order_totals(lines: DataFrame) -> DataFrame:
    """order_id, n_lines, total_order_value from distinct lines.

    The value sums ``item_price * quantity`` in exact decimals, with a null
    quantity read as 1 and unpriced lines left out; it is null when no line
    is priced.
    """
    price = F.col("item_price").cast("decimal(18,2)")
    qty = F.coalesce(F.col("quantity"), F.lit(1)).cast("decimal(10,0)")
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.round(F.sum(price * qty), 2).cast("double").alias("total_order_value"))
