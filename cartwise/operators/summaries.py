"""Order summaries that add up: counts, distinct diners and value percentiles without old orders.

A summary holds a count and two sketches: HyperLogLog for distinct diners (standard error 0.8%)
and KLL for order values (rank error about 0.3%).  Summaries of any days or deliveries merge into the summary
of all their orders together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DINER_SKETCH_BITS = 14
VALUE_SKETCH_SIZE = 1_000


def daily_summaries(orders: DataFrame) -> DataFrame:
    """One summary per day and city of distinct ``orders`` with total_order_value.

    Orders without a timestamp are left out; a null city is a city of its own.
    """
    return (orders.where(F.col("order_timestamp").isNotNull())
            .groupBy(F.to_date("order_timestamp").alias("day"), "city").agg(
                F.count(F.lit(1)).alias("n_orders"),
                F.hll_sketch_agg("user_id", DINER_SKETCH_BITS).alias("diners"),
                F.kll_sketch_agg_double("total_order_value", VALUE_SKETCH_SIZE).alias("order_values")))


def merged(summaries: DataFrame, *by) -> DataFrame:
    """The summaries of each group of ``by`` as one."""
    return summaries.groupBy(*by).agg(
        F.sum("n_orders").alias("n_orders"), F.hll_union_agg("diners").alias("diners"),
        F.kll_merge_agg_double("order_values", VALUE_SKETCH_SIZE).alias("order_values"))


def weekly_report(daily: DataFrame) -> DataFrame:
    """Orders, distinct diners, and median and 95th percentile of order value per week (from Monday) and city."""
    week = F.date_trunc("week", F.col("day").cast("timestamp_ntz")).cast("date").alias("week_start")
    valued = F.kll_sketch_get_n_double("order_values") > 0
    return merged(daily, week, "city").select(
        "week_start", "city", "n_orders", F.hll_sketch_estimate("diners").alias("n_diners"),
        *[F.when(valued, F.kll_sketch_get_quantile_double("order_values", F.lit(q))).alias(name)
          for q, name in ((0.5, "p50"), (0.95, "p95"))])
