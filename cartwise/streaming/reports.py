"""Reports kept current from summaries of what arrived."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import summaries as D
from cartwise.plans.context import Marketplace
from cartwise.plans.profiles import valued_orders
from cartwise.sources import workspace as W
from cartwise.streaming import feeds as S


def weekly_city_report(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly orders, distinct diners and order value percentiles per city, from stored daily summaries.

    Only orders that are new since the last run are read, each once; late ones are added to the
    summary of their own day.  An order's value is the sum of the lines that are there when it is
    summarised, so deliver lines before or with their orders.
    """
    mk = Marketplace(spark, base)
    root = os.path.join(mk.stream_root, "weekly_city_report")
    log = os.path.join(root, "deliveries")
    orders = S.read_feed_stream(spark, base, "food_orders", max_files_per_trigger).dropDuplicates(["order_id"])

    def summarise(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        first, last = batch.agg(F.min("order_id"), F.max("order_id")).first()
        if first is not None:
            # Order ids grow in time, so this bound spares the scan most old lines.
            lines = mk.order_lines.where(F.col("order_id").between(first, last))
            own = lines.join(batch.select("order_id"), "order_id", "left_semi")
            S.append_batch(D.daily_summaries(valued_orders(batch, own)), log, batch_id)
        batch.unpersist()

    S.run_to_end(orders.writeStream.foreachBatch(summarise), os.path.join(root, "checkpoint"))
    delivered = S.read_log(spark, log)
    if delivered is None:
        delivered = D.daily_summaries(valued_orders(mk.orders.where(F.lit(False)), mk.order_lines))
    path = W.publish(D.merged(delivered, "day", "city"), os.path.join(root, "daily"))
    return D.weekly_report(spark.read.parquet(path))
