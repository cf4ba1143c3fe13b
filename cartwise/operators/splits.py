"""Time splits of snapshots and orders.

Both splits find an exact order statistic with :func:`kth_smallest` (a few
histogram passes, no global sort), then label every row with two filters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.timefn import epoch_micros, from_epoch_micros
from cartwise.operators.quantiles import kth_smallest
from cartwise.operators.ranking import share_of_total

RATIO = 0.8


def _check_ratio(ratio: float) -> None:
    if not 0 < ratio < 1:
        raise ValueError(f"split ratio must lie strictly between 0 and 1, got {ratio}")


def wall_clock(micros: int | None) -> Column:
    """A TIMESTAMP_NTZ value from microseconds since 1970, or null.

    Cutoffs stay numbers on the driver: a Python datetime would be read in the
    driver's own time zone.
    """
    return from_epoch_micros(F.lit(micros).cast("long"))


def snapshot_cutoff(headers: DataFrame, ratio: float = RATIO) -> int | None:
    """The timestamp at zero-based position floor(n * ratio) among snapshot timestamps,
    in microseconds since 1970."""
    _check_ratio(ratio)
    n = headers.count()
    if n == 0:
        return None
    k = math.floor(n * ratio)
    return kth_smallest(headers, epoch_micros("order_timestamp"), k)


def temporal_split(headers: DataFrame, ratio: float = RATIO) -> DataFrame:
    """Label each snapshot train (before the cutoff) or test (at or after it).

    Ties at the cutoff go to test, so both snapshots of an order share a side.
    """
    return label_split(headers, snapshot_cutoff(headers, ratio))


def is_test(cutoff: int | None) -> Column:
    """True for rows on the test side of ``cutoff`` (all rows when there is none)."""
    if cutoff is None:
        return F.lit(True)
    return F.col("order_timestamp") >= wall_clock(cutoff)


def label_split(headers: DataFrame, cutoff) -> DataFrame:
    """snapshot_id, order_timestamp, split and cutoff for a known cutoff."""
    cut = wall_clock(cutoff)
    return headers.select(
        "snapshot_id", "order_timestamp",
        F.when(F.col("order_timestamp") < cut, "train").otherwise("test").alias("split"),
        cut.alias("cutoff"))


def positional_split(orders: DataFrame, ratio: float = RATIO) -> DataFrame:
    """The first floor(n * ratio) timed orders by (order_timestamp, order_id) are train.

    ``orders`` holds distinct orders with a timestamp.  ``split_date`` is the
    first test order's timestamp; orders sharing it may fall on both sides.
    """
    _check_ratio(ratio)
    n = orders.count()
    k = math.floor(n * ratio)
    ts = epoch_micros("order_timestamp")
    t_star = kth_smallest(orders, ts, k)
    if t_star is None:
        return orders.select("order_id", "order_timestamp",
                             F.lit("train").alias("split"),
                             F.lit(None).cast("timestamp_ntz").alias("split_date"))
    before = orders.where(ts < F.lit(t_star)).count()
    same = orders.where(ts == F.lit(t_star))
    id_star = kth_smallest(same, F.col("order_id"), k - before)
    split_date = wall_clock(t_star)
    is_train = (ts < F.lit(t_star)) | ((ts == F.lit(t_star)) & (F.col("order_id") < F.lit(id_star)))
    return orders.select(
        "order_id", "order_timestamp",
        F.when(is_train, "train").otherwise("test").alias("split"),
        split_date.alias("split_date"))


def snapshot_headers(carts: DataFrame) -> DataFrame:
    """One row per cart of a stored training table: time, cart value and size, candidates, positives."""
    return carts.select("snapshot_id", "order_timestamp", "cart_value", "cart_item_count",
                        "n_candidates", "n_positives")


def split_summary(split: DataFrame, rows: DataFrame) -> DataFrame:
    """Per side: cutoff, training rows, snapshots and their shares."""
    per_snapshot = rows.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("_rows"))
    joined = split.join(per_snapshot, "snapshot_id", "inner")
    sides = joined.groupBy("split").agg(
        F.first("cutoff").alias("cutoff"),
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_snapshots"))
    return sides.select(
        "split", "cutoff", "n_rows", "n_snapshots",
        share_of_total("n_rows").alias("row_share"),
        share_of_total("n_snapshots").alias("snapshot_share"))


def split_summary_from_headers(headers: DataFrame, cutoff) -> DataFrame:
    """:func:`split_summary` from snapshot headers (one row per snapshot, with its
    candidate count), labelled by the cutoff without a join."""
    side = F.when(is_test(cutoff), F.lit("test")).otherwise(F.lit("train"))
    sides = headers.groupBy(side.alias("split")).agg(
        F.sum("n_candidates").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_snapshots"))
    return sides.select(
        "split", wall_clock(cutoff).alias("cutoff"), "n_rows", "n_snapshots",
        share_of_total("n_rows").alias("row_share"),
        share_of_total("n_snapshots").alias("snapshot_share"))
