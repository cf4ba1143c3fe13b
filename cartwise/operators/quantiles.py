"""Exact order statistics and quantiles without a global sort.

``kth_smallest`` narrows a value range with histograms: each pass counts the
rows in at most ``buckets`` equal-width buckets of the current range, brings
those counts (never rows) to the driver, and keeps the bucket that holds the
wanted position.  A 64-bit range of width W needs about log_buckets(W) passes,
four for a year of microsecond timestamps, and every pass is a distributed
aggregate with partial counts on the map side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def kth_smallest(df: DataFrame, value: Column, k: int, buckets: int = BUCKETS,
                 weight: Column | None = None) -> int | None:
    """The zero-based ``k``-th smallest of the non-null long ``value`` (repeats kept).

    With ``weight``, each row stands for that many repeats of its value (a
    table of value counts).  Returns None when there are at most k values.
    """
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    vals = df.select(value.cast("long").alias("_v"), w.alias("_n")).where(F.col("_v").isNotNull())
    stats = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"),
                     F.sum("_n").alias("n")).first()
    if stats is None or stats["n"] is None or stats["n"] <= k:
        return None
    lo, hi, rank = stats["lo"], stats["hi"], k
    while lo < hi:
        width = max(1, math.ceil((hi - lo + 1) / buckets))
        hist = (vals.where(F.col("_v").between(lo, hi))
                .groupBy(F.floor((F.col("_v") - F.lit(lo)) / F.lit(width)).alias("b"))
                .agg(F.sum("_n").alias("count")).collect())
        seen = 0
        for row in sorted(hist, key=lambda r: r["b"]):
            if seen + row["count"] > rank:
                rank -= seen
                lo, hi = lo + row["b"] * width, min(hi, lo + row["b"] * width + width - 1)
                break
            seen += row["count"]
        if width == 1:
            return lo
    return lo


def exact_quantile(df: DataFrame, col: str, q: float, scale: int = 100) -> float | None:
    """Linear-interpolation quantile at position ``q * (n - 1)`` of a decimal column.

    Values are compared as integers after multiplying by ``scale`` (cents for
    money), so the result is exact for values with that many decimals.  The
    column is first reduced to (value, count) pairs, one pass over ``df``;
    the search passes then read only those pairs, whose number is bounded by
    the value range, not by the rows.
    """
    scaled = F.round(F.col(col) * F.lit(scale)).cast("long")
    counts = (df.select(scaled.alias("_s")).where(F.col("_s").isNotNull())
              .groupBy("_s").agg(F.count(F.lit(1)).alias("_c")).persist())
    try:
        n = counts.agg(F.sum("_c")).first()[0] or 0
        if n == 0:
            return None
        pos = q * (n - 1)
        lo_i = math.floor(pos)
        hi_i = min(n - 1, lo_i + 1)
        v_lo = kth_smallest(counts, F.col("_s"), lo_i, weight=F.col("_c"))
        frac = pos - lo_i
        if frac == 0 or hi_i == lo_i:
            return v_lo / scale
        v_hi = kth_smallest(counts, F.col("_s"), hi_i, weight=F.col("_c"))
        return (v_lo + frac * (v_hi - v_lo)) / scale
    finally:
        counts.unpersist()


def percentile_summary(df: DataFrame, col: str, by: list[str] | tuple = (),
                       qs: tuple = (0.5, 0.95, 0.99),
                       names: tuple = ("p50", "p95", "p99"), nearest: bool = False) -> DataFrame:
    """Exact interpolated percentiles, mean and max of ``col`` per group of ``by``.

    Percentile q is linear interpolation at position q * (n - 1) of the sorted
    non-null values (numpy's default); with ``nearest``, the value at the nearest
    position, so that every percentile is an actual value.  Values are first counted per group and
    distinct value, with partial counts on the map side, so a group holding a
    third of all rows costs no more than its number of distinct values; only
    those (value, count) pairs are ordered, by a window over the group.
    """
    by = list(by)
    v = F.col(col)
    counts = (df.where(v.isNotNull()).groupBy(*by, col)
              .agg(F.count(F.lit(1)).alias("_c")))
    order = Window.partitionBy(*by).orderBy(col)
    whole = Window.partitionBy(*by)
    cum = (counts.withColumn("_hi", F.sum("_c").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_lo", F.col("_hi") - F.col("_c"))
        .withColumn("_n", F.sum("_c").over(whole)))
    aggs = [F.first("_n").alias("n"),
            (F.sum(v * F.col("_c")) / F.first("_n")).alias("mean"),
            F.max(v).alias("max")]
    for q, name in zip(qs, names):
        pos = F.lit(q) * (F.col("_n") - 1)
        pos = F.round(pos) if nearest else pos
        i_lo = F.floor(pos)
        i_hi = F.least(i_lo + 1, F.col("_n") - 1)
        at = lambda i: F.max(F.when((F.col("_lo") <= i) & (i < F.col("_hi")), v))
        aggs += [at(i_lo).alias(f"_{name}_lo"), at(i_hi).alias(f"_{name}_hi"),
                 F.first(pos - i_lo).alias(f"_{name}_f")]
    res = cum.groupBy(*by).agg(*aggs)
    outs = [F.col(f"_{n}_lo") + F.col(f"_{n}_f") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))
            for n in names]
    return res.select(*by, F.col("n").cast("long").alias("n"),
                      *[o.cast("double").alias(n) for o, n in zip(outs, names)],
                      F.col("mean").cast("double").alias("mean"),
                      F.col("max").cast("double").alias("max"))
