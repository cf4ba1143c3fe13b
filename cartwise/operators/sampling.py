"""Repeatable weighted sampling operators.

All draws are keyed (:mod:`cartwise.functions.draws`), so results do not
depend on partitioning and can be restated in SQL.  Draws with replacement
pick the row whose cumulative-weight interval holds the draw; that interval
lookup is an equi-join on a grid of cells over [0, 1) followed by a range
filter, never a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.cleaning import clean_text
from cartwise.functions.draws import keyed_uniform, weighted_sample_key
from cartwise.operators.joins import dimension_join

SEED = 42
# Weight of each price tier (low, mid, high) by budget segment.
SEGMENT_TIER_WEIGHTS = {
    "budget": {"low": 0.60, "mid": 0.30, "high": 0.10},
    "mid": {"low": 0.20, "mid": 0.55, "high": 0.25},
    "premium": {"low": 0.05, "mid": 0.30, "high": 0.65},
}
UNLISTED_TIER_WEIGHT = 0.33
DEFAULT_SEGMENT = "mid"
DEFAULT_TIER = "mid"
# Keep rates of each add-on category, and their multipliers by budget segment.
ADDON_RATES = {"side": 0.60, "drink": 0.55, "dessert": 0.40}
BUDGET_MULTIPLIERS = {"budget": 0.7, "mid": 1.0, "premium": 1.3}
RATE_CAP = 0.95
# Decimal type for weights, so cumulative sums are exact.
WEIGHT = "decimal(20,4)"


def weighted_sample_per_group(df: DataFrame, group: list[str], weight: Column, u: Column,
                              n: int, tie: str) -> DataFrame:
    """``min(n, size)`` rows per group without replacement, in proportion to ``weight``.

    Rows are ranked by ``-ln(u) / weight`` (Efraimidis and Spirakis); rows of
    zero weight follow, by ``u``.  Adds ``sample_rank`` from 1.
    """
    key = weighted_sample_key(u, weight)
    w = Window.partitionBy(*group).orderBy(key.asc_nulls_last(), u.asc(), F.col(tie).asc())
    return df.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= n)


def preferred_sample(items: DataFrame, group: list[str], prefer: Column, weight: Column,
                     u: Column, n: int, tie: str) -> DataFrame:
    """:func:`weighted_sample_per_group` over the rows meeting ``prefer``, or the whole
    group when none does; adds ``from_preferred``."""
    flagged = items.withColumn("_pref", F.coalesce(prefer, F.lit(False)))
    any_pref = F.max(F.col("_pref").cast("int")).over(Window.partitionBy(*group)) == 1
    pool = (flagged.withColumn("from_preferred", any_pref)
            .where(F.col("_pref") | ~F.col("from_preferred")))
    return weighted_sample_per_group(pool, group, weight, u, n, tie).drop("_pref")


def cumulative_intervals(df: DataFrame, pool: list[str], order: str, weight: Column,
                         buckets: int = 1024, ties: tuple[str, ...] = ()) -> DataFrame:
    """Each row's cumulative-weight interval [lo, hi) in its pool, scaled to [0, 1).

    Running sums are exact decimals.  They are computed in two levels: totals
    per pool and block of ``order`` values (a small table), accumulated over
    blocks, plus a running sum within each block, so no task orders a whole
    pool.  Rows of zero weight own an empty interval.  ``ties`` order rows that
    share a value of ``order``.
    """
    o = F.col(order)
    w = df.withColumn("_w", weight.cast(WEIGHT))
    if pool:
        bounds = w.groupBy(*pool).agg(F.min(o).alias("_min"), F.max(o).alias("_max"))
        w = w.join(bounds, pool)
    else:
        stats = w.agg(F.min(o).alias("lo"), F.max(o).alias("hi")).first()
        w = w.withColumns({"_min": F.lit(stats["lo"]), "_max": F.lit(stats["hi"])})
    width = F.greatest(F.lit(1), F.ceil((F.col("_max") - F.col("_min") + 1) / F.lit(buckets)))
    w = w.withColumn("_blk", F.floor((o - F.col("_min")) / width)).drop("_min", "_max")
    blocks = w.groupBy(*pool, "_blk").agg(F.sum("_w").alias("_bw"))
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_bw").over(
        Window.partitionBy(*pool).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0).cast(WEIGHT))).withColumn("_total", F.sum("_bw").over(Window.partitionBy(*pool)))
    inner = F.sum("_w").over(Window.partitionBy(*pool, "_blk").orderBy(o, *ties)
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w = w.withColumn("_cum", inner).join(blocks.drop("_bw"), [*pool, "_blk"])
    hi = F.col("_before") + F.col("_cum")
    lo = hi - F.col("_w")
    return w.select(*df.columns,
                    (lo.cast("double") / F.col("_total").cast("double")).alias("lo"),
                    (hi.cast("double") / F.col("_total").cast("double")).alias("hi")) \
        .where(F.col("hi") > F.col("lo"))


def pick_by_interval(draws: DataFrame, intervals: DataFrame, pool: list[str],
                     cells: int | str) -> DataFrame:
    """Join each draw (``u`` and ``pool`` columns) to the interval row holding ``u``.

    Intervals are copied onto the grid cells they overlap and draws go to
    their own cell, so the join is on (pool, cell) and each cell holds few
    intervals.  ``cells`` is their number, or names the column of both tables
    that holds it per pool.
    """
    g = F.col(cells) if isinstance(cells, str) else F.lit(cells)
    spread = intervals.withColumn("_cell", F.explode(F.sequence(
        F.floor(F.col("lo") * g), F.least(F.floor(F.col("hi") * g), g - 1))))
    placed = draws.withColumn("_cell", F.floor(F.col("u") * g))
    return (placed.join(spread.drop(cells) if isinstance(cells, str) else spread, [*pool, "_cell"])
            .where((F.col("lo") <= F.col("u")) & (F.col("u") < F.col("hi")))
            .drop("_cell"))


def frequency_weighted_draws(diners: DataFrame, draws_per_row: int = 10,
                             seed: int = SEED) -> DataFrame:
    """``draws_per_row * rows`` draws with replacement, in proportion to order frequency."""
    spark = diners.sparkSession
    n_rows = diners.count()
    intervals = cumulative_intervals(diners.select("user_id", "order_frequency"), [],
                                     "user_id", F.col("order_frequency"))
    intervals = intervals.select("user_id", "lo", "hi")
    draws = spark.range(n_rows * draws_per_row).select(
        F.col("id").alias("draw_id"), keyed_uniform(seed, "draw", "id").alias("u"))
    cells = max(1, n_rows)
    return pick_by_interval(draws, intervals, [], cells).select("draw_id", "user_id")


def tier_weight(segment: Column, tier: Column) -> Column:
    """Weight of a price tier for a budget segment; unlisted tiers weigh 0.33."""
    expr = None
    for seg, tiers in SEGMENT_TIER_WEIGHTS.items():
        for t, wgt in tiers.items():
            cond = (segment == seg) & (tier == t)
            expr = F.when(cond, F.lit(wgt)) if expr is None else expr.when(cond, F.lit(wgt))
    return expr.otherwise(F.lit(UNLISTED_TIER_WEIGHT))


def clean_segment(col: str) -> Column:
    c = clean_text(col)
    return F.when(c.isin(*SEGMENT_TIER_WEIGHTS), c).otherwise(F.lit(DEFAULT_SEGMENT))


def assign_by_affinity(diners: DataFrame, restaurants: DataFrame, seed: int = SEED) -> DataFrame:
    """One restaurant per diner from their city, weighted by segment and price tier.

    A diner whose city is null or has no restaurant draws from all
    restaurants.  Pools depend only on (city, segment), so their intervals
    are computed once per pool over the catalogue, not per diner.
    """
    rest = restaurants.select(
        "restaurant_id", clean_text("city").alias("_city"),
        F.coalesce(clean_text("price_range"), F.lit(DEFAULT_TIER)).alias("_tier"))
    segments = F.array(*[F.lit(s) for s in SEGMENT_TIER_WEIGHTS])
    all_city = F.lit("\u0000all")
    both = (rest.withColumn("_pool", F.explode(F.array(F.col("_city"), all_city)))
            .withColumn("_seg", F.explode(segments)))
    intervals = cumulative_intervals(both, ["_pool", "_seg"], "restaurant_id",
                                     tier_weight(F.col("_seg"), F.col("_tier")))
    # A pool's grid has as many cells as the pool has restaurants.
    sizes = both.where(F.col("_seg") == DEFAULT_SEGMENT).groupBy("_pool").agg(F.count(F.lit(1)).alias("_cells"))
    cities = rest.select(F.col("_city").alias("_dc")).distinct().withColumn("_has", F.lit(True))
    d = diners.select("user_id", clean_text("city").alias("_dc"),
                      clean_segment("budget_segment").alias("_seg"))
    d = dimension_join(d, cities, "_dc", "left", salt_cols=["user_id"]).select(
        "user_id", "_seg",
        F.when(F.col("_has"), F.col("_dc")).otherwise(all_city).alias("_pool"),
        keyed_uniform(seed, "assign", "user_id").alias("u"))
    intervals = intervals.select("_pool", "_seg", "restaurant_id", "lo", "hi").join(sizes, "_pool")
    return pick_by_interval(dimension_join(d, sizes, "_pool", "inner", salt_cols=["user_id"]), intervals,
                            ["_pool", "_seg"], "_cells").select("user_id", "restaurant_id")


def addon_rate_sample(orders: DataFrame, diners: DataFrame, seed: int = SEED,
                      rates: dict = ADDON_RATES, multipliers: dict = BUDGET_MULTIPLIERS,
                      cap: float = RATE_CAP) -> DataFrame:
    """Kept (order, add-on category) pairs, each kept with probability min(rate * mult, cap)."""
    seg = clean_text("budget_segment")
    mult = None
    for s, m in multipliers.items():
        mult = (F.when(seg == s, F.lit(m)) if mult is None else mult.when(seg == s, F.lit(m)))
    segs = diners.select("user_id", mult.alias("_mult"))
    o = dimension_join(orders.select("order_id", "user_id"), segs, "user_id", "left",
                       salt_cols=["order_id"])
    rate = None
    cat = F.col("category")
    for c, r in rates.items():
        rate = F.when(cat == c, F.lit(r)) if rate is None else rate.when(cat == c, F.lit(r))
    dec = "decimal(10,4)"
    p = F.least(rate.cast(dec) * F.coalesce(F.col("_mult"), F.lit(multipliers[DEFAULT_SEGMENT]))
                .cast(dec), F.lit(cap).cast(dec)).cast("double")
    pairs = o.withColumn("category", F.explode(F.array(*[F.lit(c) for c in rates])))
    return (pairs.withColumn("p", p)
            .where(keyed_uniform(seed, "addon", "order_id", "category") < F.col("p"))
            .select("order_id", "category", "p"))
