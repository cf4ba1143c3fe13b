"""Synthesis of stand-in tables from column specifications.

``synthesize_table`` makes n keyed rows; ``synthesize_children`` makes a
random number of child rows per parent row.  Every value is a function of
a keyed draw (:mod:`cartwise.functions.draws`), so a table of any size is
made in parallel, identically on every run, with no data on the driver.  Specifications
fitted from data (weights of values, ranges per group) stay tables and are joined
to the draws, so the number of distinct values is not limited.

Specifications:

* :class:`Categorical` - a value drawn by weight (inverse CDF of one draw).
* :class:`Fitted` - a value drawn from a table of values and their shares.
* :class:`FittedRange` - a uniform number whose bounds per value of another column are a table.
* :class:`UniformBy` - a uniform number whose bounds depend on another column.
* :class:`HourWeightedTime` - a uniform day, an hour drawn by weight, a uniform second.
* :class:`BetaOrder` - Beta(a, b) for whole a, b: the a-th smallest of a + b - 1 uniforms.
* :class:`Constant` - the same value on every row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.draws import keyed_hash, keyed_uniform
from cartwise.operators.joins import dimension_join
from cartwise.operators.sampling import cumulative_intervals, pick_by_interval

SEED = 42


@dataclass
class Categorical:
    name: str
    values: list
    weights: list[float]
    by: str | None = None
    # Per value of ``by``: (values, weights) replacing the defaults.
    per: dict = field(default_factory=dict)


@dataclass
class Fitted:
    name: str
    intervals: DataFrame        # of :func:`value_intervals`, written to a table
    by: str | None = None       # the column whose values the intervals are kept for


@dataclass
class FittedRange:
    name: str
    ranges: DataFrame           # of :func:`value_ranges`, written to a table
    by: str
    places: int = 2


@dataclass
class UniformBy:
    name: str
    ranges: dict          # value of ``by`` (or None) -> (low, high)
    by: str | None = None
    places: int = 2
    scale: str | None = None    # optional column multiplying the draw's bounds


@dataclass
class HourWeightedTime:
    name: str
    start: str            # 'YYYY-MM-DD HH:MM:SS', wall-clock time
    days: int
    hour_weights: list[float] | None = None


@dataclass
class BetaOrder:
    name: str
    a: int = 2
    b: int = 5
    places: int = 4


@dataclass
class Constant:
    name: str
    value: object
    type: str


def _pick(u: Column, values: list, weights: list[float]) -> Column:
    total = float(sum(weights))
    if total <= 0:
        raise ValueError("weights must have a positive sum")
    expr, cum = None, 0.0
    for v, w in zip(values[:-1], weights[:-1]):
        cum += w / total
        expr = F.when(u < cum, F.lit(v)) if expr is None else expr.when(u < cum, F.lit(v))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def spec_column(spec, key: str, seed: int, salt: str) -> Column:
    """The column a specification produces for rows keyed by ``key``."""
    def u(tag: str = "") -> Column:
        return keyed_uniform(seed, f"{salt}:{spec.name}{tag}", key)

    if isinstance(spec, Categorical):
        base = _pick(u(), spec.values, spec.weights)
        if not spec.by or not spec.per:
            return base
        expr = None
        for v, (vals, wts) in spec.per.items():
            cond = F.col(spec.by) == F.lit(v)
            pick = _pick(u(), vals, wts)
            expr = F.when(cond, pick) if expr is None else expr.when(cond, pick)
        return expr.otherwise(base)
    if isinstance(spec, UniformBy):
        keyed = [(v, b) for v, b in spec.ranges.items() if v is not None and spec.by]
        default = spec.ranges.get(None)
        lo = hi = None
        for v, (a, b) in keyed:
            cond = F.col(spec.by) == F.lit(v)
            lo = F.when(cond, F.lit(float(a))) if lo is None else lo.when(cond, F.lit(float(a)))
            hi = F.when(cond, F.lit(float(b))) if hi is None else hi.when(cond, F.lit(float(b)))
        if default is not None:
            a, b = default
            lo = F.lit(float(a)) if lo is None else lo.otherwise(F.lit(float(a)))
            hi = F.lit(float(b)) if hi is None else hi.otherwise(F.lit(float(b)))
        value = lo + u() * (hi - lo)
        if spec.scale:
            value = value * F.col(spec.scale)
        return F.round(value, spec.places)
    if isinstance(spec, HourWeightedTime):
        start = F.lit(spec.start).cast("timestamp_ntz")
        day = F.floor(u(":day") * F.lit(spec.days))
        if spec.hour_weights:
            hour = _pick(u(":hour"), list(range(24)), spec.hour_weights)
        else:
            hour = F.floor(u(":hour") * F.lit(24))
        secs = day * 86400 + hour * 3600 + F.floor(u(":sec") * F.lit(3600))
        return F.timestamp_add("SECOND", secs.cast("long"), start)
    if isinstance(spec, BetaOrder):
        n = spec.a + spec.b - 1
        draws = F.array(*[u(f":{j}") for j in range(n)])
        return F.round(F.array_sort(draws)[spec.a - 1], spec.places)
    if isinstance(spec, Constant):
        return F.lit(spec.value).cast(spec.type)
    raise TypeError(f"unknown column specification {spec!r}")


def value_intervals(df: DataFrame, value: Column, by: Column | None = None) -> DataFrame:
    """(by, value, lo, hi): each value's interval in [0, 1), as wide as its share of the rows with the same ``by``."""
    by = F.lit(0) if by is None else by
    counts = df.groupBy(by.alias("by"), value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ordered = counts.withColumn("order", keyed_hash(SEED, "value", F.col("value").cast("string")))
    return cumulative_intervals(ordered, ["by"], "order", F.col("n"), ties=("value",)).select("by", "value", "lo", "hi")


def value_ranges(df: DataFrame, by: Column, value: str) -> DataFrame:
    """(by, low, high): the smallest and largest ``value`` of each group."""
    return df.groupBy(by.alias("by")).agg(F.min(value).cast("double").alias("low"), F.max(value).cast("double").alias("high"))


def add_column(df: DataFrame, spec, key: str, seed: int, salt: str) -> DataFrame:
    """``df`` with the column that a specification produces for rows keyed by ``key``."""
    draw = keyed_uniform(seed, f"{salt}:{spec.name}", key)
    if isinstance(spec, Fitted):
        by = F.lit(0) if spec.by is None else F.col(spec.by)
        cells = max(1, spec.intervals.count())
        table = spec.intervals.withColumnsRenamed({"by": "_by", "value": spec.name})
        return (pick_by_interval(df.withColumns({"u": draw, "_by": by}), table, ["_by"], cells)
                .select(*df.columns, spec.name))
    if isinstance(spec, FittedRange):
        ranges = spec.ranges.withColumnRenamed("by", spec.by)
        return (dimension_join(df, ranges, spec.by, "left", salt_cols=[key])
                .withColumn(spec.name, F.round(F.col("low") + draw * (F.col("high") - F.col("low")), spec.places))
                .select(*df.columns, spec.name))
    return df.withColumn(spec.name, spec_column(spec, key, seed, salt))


def synthesize_table(spark: SparkSession, n: int, columns: list, key: str = "row_id",
                     seed: int = SEED, salt: str = "table", first_id: int = 0) -> DataFrame:
    """n rows keyed ``first_id`` .. ``first_id + n - 1``, one column per specification.

    Specifications are applied in order, so one may depend on an earlier one.
    """
    df = spark.range(first_id, first_id + n).withColumnRenamed("id", key)
    for spec in columns:
        df = add_column(df, spec, key, seed, salt)
    return df


def synthesize_children(parents: DataFrame, parent_key: str, size: tuple[int, int],
                        columns: list, child_key: str = "child_id", seed: int = SEED,
                        salt: str = "children") -> DataFrame:
    """Between size[0] and size[1] child rows per parent, keyed parent * stride + position.

    The stride is the smallest power of ten above size[1], and at least 100, so
    that no two children share a key.

    Children carry their parent's columns, so specifications may depend on
    them (a menu item's price range on its restaurant's price tier).
    """
    lo, hi = size
    stride = max(100, 10 ** len(str(hi)))
    n = F.lit(lo) + F.floor(keyed_uniform(seed, f"{salt}:size", parent_key) * F.lit(hi - lo + 1))
    kids = parents.withColumn("_pos", F.explode(F.sequence(F.lit(1), n.cast("int"))))
    kids = kids.withColumn(child_key, F.col(parent_key) * F.lit(stride) + F.col("_pos")).drop("_pos")
    for spec in columns:
        kids = add_column(kids, spec, child_key, seed, salt)
    return kids
