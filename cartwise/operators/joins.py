"""Joins against dimension tables, with a checked broadcast and hot-key salting.

A dimension is broadcast only if Spark's own estimate, from the sizes of the files
behind it, is small; no job runs to find out.  Otherwise the join is a
shuffle join in which rows without a key, which match nothing, are dealt over all
tasks, and keys that carry more than ``rows_per_task`` fact rows
(a chain restaurant with a fifth of all orders, a best-selling item) are
split over several tasks: the fact rows of a hot key are spread over salts and
the dimension rows of that key are copied once per salt.  The table of hot
keys has at most ``fact rows / rows_per_task`` rows, so broadcasting it is safe.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions estimated at up to this many bytes are broadcast to every task.
BROADCAST_BYTES = 64 << 20
# A key with more fact rows than this is split over several tasks.
ROWS_PER_TASK = 1_000_000
# Rows without a key are dealt over this many salts.
NULL_SALTS = 1_000


def is_small(df: DataFrame, max_bytes: int | None = None) -> bool:
    """True when Spark estimates ``df`` at no more than ``max_bytes``.

    Estimates of filtered or grouped tables are those of their inputs, so they
    err on the large side.
    """
    max_bytes = BROADCAST_BYTES if max_bytes is None else max_bytes
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max_bytes


def input_bytes(df: DataFrame) -> int | None:
    """Bytes of all tables behind ``df``, or None if Spark does not know them."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return total if total < 1 << 60 else None


def dimension_join(fact: DataFrame, dim: DataFrame, keys: list[str] | str,
                   how: str = "inner", max_broadcast_bytes: int | None = None,
                   rows_per_task: int | None = None,
                   salt_cols: list[str] | None = None,
                   keep_salt: bool = False, counts: DataFrame | None = None) -> DataFrame:
    """Join a large fact table to a dimension keyed by ``keys``.

    ``how`` is ``inner`` or ``left`` (fact rows are never multiplied or lost
    beyond what the join itself does).  ``salt_cols`` name fact columns that
    spread a hot key's rows; by default all fact columns are hashed.
    ``counts`` (keys and ``count``) tells how often keys occur, where that is known without
    computing ``fact`` twice.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows_per_task = ROWS_PER_TASK if rows_per_task is None else rows_per_task
    if is_small(dim, max_broadcast_bytes):
        return fact.join(F.broadcast(dim), keys, how)
    counts = fact.groupBy(*keys).count() if counts is None else counts
    hot = (counts.where(F.col("count") > rows_per_task)
           .select(*keys, F.ceil(F.col("count") / rows_per_task).cast("int").alias("_n_salt")))
    # With keep_salt the result carries ``_salt`` and stays partitioned by
    # (keys, _salt), so a later per-group step can run without another
    # shuffle by partitioning on the salt too (a group never spans salts
    # when ``salt_cols`` determine the group).
    spread = salt_cols or fact.columns
    no_key = reduce(or_, [F.col(k).isNull() for k in keys])
    fact_s = (fact.join(F.broadcast(hot), keys, "left")
              .withColumn("_salt", F.when(no_key, F.pmod(F.xxhash64(*spread), F.lit(NULL_SALTS)))
                          .when(F.col("_n_salt").isNull(), F.lit(0).cast("long"))
                          .otherwise(F.pmod(F.xxhash64(*spread), F.col("_n_salt").cast("long"))))
              .drop("_n_salt"))
    dim_s = (dim.join(F.broadcast(hot), keys, "left")
             .withColumn("_salt", F.explode(F.sequence(
                 F.lit(0).cast("long"), F.coalesce(F.col("_n_salt"), F.lit(1)).cast("long") - 1)))
             .drop("_n_salt"))
    joined = fact_s.join(dim_s, keys + ["_salt"], how)
    return joined if keep_salt else joined.drop("_salt")
