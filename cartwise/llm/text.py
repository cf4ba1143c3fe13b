"""Column expressions and helpers that several text operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.sources.workspace import new_version_name, shared_root

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Later steps then neither recompute it nor lose it with an executor.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read from there.

    Like :func:`settled`, but columnar and compressed, for tables with long arrays, and
    with a size that Spark knows.
    """
    path = os.path.join(shared_root(df.sparkSession), "cartwise", "steps", new_version_name())
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def short_batches(spark: SparkSession, rows: int = 500) -> None:
    """Let the session hand Python workers ``rows`` rows at a time.

    Its default of 10,000 suits numbers; as many whole texts, with their tokens,
    take hundreds of megabytes in every worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
