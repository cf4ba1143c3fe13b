"""Loading the raw feeds with declared schemas, and writing result tables."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cartwise.sources.schemas import RAW_SCHEMAS
from cartwise.sources.workspace import latest_version, new_version_name, publish


def _fmt_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.rstrip("/").endswith(".csv") else "parquet"


def read_table(spark: SparkSession, path: str, table: str, fmt: str | None = None) -> DataFrame:
    """Read one feed with its declared schema; Parquet, or CSV with a header."""
    reader = spark.read.schema(RAW_SCHEMAS[table])
    fmt = _fmt_of(path, fmt)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the newest version of the table at ``path``; return the version's path.

    Each write adds a complete version folder that replaces earlier ones for
    readers (:func:`read_latest`), so a rerun after a failure never mixes
    with partial output and nothing already written is deleted.  CSV output
    has a header and keeps the column order of ``df``.
    """
    if fmt == "csv":
        version = os.path.join(path, new_version_name())
        writer = df.write.mode("errorifexists").option("header", True)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.csv(version)
        return version
    return publish(df, path, fmt, partition_by)


def read_latest(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version written by :func:`write_table`, with ``table``'s schema."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version under {path}")
    return read_table(spark, version, table, fmt)


@dataclass
class Feeds:
    """The five raw feeds of one marketplace snapshot.

    ``base`` is a folder holding ``<table>.parquet`` (file or folder) per feed.
    Tables are read lazily with their declared schemas; nothing is cached, so
    Catalyst prunes columns and pushes filters into every scan.
    """

    spark: SparkSession
    base: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def path(self, table: str) -> str:
        return os.path.join(self.base, f"{table}.{self.fmt}")

    def raw(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.path(table), table, self.fmt)
        return self._cache[table]

    @property
    def restaurants(self) -> DataFrame:
        return self.raw("restaurants")

    @property
    def menu_items(self) -> DataFrame:
        return self.raw("menu_items")

    @property
    def diners(self) -> DataFrame:
        return self.raw("diners")

    @property
    def food_orders(self) -> DataFrame:
        return self.raw("food_orders")

    @property
    def order_lines(self) -> DataFrame:
        return self.raw("order_lines")
