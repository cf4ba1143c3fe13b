"""Synthesized tables follow their specifications; fitted stand-ins match their feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwise.operators import synthesis as Y
from cartwise.plans import synthesis

from conftest import data_dir


def test_weighted_categories_and_dependent_ranges(spark):
    specs = [Y.Categorical("seg", ["a", "b", "c"], [0.5, 0.3, 0.2]),
             Y.UniformBy("v", {"a": (0, 10), "b": (100, 110), None: (50, 60)}, by="seg"),
             Y.BetaOrder("score"),
             Y.HourWeightedTime("t", "2026-01-01 00:00:00", 10, [0] * 12 + [1] + [0] * 11)]
    df = Y.synthesize_table(spark, 20000, specs)
    shares = {r["seg"]: r["n"] / 20000 for r in df.groupBy("seg").agg(F.count("*").alias("n"))
              .collect()}
    assert shares == pytest.approx({"a": 0.5, "b": 0.3, "c": 0.2}, abs=0.02)
    b = df.where(F.col("seg") == "b").agg(F.min("v"), F.max("v")).first()
    assert 100 <= b[0] <= b[1] <= 110
    c = df.where(F.col("seg") == "c").agg(F.min("v"), F.max("v")).first()
    assert 50 <= c[0] <= c[1] <= 60
    # Beta(2, 5) has mean 2/7.
    assert df.agg(F.avg("score")).first()[0] == pytest.approx(2 / 7, abs=0.01)
    assert {r[0] for r in df.select(F.hour("t")).distinct().collect()} == {12}
    again = Y.synthesize_table(spark, 20000, specs)
    assert df.exceptAll(again).count() == 0


def test_children_per_parent(spark):
    parents = spark.range(1, 201).withColumnRenamed("id", "pid")
    kids = Y.synthesize_children(parents, "pid", (3, 6), [Y.Constant("k", 1, "int")])
    sizes = kids.groupBy("pid").count().agg(F.min("count"), F.max("count"),
                                             F.countDistinct("pid")).first()
    assert sizes[0] >= 3 and sizes[1] <= 6 and sizes[2] == 200


def test_stand_in_tables_match_their_feeds(spark):
    base = data_dir("sf0.001")
    diners = synthesis.synthesize_diners(spark, base)
    real = spark.read.parquet(f"{base}/diners.parquet")
    assert diners.count() == real.count()
    assert diners.columns == real.columns
    menus = synthesis.synthesize_menus(spark, base)
    real_menu = spark.read.parquet(f"{base}/menu_items.parquet")
    lo, hi = real_menu.groupBy("restaurant_id").count().agg(F.min("count"), F.max("count")).first()
    got = menus.groupBy("restaurant_id").count().agg(F.min("count"), F.max("count")).first()
    assert lo <= got[0] <= got[1] <= hi
    assert menus.where(F.col("popularity_score").between(0, 1)).count() == menus.count()


def test_fitted_values_follow_their_shares(spark):
    """Thousands of distinct values, per group, are drawn from a table and keep their shares."""
    rows = spark.range(40000).selectExpr(
        "CAST(id % 2 AS STRING) g", "CASE WHEN id % 4 < 2 THEN 'often' ELSE concat('v', id % 4000) END v", "id % 100 x")
    mix = Y.value_intervals(rows, F.col("v"), F.col("g")).checkpoint()
    ranges = Y.value_ranges(rows, F.col("g"), "x").checkpoint()
    made = Y.synthesize_table(spark, 20000, [Y.Categorical("g", ["0", "1"], [1, 1]), Y.Fitted("v", mix, by="g"),
                                             Y.FittedRange("x", ranges, by="g")])
    assert made.columns == ["row_id", "g", "v", "x"] and made.count() == 20000
    for g, total, often, low, high in made.groupBy("g").agg(
            F.count("*"), F.count_if(F.col("v") == "often"), F.min("x"), F.max("x")).collect():
        assert often / total == pytest.approx(0.5, abs=0.02)
        assert int(g) <= low < high <= 98 + int(g)
    assert made.join(rows, ["g", "v"], "left_anti").count() == 0
    assert made.select("v").distinct().count() > 1500
