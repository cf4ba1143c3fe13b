"""The shuffle path of dimension joins, with hot keys split over several tasks.

Broadcasting is switched off and the hot-key bound set tiny, so the busiest
restaurants, items and diners of the sample are salted; results must not change.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwise.operators import joins
from cartwise.plans import carts, evaluation, sampling

from compare import assert_same_rows
from conftest import data_dir, duck_views


@pytest.fixture
def no_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)


def test_salted_join_equals_plain_join(spark):
    fact = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    dim = spark.range(0, 5).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    plain = fact.join(dim, "k", "left")
    salted = joins.dimension_join(fact, dim, "k", "left", max_broadcast_bytes=0, rows_per_task=100)
    assert sorted(plain.collect()) == sorted(salted.select(*plain.columns).collect())


def test_rows_without_a_key_are_spread(spark):
    fact = spark.range(0, 5000).selectExpr("CAST(null AS LONG) AS k", "id AS v")
    dim = spark.range(0, 5).selectExpr("id AS k", "id AS w")
    joined = joins.dimension_join(fact, dim, "k", "left", max_broadcast_bytes=0, keep_salt=True)
    assert joined.count() == 5000
    assert joined.groupBy("_salt").count().agg({"count": "max"}).first()[0] < 50


@pytest.mark.parametrize("job", [carts.build_training_table, carts.enrich_order_lines,
                                 evaluation.cold_start_popularity_report,
                                 sampling.addon_rate_sample],
                         ids=lambda j: j.__name__)
def test_jobs_are_unchanged_by_salting(spark, no_broadcast, job):
    base = data_dir("sf0.001")
    mod = __import__(job.__module__, fromlist=["_"])
    expected = duck_views(base).execute(getattr(mod, job.__name__.upper() + "_SQL")).df()
    assert_same_rows(job(spark, base), expected)
