"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

from cartwise.plans import carts, evaluation, profiles, sampling

from conftest import data_dir

JOBS = [carts.build_training_table, carts.candidate_pool, evaluation.popularity_snapshot_metrics,
        evaluation.cold_start_prior_orders, profiles.order_value_percentiles,
        sampling.restaurant_assignment_by_affinity, sampling.frequency_weighted_diner_draws]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian_product(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan, f"{bad} in plan of {job.__name__}"


def test_scans_read_only_needed_columns(spark):
    df = profiles.hourly_demand(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "ReadSchema: struct<order_id:bigint,order_timestamp:timestamp_ntz>" in plan


def test_training_table_shuffles_lines_and_orders_once(spark):
    """Dedupe, sequencing, cart gathering and candidate sampling share one order partitioning."""
    from cartwise.plans.context import Marketplace
    from cartwise.operators import training as T
    mk = Marketplace(spark, data_dir("sf0.001"))
    df = T.build_training_table(mk.food_orders, mk.order_lines, mk.menu_items, mk.diners)
    plan = df._jdf.queryExecution().executedPlan().toString()
    shuffles = plan.count("Exchange hashpartitioning")
    assert shuffles == 2, plan


def test_test_rows_are_a_pushed_filter(spark):
    from cartwise.plans.context import Marketplace
    mk = Marketplace(spark, data_dir("sf0.001"))
    plan = mk.test_rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "GreaterThanOrEqual(order_timestamp" in plan


def test_rankings_are_compared_in_one_shuffle(spark):
    from cartwise.operators import metrics as M
    from cartwise.plans.context import Marketplace
    rows = Marketplace(spark, data_dir("sf0.001")).test_rows
    both = M.ranking_metrics(rows, {"a": "candidate_popularity", "b": "candidate_price"})
    assert plan_of(both).count("Exchange hashpartitioning") == 1


def test_more_lines_are_dealt_over_more_tasks(spark, monkeypatch):
    from cartwise.operators import baskets as B
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/order_lines.parquet")
    few = B.distinct_lines(lines)
    monkeypatch.setattr(B, "TASK_BYTES", 500)
    many = B.distinct_lines(lines)
    tasks = int(re.search(r"hashpartitioning\(order_id#\d+L, (\d+)\)", plan_of(many)).group(1))
    assert tasks * 500 >= B.input_bytes(lines) and tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(few.collect()) == sorted(many.collect())


def test_valued_orders_are_dealt_beside_their_lines(spark, monkeypatch):
    from cartwise.operators import baskets as B
    from cartwise.plans.context import Marketplace
    monkeypatch.setattr(B, "TASK_BYTES", 500)
    plan = plan_of(profiles.order_totals_table(Marketplace(spark, data_dir("sf0.001"))))
    assert plan.count("Exchange hashpartitioning(order_id") == 2, plan
