"""The training table's stored form: one row per cart, from which the rows come back unchanged."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from cartwise.operators import baskets as B
from cartwise.operators import candidates as C
from cartwise.operators import metrics as M
from cartwise.operators import training as T
from cartwise.plans.context import Marketplace
from cartwise.sources import workspace as W

from conftest import data_dir


def feeds(spark):
    """Made-up feeds: one restaurant with 150 items, so that its bits take three numbers, and 30 orders."""
    menu = spark.range(150).selectExpr(
        "1000 - id AS item_id", "1L AS restaurant_id", "'item' AS item_name",
        "element_at(array('main', 'side', 'soup'), CAST(id % 3 AS INT) + 1) AS category",
        "IF(id % 2 = 0, 'veg', 'non-veg') AS veg_or_nonveg", "CAST(id AS DOUBLE) / 4 AS price",
        "IF(id % 5 = 0, NULL, id / 100) AS popularity_score")
    orders = spark.range(30).selectExpr(
        "id AS order_id", "IF(id % 4 = 0, NULL, id % 3) AS user_id", "1L AS restaurant_id",
        "TIMESTAMP_NTZ '2025-01-01 12:00:00' + make_dt_interval(CAST(id AS INT)) AS order_timestamp", "'x' AS city")
    lines = spark.range(120).selectExpr(
        "id DIV 4 AS order_id", "CAST(id % 4 AS INT) AS line_no", "1000 - (id * 37) % 150 AS item_id",
        "1 AS quantity", "1.0D AS item_price")
    diners = spark.createDataFrame([(0, "veg"), (1, "non-veg"), (2, None)], "user_id LONG, veg_preference STRING")
    return orders, lines, menu, diners


def test_rows_come_back_from_one_row_per_cart(spark, tmp_path):
    orders, lines, menu, diners = feeds(spark)
    rows = T.build_training_table(orders, lines, menu, diners)
    carts = spark.read.parquet(W.publish(T.build_training_carts(orders, lines, menu, diners), str(tmp_path)))
    wanted = Counter(rows.collect())
    assert carts.count() == 60 and len(wanted) > 60 * 40
    for back in (T.candidate_rows(carts), T.rows_by_cart(carts, menu)):
        assert back.dtypes == rows.dtypes
        assert Counter(back.collect()) == wanted
    counts = rows.groupBy("snapshot_id").agg(F.count("*").alias("n_candidates"), F.sum("label").alias("n_positives"))
    assert sorted(carts.select(counts.columns).collect()) == sorted(counts.collect())


def test_stored_table_takes_less_than_two_bytes_a_candidate(spark):
    mk = Marketplace(spark, data_dir("sf0.01"))
    n = mk.training.count()
    size, _ = W.data_size(spark, W.latest_version(spark, mk.output_path("training_by_cart")))
    assert size < 2 * n


def test_rankings_shuffle_carts_not_candidates(spark, monkeypatch):
    monkeypatch.setattr(T, "TASK_BYTES", 2_000)
    mk = Marketplace(spark, data_dir("sf0.001"))
    ranked = M.snapshot_metrics(mk.rows_by_cart(mk.test_carts), "candidate_popularity")
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\(snapshot_id#\d+L, (\d+)\), (\w+)", plan)
    assert len(dealt) == 1 and int(dealt[0][0]) > 8 and dealt[0][1] == "REPARTITION_BY_NUM"
    assert plan.index("Generate") < plan.index("REPARTITION_BY_NUM")


def test_carts_are_stored_where_their_orders_lie(spark, monkeypatch):
    """Lines and orders are shuffled once each, also when they need more tasks; carts never are."""
    for task_bytes in (B.TASK_BYTES, 500):
        monkeypatch.setattr(B, "TASK_BYTES", task_bytes)
        plan = Marketplace(spark, data_dir("sf0.001"))._build_carts()._jdf.queryExecution().executedPlan().toString()
        keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
        assert sorted(keys) == ["order_id", "order_id", "restaurant_id"], plan


def test_keys_of_a_carts_draws_are_joined_once_per_cart(spark):
    orders, lines, menu, diners = feeds(spark)
    carts = T.snapshot_table(orders, lines, menu, diners).join(C.whole_menus(menu), "restaurant_id")
    plan = C.draw_from_menu(carts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("concat_ws(") == 1 and "concat_ws(|, 42, cand, cast(snapshot_id" in plan, plan
    assert not [line for line in plan.splitlines() if "concat_ws(" in line and "md5(" in line], plan
