"""A hand-checked example: five orders over two menus, with the awkward cases.

All rows below are made up for the test.  Users: 1 veg, 2 non-veg, 3 mixed,
4 veg without orders; user 9 orders but is not a diner.  Order 1 is reordered
by category, order 3 has one line, order 4 has a repeated line, zero
popularity and an empty pool for its second snapshot, order 5 has two mains.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cartwise.operators import metrics as M
from cartwise.plans import carts, evaluation, profiles
from cartwise.plans.context import Marketplace
from cartwise.sources.schemas import RAW_SCHEMAS

T = dt.datetime

MENU = [  # item_id, restaurant_id, item_name, category, veg_or_nonveg, price, popularity
    (1, 1, "a", "main", "veg", 200.0, 0.5),
    (2, 1, "b", " Main", "non-veg", 300.0, 0.4),
    (3, 1, "c", "side", "veg", 80.0, 0.3),
    (4, 1, "d", "drink", "veg", 50.0, 0.3),
    (5, 1, "e", "dessert", "non-veg", 100.0, 0.1),
    (6, 2, "f", "main", "veg", 150.0, 0.0),
    (7, 2, "g", "drink", "veg", 40.0, None),
]
RESTAURANTS = [(1, "Pune", "Indian", "mid", 4.1, 0), (2, "Pune", "Cafe", None, None, 1)]
DINERS = [
    (1, "Pune", None, 0, 300.0, 2.0, "budget", "veg"),
    (2, "Pune", None, 0, 300.0, 2.0, "mid", "non-veg"),
    (3, "Pune", None, 0, 300.0, 2.0, "premium", " Mixed "),
    (4, "Pune", None, 0, 300.0, 2.0, "budget", "veg"),
]
ORDERS = [
    (1, 1, 1, T(2026, 2, 16, 12, 30), "Pune"),
    (2, 2, 1, T(2026, 2, 17, 19, 0), "Pune"),
    (3, 3, 1, T(2026, 2, 18, 14, 59, 59), "Pune"),
    (4, 9, 2, T(2026, 2, 21, 21, 15), "Pune"),
    (4, 9, 2, T(2026, 2, 21, 21, 15), "Pune"),
    (5, 3, 1, T(2026, 2, 22, 15, 0), "Pune"),
]
LINES = [  # order_id, line_no, item_id, quantity, item_price
    (1, 1, 4, 1, 50.0), (1, 2, 1, 1, 200.0), (1, 3, 3, 1, 80.0),
    (2, 1, 2, 1, 300.0), (2, 2, 5, 1, 100.0),
    (3, 1, 1, 1, 200.0),
    (4, 1, 6, 1, 150.0), (4, 2, 7, 1, 40.0), (4, 3, 7, 2, 40.0), (4, 3, 7, 2, 40.0),
    (5, 1, 2, 1, 300.0), (5, 2, 1, 1, 200.0), (5, 3, 5, None, None),
]


@pytest.fixture(scope="module")
def example_dir(spark):
    base = tempfile.mkdtemp(prefix="cartwise-example-")
    for name, rows in (("menu_items", MENU), ("restaurants", RESTAURANTS), ("diners", DINERS),
                       ("food_orders", ORDERS), ("order_lines", LINES)):
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(
            os.path.join(base, f"{name}.parquet"))
    return base


def test_snapshots_and_training_rows(spark, example_dir):
    rows = carts.build_training_table(spark, example_dir)
    assert rows.count() == 22
    assert rows.agg(F.sum("label")).first()[0] == 8
    got = {r["snapshot_id"]: r for r in carts.snapshot_cart_features(spark, example_dir).collect()}
    assert sorted(got) == [2, 3, 4, 5, 8, 9, 10, 11]
    assert got[2]["cart_value"] == 200.0 and got[3]["cart_value"] == 280.0
    assert got[3]["has_drink"] == 0 and got[9]["has_drink"] == 1
    assert got[2]["weekday"] == 0 and got[10]["weekday"] == 6
    assert got[8]["user_id"] == 9
    cart = {r["snapshot_id"]: list(r["cart_item_ids"])
            for r in carts.cart_snapshots(spark, example_dir).collect()}
    assert cart[2] == [1] and cart[3] == [1, 3] and cart[11] == [2, 1] and cart[9] == [6, 7]
    per = {r["snapshot_id"]: r["n"] for r in rows.groupBy("snapshot_id")
           .agg(F.count("*").alias("n")).collect()}
    assert 9 not in per and per[8] == 1


def test_preferences_and_labels(spark, example_dir):
    pool = {(r["snapshot_id"], r["candidate_item_id"]): r
            for r in carts.labelled_candidate_pool(spark, example_dir).collect()}
    # Veg diner, non-veg item: no match; mixed diner: always a match.
    assert pool[(2, 2)]["matches_user_veg_pref"] == 0
    assert pool[(2, 3)]["matches_user_veg_pref"] == 1
    assert pool[(10, 5)]["matches_user_veg_pref"] == 1
    # Unknown diner reads mixed.
    assert pool[(8, 7)]["matches_user_veg_pref"] == 1
    assert pool[(2, 3)]["label"] == 1 and pool[(4, 1)]["label"] == 0
    assert pool[(8, 7)]["candidate_popularity"] == 0.0


def test_metrics_at_two(spark, example_dir):
    mk = Marketplace(spark, example_dir)
    m = {r["snapshot_id"]: r for r in
         M.snapshot_metrics(mk.training, "candidate_popularity", k=2).collect()}
    assert m[2]["precision_at_k"] == 0.5 and m[2]["recall_at_k"] == 0.5
    assert m[2]["hit_revenue"] == 80.0
    assert m[3]["recall_at_k"] == 1.0 and m[5]["recall_at_k"] == 0.0
    assert m[8]["precision_at_k"] == 0.5 and m[10]["hit_revenue"] == 200.0
    b = M.business_metrics(M.snapshot_metrics(mk.training, "candidate_popularity", k=2)).first()
    assert b["precision_at_10"] == pytest.approx(2 / 7)
    assert b["recall_at_10"] == pytest.approx(3 / 7)
    assert b["acceptance_rate"] == pytest.approx(4 / 7)
    assert b["avg_order_value"] == pytest.approx(2500 / 7)
    assert b["avg_items"] == pytest.approx(2.0)


def test_order_split_census_and_peaks(spark, example_dir):
    pv = {r["order_id"]: r["split"] for r in
          evaluation.order_split_preview(spark, example_dir).collect()}
    assert pv == {1: "train", 2: "train", 3: "train", 4: "train", 5: "test"}
    census = evaluation.cold_start_census(spark, example_dir).first()
    assert census["test_users"] == 1 and census["cold_users"] == 1
    peaks = {r["period"]: r["n_orders"] for r in profiles.peak_share(spark, example_dir).collect()}
    assert peaks == {"lunch": 2, "dinner": 2}
