"""The ranker: scores are probabilities, survive storage, and beat popularity on held-out rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cartwise.operators import metrics as M
from cartwise.operators import model as ML
from cartwise.plans import evaluation, ranker
from cartwise.plans.context import Marketplace

from conftest import data_dir


@pytest.fixture(scope="module")
def small(spark):
    base = data_dir("sf0.001")
    mk = Marketplace(spark, base)
    model = ML.train_ranker(mk.train_rows, trees=20, depth=5)
    return mk, model


def test_scores_are_probabilities(small):
    mk, model = small
    stats = ML.score_candidates(model, mk.test_rows).agg(
        F.min("pred_prob").alias("lo"), F.max("pred_prob").alias("hi"),
        F.count(F.when(F.col("pred_prob").isNull(), 1)).alias("nulls")).first()
    assert stats["nulls"] == 0 and 0.0 <= stats["lo"] <= stats["hi"] <= 1.0


def test_held_out_acceptance_beats_popularity(small):
    mk, model = small
    scored = ML.score_candidates(model, mk.test_rows)
    model_acc = M.evaluation_means(M.snapshot_metrics(scored, "pred_prob")).first()
    pop_acc = M.evaluation_means(M.snapshot_metrics(mk.test_rows, "candidate_popularity")).first()
    assert model_acc["n_snapshots"] == pop_acc["n_snapshots"]
    assert model_acc["acceptance_rate"] > pop_acc["acceptance_rate"]


def test_store_and_restore_keep_scores_and_features(spark, small):
    mk, model = small
    path = ML.save_ranker(model, tempfile.mkdtemp(prefix="cartwise-ranker-"))
    restored, features, codes = ML.load_ranker(spark.newSession(), path)
    assert features == ML.feature_list(model) == [
        "cart_value", "cart_item_count", "has_drink", "has_dessert", "hour_of_day", "weekday",
        "candidate_price", "candidate_category", "candidate_popularity", "matches_user_veg_pref"]
    assert [r["category"] for r in codes.orderBy("code").collect()] == sorted(
        r["candidate_category"] for r in mk.train_rows.select("candidate_category").distinct()
        .collect())
    keys = ["snapshot_id", "candidate_item_id"]
    a = ML.score_candidates(model, mk.test_rows).select(*keys, F.col("pred_prob").alias("a"))
    b = ML.score_candidates(restored, mk.test_rows).select(*keys, F.col("pred_prob").alias("b"))
    joined = a.join(b, keys, "full_outer")
    assert joined.where(F.col("a").isNull() | F.col("b").isNull()
                        | (F.col("a") != F.col("b"))).count() == 0


def test_category_codes_ignore_test_rows(spark, monkeypatch):
    """A category that only appears after the cutoff gets no code."""
    days = [(i, f"2025-01-{i:02d} 12:00:00", "soup" if i > 8 else ["main", "drink"][i % 2]) for i in range(1, 11)]
    rows = spark.createDataFrame(days, "snapshot_id LONG, t STRING, candidate_category STRING").selectExpr(
        "*", "CAST(t AS TIMESTAMP_NTZ) AS order_timestamp")
    monkeypatch.setattr(Marketplace, "training", rows)
    monkeypatch.setattr(Marketplace, "headers", rows)
    codes = ranker.category_codes(spark, data_dir("sf0.001"))
    assert {r["category"]: r["code"] for r in codes.collect()} == {"drink": 0, "main": 1}


def test_fit_reads_whole_snapshots_up_to_its_bound(spark, small):
    mk, _ = small
    rows = ranker.fitting_rows(mk, fit_rows=20_000)
    drawn = rows.groupBy("snapshot_id").count()
    assert 15_000 < rows.count() < 25_000
    whole = drawn.join(mk.headers, "snapshot_id").where("count = n_candidates and order_timestamp is not null")
    assert whole.count() == drawn.count()
    assert rows.join(mk.test_headers, "snapshot_id", "left_semi").count() == 0


def test_stored_ranker_jobs(spark, monkeypatch):
    """The registered jobs fit once, then restore: the law of each contract holds."""
    base = data_dir("sf0.001")
    features = [r["feature"] for r in ranker.train_ranker(spark, base).orderBy("position").collect()]
    assert features[7] == "candidate_category" and len(features) == 10
    trip = ranker.ranker_round_trip(spark, base)
    assert trip.where(F.col("pred_prob_before") != F.col("pred_prob_after")).count() == 0
    assert trip.where(F.col("pred_prob_after").isNull()).count() == 0
    monkeypatch.setattr(ranker, "fit_ranker", None)  # from here on, fitting again fails
    lift = {r["metric"]: r for r in ranker.evaluate_rankers(spark, base).collect()}
    assert lift["acceptance_rate"]["lift"] > 0
    pop = evaluation.popularity_evaluation(spark, base).first()
    mod = ranker.model_evaluation(spark, base).first()
    assert mod["n_snapshots"] == pop["n_snapshots"]
    replay = ranker.model_replay_summary(spark, base).orderBy("round").collect()
    means = [r["mean_accepts"] for r in replay]
    assert means == sorted(means) and all(m <= r + 1 for r, m in enumerate(means))


def test_whole_menu_jobs(spark):
    base = data_dir("sf0.001")
    sampled = {r["metric"]: r for r in ranker.evaluate_rankers(spark, base).collect()}
    whole = {r["metric"]: r for r in ranker.evaluate_rankers_whole_menu(spark, base).collect()}
    # Only items that were not bought join the candidates.
    assert all(whole[m][side] <= sampled[m][side] + 1e-9 for m in sampled for side in ("baseline", "model"))
    assert whole["acceptance_rate"]["lift"] > 0
    top = ranker.checkout_recommendations(spark, base)
    menus = Marketplace(spark, base).menu_items.groupBy("restaurant_id").count()
    orders = Marketplace(spark, base).orders
    lines = Marketplace(spark, base).lines.where("item_id is not null")
    assert top.where("rank > 10 or pred_prob < 0 or pred_prob > 1 or pred_prob is null").count() == 0
    in_cart = top.join(lines, (top.order_id == lines.order_id) & (top.candidate_item_id == lines.item_id))
    assert in_cart.count() == 0
    carts = (orders.where("order_timestamp is not null").join(menus, "restaurant_id")
             .join(lines.select("order_id").distinct(), "order_id", "left_semi"))
    assert top.select("order_id").distinct().count() == carts.count()


def test_retraining_backtest_covers_every_test_snapshot(spark, monkeypatch, tmp_path):
    base = data_dir("sf0.001")
    monkeypatch.setattr(ranker, "TREES", 3)
    monkeypatch.setattr(Marketplace, "ranker_root", str(tmp_path))
    months = ranker.retraining_backtest(spark, base).orderBy("month").collect()
    popular = evaluation.popularity_evaluation(spark, base).first()
    assert sum(m["n_snapshots"] for m in months) == popular["n_snapshots"]
    assert sum(m["baseline_acceptance"] * m["n_snapshots"] for m in months) == pytest.approx(
        popular["acceptance_rate"] * popular["n_snapshots"])
    assert months[0]["stored_acceptance"] == months[0]["retrained_acceptance"]
    # Each month after the first also learns from all test months before it.
    fitted_on = [m["n_train_snapshots"] for m in months]
    assert [b - a for a, b in zip(fitted_on, fitted_on[1:])] == [m["n_snapshots"] for m in months[:-1]]


def test_codes_cover_categories_that_a_sample_misses(spark, tmp_path):
    """The ranker fitted on a sample codes categories as ``category_codes`` does on all training rows."""
    rows = spark.range(400).selectExpr(
        "CAST(id % 7 AS DOUBLE) cart_value", "id % 2 + 1 cart_item_count", "0 has_drink", "0 has_dessert", "12 hour_of_day",
        "1 weekday", "CAST(id % 11 AS DOUBLE) candidate_price", "0.5D candidate_popularity", "1 matches_user_veg_pref",
        "CASE WHEN id = 0 THEN 'dessert' WHEN id % 2 = 0 THEN 'drink' ELSE 'side' END candidate_category",
        "CAST(id % 2 AS INT) label", "id")
    model = ML.train_ranker(rows.where("id > 0"), trees=2, depth=2, labels=ML.categories(rows))
    _, _, codes = ML.load_ranker(spark, ML.save_ranker(model, str(tmp_path)))
    assert codes.collect() and set(codes.collect()) == set(ML.category_codes(rows).collect())
    scores = {r.candidate_category: r.pred_prob for r in ML.score_candidates(model, rows).collect()}
    assert scores["side"] > 0.5 > scores["drink"]
