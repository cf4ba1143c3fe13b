"""Jobs whose values are learned or approximate: their laws, checked against exact versions."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartwise.plans import evaluation, profiles, ranker
from cartwise.plans.context import Marketplace

from conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def _rank_window(values: list[float], got: float, q: float) -> bool:
    """``got`` is a value whose position lies within 1% of n of q * (n - 1).

    Below 50 values no position may be that close, so the nearest rank
    (within half a position) is required there.
    """
    values = sorted(values)
    n = len(values)
    target = q * (n - 1)
    bound = max(0.01 * n, 0.5)
    return any(v == got and abs(i - target) <= bound + 1e-9 for i, v in enumerate(values))


def test_approx_segments_stay_within_the_rank_bound(spark, base):
    exact = {r["snapshot_id"]: r for r in evaluation.cart_value_segments(spark, base).collect()}
    approx = evaluation.approx_cart_value_segments(spark, base).collect()
    assert len(approx) == len(exact)
    values = [r["cart_value"] for r in exact.values()]
    thr = {r["threshold"] for r in approx}
    assert len(thr) == 1 and _rank_window(values, thr.pop(), 0.75)
    assert all((r["segment"] == "High-Value") == (r["cart_value"] >= r["threshold"])
               for r in approx)


def test_approx_percentiles_stay_within_the_rank_bound(spark, base):
    exact = {r["city"]: r for r in profiles.order_value_percentiles(spark, base).collect()}
    totals = profiles.order_totals_table(Marketplace(spark, base))
    by_city = {}
    for r in totals.where(F.col("total_order_value").isNotNull()).collect():
        by_city.setdefault(r["city"], []).append(r["total_order_value"])
    for r in profiles.approx_order_value_percentiles(spark, base).collect():
        e = exact[r["city"]]
        assert r["n_orders"] == e["n_orders"] and r["max_value"] == e["max_value"]
        assert r["mean_value"] == pytest.approx(e["mean_value"])
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert _rank_window(by_city[r["city"]], r[name], q)
        assert r["p50"] <= r["p95"] <= r["p99"] <= r["max_value"]


def test_sanity_report_repeats_its_parts(spark, base):
    report = profiles.generation_sanity_report(spark, base)
    hours = {r["item"]: r["value"] for r in report.where(F.col("check") == "hourly_demand")
             .collect()}
    direct = {str(r["hour_of_day"]): float(r["n_orders"])
              for r in profiles.hourly_demand(spark, base).collect()}
    assert hours == direct
    assert report.select("check").distinct().count() == 12


def test_model_reports_share_the_popularity_denominators(spark, base):
    pop_seg = {r["segment"]: r["n_snapshots"] for r in
               evaluation.segment_popularity_report(spark, base).collect()}
    mod_seg = {r["segment"]: r["n_snapshots"] for r in ranker.segment_report(spark, base).collect()}
    assert pop_seg == mod_seg
    pop_coh = {r["cohort"]: (r["n_snapshots"], r["baseline_acceptance"]) for r in
               evaluation.cold_start_popularity_report(spark, base).collect()}
    mod_coh = {r["cohort"]: (r["n_snapshots"], r["baseline_acceptance"]) for r in
               ranker.cold_start_report(spark, base).collect()}
    assert pop_coh.keys() == mod_coh.keys()
    for k in pop_coh:
        assert pop_coh[k][0] == mod_coh[k][0]
        assert pop_coh[k][1] == pytest.approx(mod_coh[k][1])
    prior = {r["cohort"]: r["n_snapshots"] for r in
             ranker.prior_cohort_report(spark, base).collect()}
    counted = {r["cohort"]: r["n"] for r in evaluation.cold_start_prior_orders(spark, base)
               .groupBy("cohort").agg(F.count("*").alias("n")).collect()}
    assert prior == counted


def test_model_recommendations_follow_the_ordering_law(spark, base):
    recs = ranker.model_recommendations(spark, base)
    scores = ranker.model_scores(spark, base)
    sizes = {r["snapshot_id"]: min(10, r["n"]) for r in
             scores.groupBy("snapshot_id").agg(F.count("*").alias("n")).collect()}
    got = {}
    for r in recs.collect():
        got.setdefault(r["snapshot_id"], []).append(r)
    assert {k: len(v) for k, v in got.items()} == sizes
    for rows in got.values():
        rows.sort(key=lambda r: r["rank"])
        keys = [(-r["pred_prob"], r["candidate_item_id"]) for r in rows]
        assert keys == sorted(keys) and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_strategic_analysis_has_every_section(spark, base):
    sections = {r["section"] for r in ranker.strategic_analysis(spark, base)
                .select("section").distinct().collect()}
    assert sections == {"segment", "cold_start", "replay", "scoring", "candidates_per_snapshot"}


def test_category_hits_add_up_to_snapshot_hits(spark, base):
    cats = ranker.category_acceptance(spark, base)
    by_ranker = {r["ranker"]: r["n"] for r in
                 cats.groupBy("ranker").agg(F.sum("n_hits").alias("n")).collect()}
    pop = evaluation.popularity_snapshot_metrics(spark, base).agg(F.sum("n_hits")).first()[0]
    mk = Marketplace(spark, base)
    from cartwise.operators import metrics as M
    model = M.snapshot_metrics(ranker.scored_test_rows(mk), "pred_prob").agg(
        F.sum("n_hits")).first()[0]
    assert by_ranker == {"popularity": pop, "model": model}
    assert all(0 <= r["hit_rate"] <= 1 for r in cats.collect())


def test_restaurant_lift_weights_back_to_the_overall_figures(spark, base):
    rows = ranker.restaurant_lift(spark, base).collect()
    total = sum(r["n_snapshots"] for r in rows)
    pop = evaluation.popularity_evaluation(spark, base).first()
    mod = ranker.model_evaluation(spark, base).first()
    assert total == pop["n_snapshots"]
    assert sum(r["baseline_acceptance"] * r["n_snapshots"] for r in rows) / total == \
        pytest.approx(pop["acceptance_rate"])
    assert sum(r["model_acceptance"] * r["n_snapshots"] for r in rows) / total == \
        pytest.approx(mod["acceptance_rate"])
