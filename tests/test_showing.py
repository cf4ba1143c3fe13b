"""Which add-ons to show at checkout, and how sure the ranker's lift is."""

from __future__ import annotations

import random

import numpy as np
import pytest
from cartwise.plans import ranker

from conftest import data_dir


def _monotone(points):
    """Least squares non-decreasing fit of (label sum, rows) per score, by merging neighbours that fall."""
    blocks = []
    for bought, n in points:
        blocks.append([bought, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            bought, n, size = blocks.pop()
            blocks[-1] = [blocks[-1][0] + bought, blocks[-1][1] + n, blocks[-1][2] + size]
    return [b / n for b, n, size in blocks for _ in range(size)]


def test_jobs_on_the_feeds(spark):
    base = data_dir("sf0.001")
    sure = {r.metric: r for r in ranker.lift_confidence(spark, base).collect()}
    lifts = {r.metric: r.lift for r in ranker.evaluate_rankers(spark, base).collect()}
    assert set(sure) == set(lifts)
    for metric, r in sure.items():
        assert r.lift_low <= r.lift <= r.lift_high and r.lift == pytest.approx(lifts[metric]) and r.n_orders > 0
    plain = {(r.order_id, r.rank): r for r in ranker.checkout_recommendations(spark, base).collect()}
    spread = ranker.diverse_checkout_recommendations(spark, base).collect()
    assert {(r.order_id, r.rank) for r in spread} == set(plain)
    assert all(plain[r.order_id, 1].candidate_item_id == r.candidate_item_id for r in spread if r.rank == 1)
    rows = ranker.segment_show_thresholds(spark, base).collect()
    assert {r.segment for r in rows} == {"High-Value", "Casual"}
    for r in rows:
        assert 0 < r.threshold <= 1 and r.shown_per_snapshot > 0 and r.bought_share < r.precision <= 1 and 0 < r.recall <= 1
        assert r.mean_probability == pytest.approx(r.bought_share, rel=0.3)
