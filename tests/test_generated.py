"""Operators against brute-force versions on generated inputs."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwise.functions.draws import keyed_uniform
from cartwise.operators import candidates as C
from cartwise.operators.quantiles import exact_quantile, kth_smallest, percentile_summary

FEW = settings(max_examples=12, deadline=None)


def _u(text: str) -> float:
    return (int(hashlib.md5(text.encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32


@FEW
@given(st.lists(st.integers(-10 ** 12, 10 ** 12), min_size=1, max_size=300), st.data())
def test_kth_smallest_matches_sorting(spark, values, data):
    k = data.draw(st.integers(0, len(values) - 1))
    df = spark.createDataFrame([(v,) for v in values], "v BIGINT")
    assert kth_smallest(df, F.col("v"), k, buckets=16) == sorted(values)[k]


@FEW
@given(st.lists(st.integers(0, 500_000), min_size=1, max_size=200),
       st.sampled_from([0.0, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]))
def test_exact_quantile_matches_numpy(spark, cents, q):
    values = [c / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    assert math.isclose(exact_quantile(df, "v", q), float(np.percentile(values, q * 100)),
                        abs_tol=1e-6)


@FEW
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 100_000)),
                min_size=1, max_size=200))
def test_percentile_summary_matches_numpy(spark, rows):
    df = spark.createDataFrame([(g, c / 100) for g, c in rows], "g STRING, v DOUBLE")
    got = {r["g"]: r for r in percentile_summary(df, "v", by=["g"]).collect()}
    groups = {}
    for g, c in rows:
        groups.setdefault(g, []).append(c / 100)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        for name, q in (("p50", 50), ("p95", 95), ("p99", 99)):
            assert math.isclose(got[g][name], float(np.percentile(vals, q)), abs_tol=1e-6)
        assert got[g]["n"] == len(vals) and math.isclose(got[g]["mean"], np.mean(vals))


@FEW
@given(st.lists(st.sampled_from([0.0, 0.0, 0.05, 0.1, 0.3, 0.5, 0.9]), min_size=1, max_size=60),
       st.integers(1, 8))
def test_weighted_sample_ranks_match_the_keyed_rule(spark, weights, n):
    snapshot = 7
    pool = spark.createDataFrame(
        [(snapshot, 1000 + i, w) for i, w in enumerate(weights)],
        "snapshot_id BIGINT, candidate_item_id BIGINT, candidate_popularity DOUBLE")
    ranked = C.sample_rank(pool)
    got = [r["candidate_item_id"] for r in
           ranked.where(F.col("sample_rank") <= n).orderBy("sample_rank").collect()]

    def key(item, w):
        u = _u(f"42|cand|{snapshot}|{item}")
        return (0, -math.log(u) / w, u, item) if w > 0 else (1, 0.0, u, item)

    expected = sorted(((1000 + i, w) for i, w in enumerate(weights)), key=lambda t: key(*t))
    assert got == [item for item, _ in expected[:n]]


def test_keyed_uniform_matches_its_definition(spark):
    df = spark.range(0, 50).select(F.col("id"), keyed_uniform(42, "order", "id").alias("u"))
    for r in df.collect():
        assert r["u"] == _u(f"42|order|{r['id']}")
