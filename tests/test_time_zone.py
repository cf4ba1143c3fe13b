"""Time splits do not depend on the time zone of the Spark driver's machine."""

from __future__ import annotations

import time

import pytest

from cartwise.plans import evaluation

from compare import assert_same_rows
from conftest import data_dir, duck_views


@pytest.fixture
def driver_in_kolkata(monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Kolkata")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


@pytest.mark.parametrize("name", ["split_summary", "snapshot_time_split", "order_split_preview"])
def test_splits_in_another_zone(spark, driver_in_kolkata, name):
    base = data_dir("sf0.001")
    job, sql = getattr(evaluation, name), getattr(evaluation, f"{name.upper()}_SQL")
    got = job(spark, base)
    # Compared as text: a timestamp would be read in the zone under test.
    columns = [f"CAST({c} AS STRING) AS {c}" for c, kind in got.dtypes if kind == "timestamp_ntz"]
    keep = [c for c, kind in got.dtypes if kind != "timestamp_ntz"]
    con = duck_views(base)
    assert_same_rows(got.selectExpr(*keep, *columns),
                     con.execute(f"SELECT {', '.join(keep + columns)} FROM ({sql})").df())
