"""The nightly run and the weekly report."""

from __future__ import annotations

import os

from compare import assert_same_rows
from conftest import data_dir

from cartwise.operators import summaries
from cartwise.plans import carts, nightly, profiles
from cartwise.plans.context import Marketplace

WEEKS_SQL = "WITH " + profiles.TOTALS_CTE + """
SELECT CAST(date_trunc('week', order_timestamp) AS DATE) AS week_start, city, count(*) AS n_orders,
       count(DISTINCT user_id) AS n_diners, list_sort(list(total_order_value)) AS order_values
FROM tot WHERE order_timestamp IS NOT NULL GROUP BY ALL
"""


def test_jobs_can_read_refreshed_feeds(spark):
    base = data_dir("sf0.001")
    baseline = nightly.nightly_refresh(spark, base)
    folder = nightly.refreshed_feeds(spark, base)
    assert_same_rows(carts.popularity_top10(spark, folder), baseline.toPandas())
    again = nightly.nightly_refresh(spark, base)
    assert nightly.refreshed_feeds(spark, base) != folder
    assert_same_rows(again, baseline.toPandas())
    # Refreshing what is already clean and refreshed changes nothing.
    assert_same_rows(nightly.nightly_refresh(spark, folder), baseline.toPandas())
    orders = spark.read.parquet(os.path.join(folder, "food_orders.parquet"))
    assert "total_order_value" in orders.columns
    totals = {r.user_id: r.total_orders for r in Marketplace(spark, folder).diners.collect()}
    counted = {r.user_id: r["count"] for r in orders.groupBy("user_id").count().collect()}
    assert totals == {user: counted.get(user, 0) for user in totals}


def _assert_weeks(report, con):
    expected = {(str(r.week_start)[:10], None if r.city != r.city else r.city): r for r in con.execute(WEEKS_SQL).df().itertuples()}
    found = {(str(r.week_start), r.city): r for r in report.collect()}
    assert found.keys() == expected.keys()
    for key, want in expected.items():
        got, known = found[key], [v for v in want.order_values if v == v and v is not None]
        assert got.n_orders == want.n_orders
        assert abs(got.n_diners - want.n_diners) <= max(2, 0.05 * want.n_diners)
        for q, value in ((0.5, got.p50), (0.95, got.p95)):
            if not known:
                assert value is None
                continue
            at, slack = q * (len(known) - 1), max(1, 0.02 * len(known))
            assert any(v == value and abs(i - at) <= slack for i, v in enumerate(known)), key


def test_orders_without_value_diner_or_city(spark):
    orders = spark.sql("""SELECT 1L AS order_id, CAST(null AS LONG) AS user_id, timestamp_ntz'2024-03-03 23:00:00' AS order_timestamp,
        CAST(null AS STRING) AS city, CAST(null AS DOUBLE) AS total_order_value""")
    row, = summaries.weekly_report(summaries.daily_summaries(orders)).collect()
    assert (str(row.week_start), *row[1:]) == ("2024-02-26", None, 1, 0, None, None)
    assert summaries.weekly_report(summaries.daily_summaries(orders.where("false"))).collect() == []
