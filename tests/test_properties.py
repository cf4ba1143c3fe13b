"""Laws the jobs must keep on real feeds, checked by brute force or by counting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cartwise.plans import carts, evaluation, sampling
from cartwise.plans.context import Marketplace

from conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def test_no_candidate_is_in_its_cart(spark, base):
    mk = Marketplace(spark, base)
    carts_ = mk.snapshots.select("snapshot_id", "cart_item_ids")
    bad = mk.training.join(carts_, "snapshot_id").where(
        F.array_contains("cart_item_ids", F.col("candidate_item_id")))
    assert bad.count() == 0


def test_every_bought_menu_item_is_a_candidate(spark, base):
    mk = Marketplace(spark, base)
    menu = mk.menu_items.select(F.col("item_id"), F.col("restaurant_id").alias("_r"))
    positives = (carts.remaining_positives(spark, base)
                 .join(mk.snapshots.select("snapshot_id", "restaurant_id"), "snapshot_id")
                 .join(menu, "item_id")
                 .where(F.col("_r") == F.col("restaurant_id"))
                 .select("snapshot_id", F.col("item_id").alias("candidate_item_id")))
    present = mk.training.where(F.col("label") == 1).select("snapshot_id", "candidate_item_id")
    assert positives.exceptAll(present).count() == 0


def test_no_order_spans_the_split(spark, base):
    mk = Marketplace(spark, base)
    sides = mk.split.join(mk.training.select("snapshot_id", "order_id").distinct(), "snapshot_id")
    assert sides.groupBy("order_id").agg(F.countDistinct("split").alias("n")) \
        .where(F.col("n") > 1).count() == 0


def test_replay_accepts_rise_by_at_most_one(spark, base):
    rep = evaluation.popularity_replay(spark, base)
    steps = rep.groupBy("snapshot_id").agg(
        F.sort_array(F.collect_list(F.struct("round", "cumulative_accepts"))).alias("s"))
    for row in steps.collect():
        counts = [x["cumulative_accepts"] for x in row["s"]]
        assert len(counts) == 3
        assert all(0 <= b - a <= 1 for a, b in zip([0] + counts, counts))


def test_results_do_not_depend_on_partitioning(spark, base):
    before = sorted(carts.weighted_candidate_sample(spark, base).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(carts.weighted_candidate_sample(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_keep_rates_follow_their_probabilities(spark, base):
    mk = Marketplace(spark, base)
    kept = sampling.addon_rate_sample(spark, base)
    n_orders = mk.orders.count()
    for row in kept.groupBy("category").agg(F.count("*").alias("n")).collect():
        p_mean = kept.where(F.col("category") == row["category"]).agg(F.avg("p")).first()[0]
        # Kept share over all orders stays near the mean keep probability.
        assert abs(row["n"] / n_orders - p_mean) < 0.1


def test_frequency_draws_follow_weights(spark, base):
    mk = Marketplace(spark, base)
    draws = sampling.frequency_weighted_diner_draws(spark, base)
    assert draws.count() == 10 * mk.diners.count()
    joined = draws.join(mk.diners.select("user_id", "order_frequency"), "user_id")
    total_w = mk.diners.agg(F.sum("order_frequency")).first()[0]
    # The mean weight of drawn diners is the weighted second moment over the first.
    expected = mk.diners.agg(F.sum(F.col("order_frequency") ** 2)).first()[0] / total_w
    assert joined.agg(F.avg("order_frequency")).first()[0] == pytest.approx(expected, rel=0.05)


def test_csv_round_trip(spark, base, tmp_path):
    from cartwise.sources.tables import read_latest, read_table, write_table
    orders = read_table(spark, f"{base}/food_orders.parquet", "food_orders")
    write_table(orders, str(tmp_path / "orders"), fmt="csv")
    back = read_latest(spark, str(tmp_path / "orders"), "food_orders", fmt="csv")
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_audit_from_the_table_equals_audit_from_the_full_pool(spark, base):
    from cartwise.operators import candidates as C
    mk = Marketplace(spark, base)
    direct = C.sample_audit(mk.ranked_pool)
    counted = carts.candidate_sample_audit(spark, base).select(*direct.columns)
    assert direct.exceptAll(counted).count() == 0 and counted.exceptAll(direct).count() == 0
