"""Offline ranking metrics per snapshot, and their means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["precision_at_10", "recall_at_10", "acceptance_rate", "avg_order_value", "avg_items"]


def rank_candidates(rows: DataFrame, score_col: str) -> DataFrame:
    """Add ``rank``: position by score descending, ties by candidate id, per snapshot."""
    w = Window.partitionBy("snapshot_id").orderBy(
        F.col(score_col).desc(), F.col("candidate_item_id").asc())
    return rows.withColumn("rank", F.row_number().over(w))


def ranking_metrics(rows: DataFrame, scores: dict[str, str], k: int = 10,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Metrics of several rankings of the same candidates, side by side.

    ``scores`` maps a ranking's name to its score column.  Returns snapshot_id,
    the snapshot's columns named in ``keep``, and per ranking a struct of its metrics:
    hits in the top k, precision (over k), recall, any hit and hit revenue.
    Precision divides by k even when a snapshot has fewer candidates; recall
    is 0 for a snapshot without positives.  The candidates are shuffled once.
    """
    def top_hits(name: str) -> Column:
        return (F.col("label") == 1) & (F.col(f"_rank_{name}") <= k)

    ranked = rows
    for name, score in scores.items():
        ranked = rank_candidates(ranked, score).withColumnRenamed("rank", f"_rank_{name}")
    agg = ranked.groupBy("snapshot_id").agg(
        F.sum("label").alias("_n_pos"),
        *[F.first(c).alias(c) for c in dict.fromkeys(["cart_value", "cart_item_count", *keep])],
        *[F.count(F.when(top_hits(name), 1)).alias(f"_hits_{name}") for name in scores],
        # Prices have two decimals; summing them as decimals makes the revenue
        # exact whatever the order of the rows.
        *[F.coalesce(F.sum(F.when(top_hits(name), F.col("candidate_price").cast("decimal(18,2)"))),
                     F.lit(0).cast("decimal(18,2)")).alias(f"_revenue_{name}") for name in scores])

    def metrics(name: str) -> Column:
        hits = F.col(f"_hits_{name}")
        return F.struct(
            (hits / F.lit(k)).alias("precision_at_k"),
            F.coalesce(F.try_divide(hits, F.col("_n_pos")), F.lit(0.0)).cast("double").alias("recall_at_k"),
            (hits > 0).cast("int").alias("any_hit"),
            F.col(f"_revenue_{name}").cast("double").alias("hit_revenue"),
            hits.cast("long").alias("n_hits"),
            "cart_value", F.col("cart_item_count").cast("long").alias("cart_item_count"))

    return agg.select("snapshot_id", *keep, *[metrics(name).alias(name) for name in scores])


def snapshot_metrics(rows: DataFrame, score_col: str, k: int = 10) -> DataFrame:
    """One ranking's metrics per snapshot, as in :func:`ranking_metrics`."""
    return ranking_metrics(rows, {"own": score_col}, k).select("snapshot_id", "own.*")


def evaluation_means(metrics: DataFrame) -> DataFrame:
    """Unweighted means over snapshots of precision, recall and acceptance."""
    return metrics.agg(
        F.avg("precision_at_k").alias("precision_at_10"),
        F.avg("recall_at_k").alias("recall_at_10"),
        F.avg("any_hit").alias("acceptance_rate"),
        F.count(F.lit(1)).alias("n_snapshots"))


def _business_means(of: str = "") -> list[Column]:
    """The columns of ``METRICS`` for the metrics whose names start with ``of``."""
    means = [F.col(f"{of}precision_at_k"), F.col(f"{of}recall_at_k"), F.col(f"{of}any_hit"),
             F.col(f"{of}cart_value") + F.col(f"{of}hit_revenue"),
             F.col(f"{of}cart_item_count") + F.col(f"{of}n_hits")]
    return [F.avg(m).alias(name) for m, name in zip(means, METRICS)]


def business_metrics(metrics: DataFrame) -> DataFrame:
    """The three means plus the order-value and basket-size proxies.

    ``avg_order_value`` adds only items bought anyway: an offline proxy, not
    added revenue.
    """
    return metrics.agg(*_business_means(), F.count(F.lit(1)).alias("n_snapshots"))


def lift_table(both: DataFrame) -> DataFrame:
    """Five metric rows: baseline, model, lift and lift % (null when baseline is 0).

    ``both`` holds the structs ``baseline`` and ``model`` of :func:`ranking_metrics`.
    """
    means = both.agg(*[F.struct(*_business_means(f"{side}.")).alias(side) for side in ("baseline", "model")])
    rows = means.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"baseline.{m}").cast("double").alias("baseline"),
                 F.col(f"model.{m}").cast("double").alias("model")) for m in METRICS])))
    lift = F.col("model") - F.col("baseline")
    return rows.select(
        "metric", "baseline", "model", lift.alias("lift"),
        F.round(F.try_divide(lift, F.abs(F.col("baseline"))) * 100, 2).cast("double")
        .alias("lift_pct"))


def segment_metrics(metrics: DataFrame, by: str) -> DataFrame:
    """Per group: precision, acceptance, order value proxy and snapshots."""
    return metrics.groupBy(by).agg(
        F.avg("precision_at_k").alias("precision_at_10"),
        F.avg("any_hit").alias("acceptance_rate"),
        F.avg(F.col("cart_value") + F.col("hit_revenue")).alias("avg_order_value"),
        F.count(F.lit(1)).alias("n_snapshots"))
