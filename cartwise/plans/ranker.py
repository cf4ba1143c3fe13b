"""Jobs that train, store, restore and evaluate the boosted-tree add-on ranker.

The ranker is fitted once per feed location on train-side snapshots of
the training table and stored in the shared folder with its ordered feature
list and category codes.  Every scoring job restores the stored model; only
``train_ranker`` (or a first scoring job finding no stored model) fits one.
Scores of the test rows are written once per stored model and shared by the
evaluation, segment, cohort and replay jobs.
"""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.cleaning import preference_match
from cartwise.functions.draws import keyed_uniform
from cartwise.functions.timefn import epoch_micros
from cartwise.operators import baskets as B
from cartwise.operators import calibration as P
from cartwise.operators import candidates as C
from cartwise.operators import cohorts as K
from cartwise.operators import metrics as M
from cartwise.operators import model as ML
from cartwise.operators import replay as R
from cartwise.operators import segments as G
from cartwise.operators.ranking import recommend_top_k, spread_top_k
from cartwise.operators.quantiles import percentile_summary
from cartwise.operators.resampling import mean_intervals
from cartwise.operators.splits import is_test, snapshot_cutoff, wall_clock
from cartwise.plans import evaluation as E
from cartwise.plans.context import Marketplace
from cartwise.sources import workspace as W

SCORE = "pred_prob"
BOTH = {"baseline": E.POPULARITY, "model": SCORE}
K_TOP = 10
TREES, DEPTH, RATE, SEED = 100, 6, 0.1, 42
# The fit reads about so many labelled rows.  Boosting passes over its input for every
# level of every tree; scoring covers all rows.
FIT_ROWS = 200_000

CATEGORY_CODES_SQL = "WITH " + E.SPLIT_CTE + """
SELECT candidate_category AS category,
       CAST(row_number() OVER (ORDER BY candidate_category) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT t.candidate_category FROM training t JOIN spl s USING (snapshot_id)
      WHERE s.split = 'train')
"""

FEATURE_ROWS_SQL = "WITH " + E.SPLIT_CTE + """,
codes AS (
  SELECT candidate_category,
         CAST(row_number() OVER (ORDER BY candidate_category) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT t.candidate_category FROM training t JOIN spl s USING (snapshot_id)
        WHERE s.split = 'train'))
SELECT t.snapshot_id, t.candidate_item_id, s.split, t.cart_value, t.cart_item_count, t.has_drink,
       t.has_dessert, t.hour_of_day, t.weekday, t.candidate_price,
       c.code AS candidate_category_code, t.candidate_popularity, t.matches_user_veg_pref, t.label
FROM training t JOIN spl s USING (snapshot_id)
LEFT JOIN codes c ON c.candidate_category = t.candidate_category
"""

TRAIN_RANKER_SQL = """
SELECT CAST(position AS INTEGER) AS position, feature FROM (VALUES
  (1, 'cart_value'), (2, 'cart_item_count'), (3, 'has_drink'), (4, 'has_dessert'),
  (5, 'hour_of_day'), (6, 'weekday'), (7, 'candidate_price'), (8, 'candidate_category'),
  (9, 'candidate_popularity'), (10, 'matches_user_veg_pref')) t(position, feature)
"""


def fitting_rows(mk: Marketplace, fit_rows: int = FIT_ROWS, until: int | None = None) -> DataFrame:
    """All rows of snapshots before ``until``, drawn by a keyed hash to about ``fit_rows`` rows.

    ``until`` is in microseconds since 1970; by default it is the split's cutoff.
    """
    earlier = ~is_test(mk.cutoff if until is None else until)
    total = mk.headers.where(earlier).agg(F.sum("n_candidates")).first()[0] or 0
    rows = mk.training.where(earlier)
    if total <= fit_rows:
        return rows
    return rows.where(keyed_uniform(SEED, "fit", "snapshot_id") < fit_rows / total)


def fit_ranker(mk: Marketplace, fit_rows: int = FIT_ROWS, until: int | None = None) -> PipelineModel:
    """Fit on a sample written once, in one partition per core; category codes cover all rows before ``until``."""
    path = W.publish(fitting_rows(mk, fit_rows, until).repartition(mk.spark.sparkContext.defaultParallelism),
                     mk.output_path("fitting_rows"))
    labels = ML.categories(mk.training.where(~is_test(mk.cutoff if until is None else until)))
    return ML.train_ranker(mk.spark.read.parquet(path), TREES, DEPTH, RATE, SEED, labels)


def fit_and_store(mk: Marketplace) -> str:
    """Fit the ranker and store a new version; return its path."""
    return ML.save_ranker(fit_ranker(mk), mk.ranker_root)


def stored_ranker(mk: Marketplace) -> str:
    """Path of the newest ranker stored for this feed location, fitting one only if none exists."""
    path = ML.latest_ranker(mk.spark, mk.ranker_root)
    return path if path is not None else fit_and_store(mk)


def restored_model(mk: Marketplace) -> tuple[str, PipelineModel]:
    path = stored_ranker(mk)
    model, _, _ = ML.load_ranker(mk.spark, path)
    return path, model


def scorer(model: PipelineModel):
    """The model as a function from candidate rows to rows with ``pred_prob``."""
    return lambda rows: ML.score_candidates(model, rows)


def scored_test_rows(mk: Marketplace) -> DataFrame:
    """Test rows with the stored model's score, written once per stored model."""
    path, model = restored_model(mk)
    folder = os.path.join(mk.output_path("test_scores"), os.path.basename(path))
    return W.materialize(mk.spark, folder, lambda: ML.score_candidates(model, mk.test_rows))


def both_rankings(mk: Marketplace) -> DataFrame:
    """Per test snapshot the metrics of popularity (``baseline``) and of the model (``model``).

    With the snapshot's order, diner and restaurant.  Written once per stored model: one row per
    snapshot, where the scored rows are one per candidate.
    """
    path, model = restored_model(mk)
    folder = os.path.join(mk.output_path("both_rankings"), os.path.basename(path))
    return W.materialize(mk.spark, folder, lambda: M.ranking_metrics(
        ML.score_candidates(model, mk.rows_by_cart(mk.test_carts)), BOTH, K_TOP,
        ("order_id", "user_id", "restaurant_id")))


def model_metrics(mk: Marketplace) -> DataFrame:
    """Per test snapshot metrics of the ranking by model score."""
    return both_rankings(mk).select("snapshot_id", "model.*")


# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------

def category_codes(spark: SparkSession, base: str) -> DataFrame:
    """Zero-based codes of candidate categories fitted on the train side only."""
    return ML.category_codes(Marketplace(spark, base).train_rows)


def feature_rows(spark: SparkSession, base: str) -> DataFrame:
    """Keys, split side, the ten features in stored order (category coded) and the label."""
    mk = Marketplace(spark, base)
    return ML.feature_rows(mk.training, ML.category_codes(mk.train_rows), mk.cutoff)


def train_ranker(spark: SparkSession, base: str) -> DataFrame:
    """Fit and store the ranker; return its ordered feature list."""
    mk = Marketplace(spark, base)
    path = fit_and_store(mk)
    _, features, _ = ML.load_ranker(spark, path)
    return spark.createDataFrame([(i + 1, f) for i, f in enumerate(features)],
                                 "position INT, feature STRING")


def model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every test-side training row with the stored model's probability of purchase."""
    return scored_test_rows(Marketplace(spark, base)).select(
        "snapshot_id", "candidate_item_id", "label", SCORE)


def model_recommendations(spark: SparkSession, base: str, k: int = K_TOP) -> DataFrame:
    """The model's top k candidates of each test snapshot."""
    return recommend_top_k(scored_test_rows(Marketplace(spark, base)), SCORE, k,
                           extra=[SCORE, "label"])


def model_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Mean precision, recall and acceptance at 10 of the model ranking."""
    return M.evaluation_means(model_metrics(Marketplace(spark, base)))


def evaluate_rankers(spark: SparkSession, base: str) -> DataFrame:
    """Five business metrics of popularity and the model, with lift and lift %."""
    return M.lift_table(both_rankings(Marketplace(spark, base)))


def evaluate_rankers_whole_menu(spark: SparkSession, base: str) -> DataFrame:
    """The metrics of ``evaluate_rankers`` with the whole menu as candidates.

    The training table forces bought items among a snapshot's candidates; here the
    label decides only what counts as a hit.
    """
    mk = Marketplace(spark, base)
    _, model = restored_model(mk)
    pool = C.label_candidates(C.candidate_pool(mk.snapshots.where(is_test(mk.cutoff)), mk.menu_items))
    return M.lift_table(M.ranking_metrics(ML.score_candidates(model, pool), BOTH, K_TOP))


def scored_checkout_carts(mk: Marketplace) -> DataFrame:
    """The whole menu for every order as it stands at checkout, scored by the stored ranker."""
    _, model = restored_model(mk)
    carts = B.checkout_carts(mk.food_orders, mk.order_lines, mk.menu_items, mk.diners)
    pool = C.candidate_pool(carts, mk.menu_items).withColumn(
        "matches_user_veg_pref", preference_match("veg_preference", "_item_veg"))
    return ML.score_candidates(model, pool)


def checkout_recommendations(spark: SparkSession, base: str, k: int = K_TOP) -> DataFrame:
    """The model's top k add-ons from the whole menu for every order as it stands at checkout."""
    top = recommend_top_k(scored_checkout_carts(Marketplace(spark, base)), SCORE, k, extra=[SCORE])
    return top.select(F.col("snapshot_id").alias("order_id"), "rank", "candidate_item_id", SCORE)


def diverse_checkout_recommendations(spark: SparkSession, base: str, k: int = K_TOP) -> DataFrame:
    """Likely add-ons at checkout, spread over the menu's categories.

    Every candidate placed halves the score of the others in its category, so a cart is not shown ten drinks.
    """
    top = spread_top_k(scored_checkout_carts(Marketplace(spark, base)), SCORE, "candidate_category", k)
    return top.select("order_id", F.col("rank").cast("int").alias("rank"), "candidate_item_id",
                      "candidate_category", SCORE, "score")


def segment_show_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """From which purchase probability an add-on is worth showing, per cart-value segment.

    The earlier half of the test snapshots turns scores into probabilities and picks the
    thresholds, the later half judges them.  Calibration and thresholds are stored beside the results.
    """
    mk = Marketplace(spark, base)
    path, model = restored_model(mk)
    middle, value = snapshot_cutoff(mk.test_headers, 0.5), G.value_threshold(mk.test_headers)
    segment = F.when(F.col("cart_value") >= F.lit(value), F.lit(G.HIGH)).otherwise(F.lit(G.LOW)).alias("segment")
    judging = F.coalesce(is_test(middle), F.lit(False)).alias("judging")
    pool = C.label_candidates(C.candidate_pool(mk.snapshots.where(is_test(mk.cutoff)), mk.menu_items))
    folder = os.path.join(mk.output_path("show_thresholds"), os.path.basename(path))
    # All that follows needs only how many rows have each score, and how many of them were bought.
    counts = W.materialize(spark, os.path.join(folder, "scores"), lambda: ML.score_candidates(model, pool).groupBy(
        segment, judging, F.col(SCORE).alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("n_bought")))
    tuning = counts.where("NOT judging")
    if tuning.isEmpty():
        return spark.createDataFrame([], "segment STRING, threshold DOUBLE, n_snapshots LONG, bought_share DOUBLE, "
                                         "mean_probability DOUBLE, shown_per_snapshot DOUBLE, precision DOUBLE, recall DOUBLE")
    calibration = P.fit_calibration(tuning.groupBy("score").agg(F.sum("n").alias("n"), F.sum("n_bought").alias("n_bought")))
    calibration.write().save(os.path.join(folder, "calibration", W.new_version_name()))
    thresholds = spark.read.parquet(W.publish(P.best_thresholds(calibration.transform(tuning), "segment"),
                                              os.path.join(folder, "thresholds")))
    sizes = mk.test_headers.where(is_test(middle)).groupBy(segment).agg(F.count(F.lit(1)).alias("n_snapshots"))
    results = P.shown_results(calibration.transform(counts.where("judging")), thresholds, "segment")
    return results.join(sizes, "segment").select(
        "segment", "threshold", "n_snapshots", "bought_share", "mean_probability",
        (F.col("n_shown") / F.col("n_snapshots")).alias("shown_per_snapshot"), "precision", "recall")


def lift_confidence(spark: SparkSession, base: str) -> DataFrame:
    """The model's lift over popularity per business metric, with the range that other orders would put it in."""
    mk = Marketplace(spark, base)
    both = both_rankings(mk)
    gains = {metric: F.col(f"model.{part}") - F.col(f"baseline.{part}") for metric, part in zip(
        M.METRICS, ["precision_at_k", "recall_at_k", "any_hit", "hit_revenue", "n_hits"])}
    n_orders = both.select("order_id").distinct().count()
    return M.lift_table(both).join(mean_intervals(both, gains), "metric").select(
        "metric", "lift", F.col("low").alias("lift_low"), F.col("high").alias("lift_high"),
        F.lit(n_orders).cast("long").alias("n_orders"))


def segment_report(spark: SparkSession, base: str) -> DataFrame:
    """Per cart-value segment: the model's precision, acceptance and order value."""
    mk = Marketplace(spark, base)
    segs = G.value_segments(E.test_headers(mk)).select("snapshot_id", "segment")
    return M.segment_metrics(model_metrics(mk).join(segs, "snapshot_id"), "segment")


def cold_start_report(spark: SparkSession, base: str) -> DataFrame:
    """Model and popularity acceptance of Cold-Start (at most five orders) and Warm diners."""
    mk = Marketplace(spark, base)
    return _cohort_acceptance(K.lifetime_cohorts(both_rankings(mk), mk.orders))


def _cohort_acceptance(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("cohort").agg(
        F.avg("model.any_hit").alias("model_acceptance"),
        F.avg("baseline.any_hit").alias("baseline_acceptance"),
        F.count(F.lit(1)).alias("n_snapshots"))


def prior_cohort_report(spark: SparkSession, base: str) -> DataFrame:
    """Model and popularity acceptance by leak-free cohort.

    Cohorts come from each diner's orders placed strictly before the
    snapshot's order (``cold_start_prior_orders``), so no future order decides
    whether a diner counts as new.
    """
    mk = Marketplace(spark, base)
    return _cohort_acceptance(K.prior_order_cohorts(both_rankings(mk), mk.orders, since=mk.cutoff))


def category_acceptance(spark: SparkSession, base: str, k: int = K_TOP) -> DataFrame:
    """Which add-on categories each ranker wins on, over test snapshots.

    For popularity and the model: per candidate category, the bought items
    shown in the top k (hits), the snapshots with at least one such hit,
    their share of all test snapshots, and the hits' revenue.
    """
    mk = Marketplace(spark, base)
    scored = scored_test_rows(mk)
    n_snapshots = mk.test_headers.count()
    ranked = None
    for name, score in (("popularity", "candidate_popularity"), ("model", SCORE)):
        r = M.rank_candidates(scored, score).where((F.col("rank") <= k) & (F.col("label") == 1))
        r = r.select("snapshot_id", "candidate_category", "candidate_price",
                     F.lit(name).alias("ranker"))
        ranked = r if ranked is None else ranked.unionByName(r)
    return ranked.groupBy("ranker", F.col("candidate_category").alias("category")).agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.countDistinct("snapshot_id").alias("snapshots_with_hit"),
        (F.countDistinct("snapshot_id") / F.lit(n_snapshots)).alias("hit_rate"),
        F.sum("candidate_price").alias("hit_revenue"))


def restaurant_lift(spark: SparkSession, base: str) -> DataFrame:
    """Per restaurant: acceptance of popularity and of the model, and the model's lift, to
    find menus where the ranker helps or hurts; ``n_snapshots`` tells how sure a row is."""
    rows = both_rankings(Marketplace(spark, base)).groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.avg("baseline.any_hit").alias("baseline_acceptance"),
        F.avg("model.any_hit").alias("model_acceptance"))
    return rows.withColumn("lift", F.col("model_acceptance") - F.col("baseline_acceptance"))


def retraining_backtest(spark: SparkSession, base: str) -> DataFrame:
    """What monthly retraining is worth: acceptance per test month of popularity, the stored
    model, and a model retrained on all snapshots before that month.

    In the first test month the stored model is the newest there is, so it stands for both.
    Every fit draws on the snapshots that ``n_train_snapshots`` counts and reads about
    ``FIT_ROWS`` of their rows.  The fits run side by side: each is many short jobs.
    """
    mk = Marketplace(spark, base)
    month = epoch_micros(F.date_trunc("month", "order_timestamp").cast("timestamp_ntz"))
    # One row per calendar month of the test period.
    months = sorted(r[0] for r in mk.test_headers.select(month).distinct().collect())
    with ThreadPoolExecutor(max_workers=4) as pool:
        fits = [pool.submit(fit_ranker, mk, until=start) for start in months[1:]]
        scored = scored_test_rows(mk).withColumnRenamed(SCORE, "stored_prob")
        models = [fit.result() for fit in fits]
    results = []
    for i, start in enumerate(months):
        rows = scored.where(month == start)
        rows = ML.score_candidates(models[i - 1], rows) if i else rows.withColumn(SCORE, F.col("stored_prob"))
        rankings = {"baseline": E.POPULARITY, "stored": "stored_prob", "retrained": SCORE}
        fitted_on = mk.headers.where(~is_test(start if i else mk.cutoff)).count()
        results.append(M.ranking_metrics(rows, rankings, K_TOP).agg(
            F.first(wall_clock(start)).cast("date").alias("month"),
            F.first(F.lit(fitted_on).cast("long")).alias("n_train_snapshots"),
            F.count(F.lit(1)).alias("n_snapshots"),
            *[F.avg(f"{name}.any_hit").alias(f"{name}_acceptance") for name in rankings]))
    if not results:
        return spark.createDataFrame([], "month DATE, n_train_snapshots LONG, n_snapshots LONG, "
                                         "baseline_acceptance DOUBLE, stored_acceptance DOUBLE, "
                                         "retrained_acceptance DOUBLE")
    return reduce(DataFrame.unionByName, results)


def model_replay(spark: SparkSession, base: str, rounds: int = 3,
                 n_snapshots: int | None = None) -> DataFrame:
    """Rounds of model recommendations per test snapshot, rescoring after each accept.

    ``n_snapshots`` replays only that many test snapshots, drawn as in
    ``replay_snapshot_sample``; by default every test snapshot is replayed.
    """
    mk = Marketplace(spark, base)
    _, model = restored_model(mk)
    rows = mk.test_rows
    if n_snapshots is not None:
        chosen = E.replay_snapshot_sample(spark, base, n_snapshots)
        rows = rows.join(chosen, ["snapshot_id", "candidate_item_id"], "left_semi")
    return R.sequential_replay(rows, scorer(model), K_TOP, rounds, score_col=SCORE)


def model_replay_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean cumulative accepts per round of the model replay."""
    return R.replay_summary(model_replay(spark, base))


def ranker_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Scores of test rows before and after storing and restoring the ranker.

    A newly fitted ranker scores the test rows in memory, is stored in a folder of
    its own with its feature list and category codes, and is restored in a new
    session that scores them again.
    """
    mk = Marketplace(spark, base)
    model = fit_ranker(mk)
    keys = ["snapshot_id", "candidate_item_id"]
    before = ML.score_candidates(model, mk.test_rows).select(
        *keys, F.col(SCORE).alias("pred_prob_before"))
    path = ML.save_ranker(model, mk.output_path("ranker_round_trip"))
    fresh = spark.newSession()
    restored, features, _ = ML.load_ranker(fresh, path)
    if features != ML.feature_list(model):
        raise AssertionError(f"restored feature list {features} differs from the stored one")
    test_again = Marketplace(fresh, base).test_rows
    after = ML.score_candidates(restored, test_again).select(
        *keys, F.col(SCORE).alias("pred_prob_after"))
    return before.join(after, keys, "full_outer")


def strategic_analysis(spark: SparkSession, base: str) -> DataFrame:
    """The analysis run in long form: section, item, metric, value.

    Value segments and cold-start cohorts for model and popularity, the
    model replay by round, and scoring throughput of the stored model over
    the 200-snapshot replay sample and over all test rows, and percentiles of the
    number of candidates per test snapshot.
    """
    mk = Marketplace(spark, base)
    parts = []

    def long(df: DataFrame, section: str, item: str, metrics: list[str]) -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                         *[F.col(m).cast("double").alias(m) for m in metrics]) \
            .unpivot(["section", "item"], metrics, "metric", "value")

    parts.append(long(segment_report(spark, base), "segment", "segment",
                      ["precision_at_10", "acceptance_rate", "avg_order_value", "n_snapshots"]))
    parts.append(long(cold_start_report(spark, base), "cold_start", "cohort",
                      ["model_acceptance", "baseline_acceptance", "n_snapshots"]))
    parts.append(long(model_replay_summary(spark, base), "replay", "round",
                      ["mean_accepts", "n_snapshots"]))
    _, model = restored_model(mk)
    sample = E.replay_snapshot_sample(spark, base)
    rows = mk.test_rows.join(sample, ["snapshot_id", "candidate_item_id"], "left_semi")
    timings = []
    for name, df in (("replay_sample", rows), ("all_test_rows", mk.test_rows)):
        start = time.perf_counter()
        # Summing the scores keeps Spark from leaving them out.
        n, _ = ML.score_candidates(model, df).agg(F.count(F.lit(1)), F.sum(SCORE)).first()
        secs = time.perf_counter() - start
        timings.append((name, "rows_scored", float(n)))
        timings.append((name, "seconds", secs))
        timings.append((name, "rows_per_second", n / secs if secs > 0 else None))
    parts.append(spark.createDataFrame(
        [("scoring", a, b, c) for a, b, c in timings],
        "section STRING, item STRING, metric STRING, value DOUBLE"))
    sizes = mk.test_headers.select(F.col("n_candidates").cast("double").alias("candidates"))
    parts.append(long(percentile_summary(sizes, "candidates").withColumn("item", F.lit("all_test_snapshots")),
                      "candidates_per_snapshot", "item", ["p50", "p95", "p99", "mean", "max"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
