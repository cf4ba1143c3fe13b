"""The add-on ranker: a pointwise boosted-tree classifier in Spark MLlib.

The candidate category is coded from 0 in ascending order on all rows of the training
period (the empty string, for unknown, first), also when the trees are fitted on a sample
of them, and marked nominal, so the trees split it by category sets.  The stored model is a ``PipelineModel``:
indexer, assembler and trees, saved together with the ordered feature list
and the category codes so that scoring never refits anything.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators.splits import is_test
from cartwise.sources.schemas import FEATURE_COLUMNS
from cartwise.sources.workspace import latest_version, new_version_name

CODE_COLUMN = "candidate_category_code"
CODED_FEATURES = [CODE_COLUMN if c == "candidate_category" else c for c in FEATURE_COLUMNS]


def categories(train_rows: DataFrame) -> list[str]:
    """The distinct categories in ascending code-point order; their positions are the codes.

    Cleaned rows hold at most the four known categories and the empty string.
    """
    return sorted(r[0] for r in train_rows.select("candidate_category").distinct().collect())


def codes_table(spark: SparkSession, labels: list[str]) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(labels)], "category STRING, code INT")


def category_codes(train_rows: DataFrame) -> DataFrame:
    """The fitted codes as a table (category, code)."""
    return codes_table(train_rows.sparkSession, categories(train_rows))


def feature_rows(rows: DataFrame, codes: DataFrame, cutoff) -> DataFrame:
    """Keys, split side, the ten features in stored order (category coded) and the label.

    A row's side follows from its order's timestamp and the split ``cutoff``,
    so no join with the split table is needed.
    """
    # The codes table has one row per cleaned category: at most the four
    # known categories and the empty string, so broadcasting it is bounded.
    lookup = codes.select(F.col("category").alias("candidate_category"),
                          F.col("code").alias(CODE_COLUMN))
    coded = rows.join(F.broadcast(lookup), "candidate_category", "left")
    side = F.when(is_test(cutoff), F.lit("test")).otherwise(F.lit("train"))
    return coded.select(
        "snapshot_id", "candidate_item_id", side.alias("split"),
        *[F.col(c).cast("int").alias(c) if c == CODE_COLUMN else F.col(c) for c in CODED_FEATURES],
        "label")


def ranker_estimator(labels: list[str], trees: int = 100, depth: int = 6, rate: float = 0.1,
                     seed: int = 42) -> Pipeline:
    """Indexer, assembler and a GBT classifier with no class weights or early stopping.

    ``labels`` are the categories in the order of their codes; others are kept apart.
    """
    indexer = StringIndexerModel.from_labels(labels, "candidate_category", CODE_COLUMN, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=CODED_FEATURES, outputCol="features",
                                handleInvalid="keep")
    # Trees of depth 6 are small enough to ship to every task, so node ids are
    # not cached (measured faster); the running predictions are still
    # checkpointed every 10 trees, so a lost executor never recomputes more.
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees,
                        maxDepth=depth, stepSize=rate, seed=seed,
                        cacheNodeIds=False, checkpointInterval=10)
    return Pipeline(stages=[indexer, assembler, gbt])


def train_ranker(train_rows: DataFrame, trees: int = 100, depth: int = 6, rate: float = 0.1,
                 seed: int = 42, labels: list[str] | None = None) -> PipelineModel:
    """Fit the ranker on training-period rows.

    If these are a sample, ``labels`` holds the :func:`categories` of all rows of the period.
    Boosting makes one short pass over its input per level of every tree, so the rows
    should be read from a stored table with about as many partitions as there are cores.
    """
    data = train_rows.select(*FEATURE_COLUMNS, F.col("label").cast("double").alias("label"))
    return ranker_estimator(categories(train_rows) if labels is None else labels,
                            trees, depth, rate, seed).fit(data)


def score_candidates(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``pred_prob``, the probability that the candidate is bought."""
    scored = model.transform(rows)
    return (scored.withColumn("pred_prob", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction", CODE_COLUMN))


def feature_list(model: PipelineModel) -> list[str]:
    """The ordered feature names of a fitted ranker, as stored."""
    coded = model.stages[1].getInputCols()
    return ["candidate_category" if c == CODE_COLUMN else c for c in coded]


COMMIT_MARKER = "_committed"


def save_ranker(model: PipelineModel, folder: str) -> str:
    """Store a new version of the ranker under ``folder``; return the version's path.

    The version holds the fitted stages, the ordered feature list and the
    category codes; a commit marker written last makes it visible to
    :func:`latest_ranker`, so a stop half-way never leaves a usable but
    incomplete model.
    """
    spark = SparkSession.getActiveSession()
    path = os.path.join(folder, new_version_name())
    model.write().save(os.path.join(path, "model"))
    spark.createDataFrame([(i + 1, f) for i, f in enumerate(feature_list(model))],
                          "position INT, feature STRING") \
        .coalesce(1).write.json(os.path.join(path, "feature_list"))
    labels = model.stages[0].labelsArray[0]
    codes_table(spark, labels).coalesce(1).write.json(os.path.join(path, "category_codes"))
    spark.range(1).coalesce(1).write.parquet(os.path.join(path, COMMIT_MARKER))
    return path


def latest_ranker(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest committed ranker version under ``folder``, or None."""
    return latest_version(spark, folder, COMMIT_MARKER)


def load_ranker(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str], DataFrame]:
    """Restore a stored ranker version with its feature list and category codes."""
    model = PipelineModel.read().session(spark).load(os.path.join(path, "model"))
    features = [r["feature"] for r in spark.read.schema("position INT, feature STRING")
                .json(os.path.join(path, "feature_list")).orderBy("position").collect()]
    codes = spark.read.schema("category STRING, code INT").json(os.path.join(path, "category_codes"))
    return model, features, codes
