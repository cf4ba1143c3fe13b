"""Turns raw documents into a tokenised training corpus, stage by stage.

Every stage reads what the one before it wrote, and all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwise.llm import exact_dedup, jobs, mixing, quality, simhash
from cartwise.llm.text import short_batches, word_count
from cartwise.sources.workspace import new_version_name, shared_root


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_dedup.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    short_batches(spark)
    return simhash.drop_near_copies(docs, shingle=4, max_bits=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out so that sources meet their weights."""
    return mixing.mixed_documents(docs, word_count("text"), jobs.source_schedules)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token count and digests of every document in the mix."""
    short_batches(spark)
    return jobs.bpe_digests(docs)


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("SimHash near-dedup", dissimilar_documents),
    ("mixing sources", mixed_sources),
    ("byte-level BPE", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    folder = os.path.join(shared_root(spark), "cartwise", "corpus", new_version_name())
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(i))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
