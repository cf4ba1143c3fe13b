"""Exact deduplication of documents, in DataFrame operations only.

Two texts are equal when they are identical after each run of ASCII white
space is replaced by one space.  Equal texts are combined in three steps, and
each step compares the whole texts, not just their SHA-256:

1. every task combines the copies it holds itself (map-side aggregation);
2. copies meet by digest; digests with more than ``HOT_SHARE`` of all rows are
   first dealt over ``SALTS`` tasks each;
3. the winners of a hot digest's salts are combined.

Only the second step moves texts between tasks, once.  Which digests are hot
comes from a narrow table of digests, and there are at most ``1 / HOT_SHARE``
of them, which bounds the broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.text import SPACE, settled, whole_text

HOT_SHARE = 1e-4
SALTS = 32


def normal_text(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(whole_text(text), SPACE, " ")


def sha256_of(body: Column) -> Column:
    return F.sha2(body, 256)


def text_groups(docs: DataFrame, digest=sha256_of) -> tuple[DataFrame, DataFrame]:
    """(doc_id, digest) of every row, and (digest, keep_id, group_size) of every distinct text.

    ``digest`` maps the normalised text to a string.  Should two different
    texts ever share a digest, the job stops with an error instead of taking
    one for a copy of the other.
    """
    texts = (docs.select("doc_id", normal_text("text").alias("body"))
             .withColumn("digest", digest(F.col("body"))))
    rows = settled(texts.select("doc_id", "digest"))
    hot = (rows.groupBy("digest").count()
           .where(F.col("count") > F.lit(max(1.0, HOT_SHARE * rows.count())))
           .select("digest", F.lit(True).alias("hot")))
    salt = F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    merged = (texts.join(F.broadcast(hot), "digest", "left").withColumn("salt", salt)
              .groupBy("digest", "salt", "body")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    # A digest without salts has one row per distinct text here; only salted
    # winners still carry their text into the last comparison.
    winners = merged.select("digest", "keep_id", "group_size",
                            F.col("salt").isNull().cast("int").alias("complete"),
                            F.when(F.col("salt").isNotNull(), F.col("body")).alias("body"))
    clash = (F.sum("complete") > 1) | ~F.min("body").eqNullSafe(F.max("body"))
    groups = winners.groupBy("digest").agg(
        F.when(clash, F.raise_error(F.concat(F.lit("different texts share the digest "),
                                             F.first("digest"))).cast("long"))
        .otherwise(F.min("keep_id")).alias("keep_id"),
        F.sum("group_size").alias("group_size"))
    return rows, groups


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` needs the columns doc_id and text; other columns are ignored.
    Of equal texts the smallest doc_id is kept.  Null and empty texts are
    equal to each other.  A row without a doc_id is kept only when no equal
    text has one.  Repeated rows return a row each, with the same values.
    """
    rows, groups = text_groups(docs)
    # Written first, the groups join as they are read, and Spark can split a hot digest's rows.
    return rows.join(settled(groups), "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.

    A row that repeats both doc_id and text goes too.
    """
    _, groups = text_groups(docs)
    keep = groups.select(F.struct(F.col("keep_id"), F.col("digest")).alias("key"))
    packed = docs.select(F.struct(F.col("doc_id").alias("keep_id"),
                                  sha256_of(normal_text("text")).alias("digest")).alias("key"),
                         F.struct(*docs.columns).alias("row"))
    return packed.dropDuplicates(["key"]).join(keep, "key", "left_semi").select("row.*")
