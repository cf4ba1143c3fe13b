"""Removing passages that repeat an earlier one, found by fixed blocks as anchors.

A repeat is a window of ``window`` words that also starts earlier: in a document
with a smaller doc_id, or further up in the same one.  Every word inside such a
window goes.

Any window holds one whole block if documents are cut into blocks of half its
length.  So the blocks of all documents form an index, and every run of that many
words, at any offset, looks itself up in it.  Hits anchor the search: only the
windows around them can repeat, and these are compared by hashes so long that two in
the whole corpus agree by chance once in 100 million runs.
Neighbouring repeats merge into the longest one.

Documents that copy another as a whole are settled beforehand by their digest, and
repeats inside one document by that document alone.  Each document reports
a run or window once, and only counts and smallest ids are gathered per window, so
a passage that a third of all documents share burdens no single task.
"""

from __future__ import annotations

import math
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.text import whole_text, written
from cartwise.operators.joins import dimension_join

WINDOW = 20
NO_ID = (1 << 63) - 1
# Bits of an anchor beyond those that number all words: one lookup in some 80,000 hits by chance.
SPARE_BITS = 13
BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


@cache
def letters(base: int) -> np.ndarray:
    """A random-looking number for each byte."""
    from xxhash import xxh64_intdigest

    return np.array([xxh64_intdigest(bytes([b]), base) for b in range(256)], dtype=np.uint64)


@cache
def powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2^bits powers of ``base`` and of its inverse, modulo 2^64."""
    def of(factor: int) -> np.ndarray:
        factors = np.full(1 << bits, factor, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return of(base), of(pow(base, -1, 1 << 64))


class Line:
    """The words of a text, joined by single spaces, with hashes of runs of them.

    A run's hash is a polynomial of its bytes.  All of them come from one running sum over
    the line, so their cost doesn't depend on how long the runs are.
    """

    def __init__(self, text: str):
        self.line = b" ".join(text.encode("utf-8", "surrogatepass").split())
        self.data = np.frombuffer(self.line, dtype=np.uint8)
        spaces = np.flatnonzero(self.data == ord(" "))
        self.starts = np.concatenate([[0], spaces + 1]) if self.line else spaces
        self.ends = np.concatenate([spaces, [len(self.line)]]) if self.line else spaces
        self.sums: dict[int, np.ndarray] = {}

    def runs(self, size: int, base: int = BASES[0]) -> np.ndarray:
        """One hash for every run of ``size`` words, by the word where it starts."""
        n = len(self.starts) - size + 1
        if n <= 0:
            return np.empty(0, dtype=np.uint64)
        up, down = powers(base, len(self.line).bit_length())
        if base not in self.sums:
            self.sums[base] = np.concatenate([np.zeros(1, dtype=np.uint64),
                                              np.cumsum(letters(base)[self.data] * up[:len(self.data)])])
        sums, starts = self.sums[base], self.starts[:n]
        return (sums[self.ends[size - 1:]] - sums[starts]) * down[starts]


def _changes(ordered: np.ndarray) -> np.ndarray:
    """True where a sorted array has a value that the place before it hasn't."""
    return np.concatenate([np.ones(min(1, len(ordered)), dtype=bool), ordered[1:] != ordered[:-1]])


def first_places(keys: np.ndarray) -> np.ndarray:
    """True where a value occurs for the first time."""
    order, first = np.argsort(keys, kind="stable"), np.zeros(len(keys), dtype=bool)
    first[order[_changes(keys[order])]] = True
    return first


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different values, sorted; for the short arrays here, faster than ``np.unique``."""
    ordered = np.sort(keys)
    return ordered[_changes(ordered)]


def anchors(line: Line, window: int, bits: int) -> np.ndarray:
    """Keys of all runs of half a window, as non-negative numbers of ``bits`` bits (63 at most)."""
    if len(line.starts) < window:
        return np.empty(0, dtype=np.int64)
    return (line.runs((window + 1) // 2) >> np.uint64(64 - bits)).astype(np.int64)


def near_hits(keys: np.ndarray, hits: np.ndarray, window: int) -> np.ndarray:
    """For each window, whether one of the runs inside it is among ``hits``."""
    seen = np.concatenate([[0], np.cumsum(np.isin(keys, hits))])
    inside = window - (window + 1) // 2 + 1
    return seen[inside:] > seen[:-inside]


def measured(text: Column, window: int) -> Column:
    """n_words, the digest of the words joined by spaces, and whether the text repeats a window of its own."""
    @F.pandas_udf("n_words LONG, digest STRING, repeats BOOLEAN")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for line in map(Line, texts):
            own = line.runs(window)
            rows.append((len(line.starts), sha256(line.line).hexdigest(), len(distinct(own)) < len(own)))
        return pd.DataFrame(rows, columns=["n_words", "digest", "repeats"])

    return measure(text)


def lookups(text: Column, window: int, bits: int, step: int = 1) -> Column:
    """The distinct anchors of a text that start at every ``step``-th word."""
    @F.pandas_udf("array<long>")
    def look(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: distinct(anchors(Line(t), window, bits)[::step]))

    return look(text)


def windows(text: Column, hits: Column, window: int, bits: int) -> Column:
    """Two hashes of the distinct windows around a text's hits: 64 bits, and as many as make twice ``bits`` in all."""
    @F.pandas_udf("a array<long>, b array<long>")
    def find(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, found):
            line = Line(text)
            a, b = (line.runs(window, base) for base in BASES)
            a, b = a.view(np.int64), (b >> np.uint64(min(63, 128 - 2 * bits))).astype(np.int64)
            if len(a):
                at = near_hits(anchors(line, window, bits), own, window) & first_places(a)
                a, b = a[at], b[at]
            rows.append((a, b))
        return pd.DataFrame(rows, columns=["a", "b"])

    return find(text, hits)


def remaining(text: Column, hits: Column, first: Column, window: int, bits: int) -> Column:
    """n_words, n_removed and the words that stay, given the windows that no earlier document has."""
    @F.pandas_udf("n_words LONG, n_removed LONG, kept STRING")
    def remove(texts: pd.Series, found: pd.Series, firsts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own, new in zip(texts, found, firsts):
            line = Line(text)
            words, a = line.line.split(), line.runs(window).view(np.int64)
            gone = np.zeros(len(words) + 1, dtype=np.int64)
            if len(a):
                repeated = near_hits(anchors(line, window, bits), own, window) & ~np.isin(a, new)
                starts = np.flatnonzero(repeated | ~first_places(a))
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + window, -1)
            kept = [w for w, n in zip(words, np.cumsum(gone)) if not n]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return remove(text, hits, first)


def hits_of(docs: DataFrame, window: int, bits: int) -> DataFrame:
    """(doc_id, key) of all anchors that other documents share; ``docs`` has doc_id and text."""
    blocks = docs.select(F.explode(lookups(F.col("text"), window, bits, (window + 1) // 2)).alias("key"), "doc_id")
    index = blocks.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("owner"))
    probes = docs.select(F.explode(lookups(F.col("text"), window, bits)).alias("key"), "doc_id")
    # The index has a tenth of the rows and each key once, so a task holds its part in memory and the
    # lookups need no sorting.
    met = probes.join(index.hint("shuffle_hash"), "key").where("n > 1 or doc_id != owner")
    # Whoever else owns a block that was hit takes part as a lookup; a sole owner's lookup was left out above.
    both = F.when(F.col("n") > 1, F.array("doc_id")).otherwise(F.array("doc_id", "owner"))
    return met.select(F.explode(both).alias("doc_id"), "key")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, and ``kept``, the remaining words.

    ``docs`` needs doc_id and text; other columns are ignored.  Words are runs of
    characters other than ASCII white space.  ``kept`` is null where nothing was removed: the text
    stays as it is.  Null and empty texts have no words.  Rows without a doc_id
    come after all others; rows that share a doc_id do not remove each other's words.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), whole_text("text").alias("text"))
    rows = written(docs.select("doc_id", measured(F.col("text"), window).alias("m")).select("doc_id", "m.*"))
    bits = min(63, SPARE_BITS + math.ceil(math.log2(1 + (rows.agg(F.sum("n_words")).first()[0] or 0))))

    # Whole copies: all words go, unless another row of the same doc_id is no copy and needs a closer look.
    # Written first, so that Spark can split the rows of a hot digest when they meet it.
    first = written(rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1"))
    copy = (F.col("doc_id") > F.col("first")) & (F.col("n_words") >= window)
    copies = written(rows.join(first, "digest").groupBy("doc_id").agg(F.min(copy).alias("copy"))
                     .where("copy").select("doc_id"))
    originals = (dimension_join(docs, copies.withColumn("copy", F.lit(True)), "doc_id", "left", salt_cols=["doc_id"])
                 .where("copy IS NULL").drop("copy"))

    own = rows.where("repeats").join(copies, "doc_id", "left_anti").select("doc_id", F.lit(None).cast("long").alias("key"))
    flagged = written(hits_of(originals, window, bits).unionByName(own)
                      .groupBy("doc_id").agg(F.collect_set("key").alias("hits")))
    # Hits and windows grow with the corpus, so they are never broadcast.  The ids alone keep documents
    # without hits, about half of them, from being shuffled.
    near = dimension_join(originals, written(flagged.select("doc_id")), "doc_id", "inner", salt_cols=["doc_id"])
    suspects = written(near.join(flagged.hint("merge"), "doc_id"))
    found = (suspects.select("doc_id", windows(F.col("text"), F.col("hits"), window, bits).alias("w"))
             .select("doc_id", F.explode(F.arrays_zip("w.a", "w.b")).alias("w")))
    earliest = found.groupBy("w").agg(F.min("doc_id").alias("doc_id"))
    news = written(earliest.groupBy("doc_id").agg(F.collect_list("w.a").alias("new")))
    judged = (suspects.join(news.hint("merge"), "doc_id", "left")
              .select("doc_id", remaining(F.col("text"), F.col("hits"), F.coalesce("new", F.array().cast("array<long>")),
                                          window, bits).alias("r")).select("doc_id", "r.*"))

    whole = rows.join(flagged.select("doc_id"), "doc_id", "left_anti").join(
        copies.withColumn("copy", F.lit(True)), "doc_id", "left")
    rest = whole.select(
        "doc_id", "n_words", F.when(F.col("copy"), F.col("n_words")).otherwise(0).alias("n_removed"),
        F.when(F.col("copy"), F.lit("")).alias("kept"),
        F.when(F.col("copy"), F.sha2(F.lit(""), 256)).otherwise(F.col("digest")).alias("kept_sha256"))
    return judged.withColumn("kept_sha256", F.sha2("kept", 256)).unionByName(rest).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept_sha256",
        F.when(F.col("n_removed") > 0, F.col("kept")).alias("kept"))
