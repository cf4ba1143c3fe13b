"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A document's 64-bit fingerprint takes, per bit, the majority over the XXH64
values of its word shingles.  Fingerprints within ``max_bits`` bits of each
other are linked, and linked documents form groups.

Links are found by meeting in the middle.  Two fingerprints within ``r`` bits
have a value within ``r / 2`` of both, so if each emits all values that near,
they meet.  For r = 4 that is 2,081 values per fingerprint, some 50 KB a
document.  The search therefore first emits balls over 32-bit halves: one half
differs by at most r / 2 bits, so a quarter of the radius, 33 values per half,
is enough to meet.  Pairs that meet are checked on all 64 bits.  Where more than
``CROWD`` fingerprints meet in one value, comparing pairs would grow with the
square of the crowd; its members emit the full ball instead.  All who share a
value of the full ball are within r bits of each other, so each is linked to the
smallest of them and no pairs are formed.  Both ways find every link that matters
to the groups.
"""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.components import components
from cartwise.llm.text import settled, whole_text, written

CROWD = 64
SEED = 42
CHUNK = 1 << 16


def simhash(text: str, shingle: int) -> int:
    """Fingerprint of one text as a signed 64-bit number; 0 for a text without words."""
    import numpy as np
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = ends - [len(w) + 1 for w in words]
    size = min(shingle, len(words))
    spans = list(zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist()))
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(spans), CHUNK):
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in spans[i:i + CHUNK]],
                          dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans)).view(">i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """:func:`simhash` of each whole text; 0 for a null or empty one."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, shingle)).astype("int64")

    return of(whole_text(text))


def ball(bits: int, radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of ``bits`` bits, as signed 64-bit numbers."""
    masks = (sum(1 << i for i in flips)
             for n in range(radius + 1) for flips in combinations(range(bits), n))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _half(fp: Column, high: bool) -> Column:
    """One half of a fingerprint as a non-negative number; bit 32 tells the halves apart."""
    half = F.shiftrightunsigned(fp, 32) if high else fp.bitwiseAND(F.lit(0xFFFFFFFF))
    return half.bitwiseOR(F.lit(1 << 32)) if high else half


def near_links(prints: DataFrame, max_bits: int = 4, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` bits."""
    if max_bits % 4:
        raise ValueError("max_bits must be a multiple of 4: the radius is halved twice")
    # A row grows to 66 here, so few bytes make many: keep them from being packed into few tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.repartition(tasks)
    masks = F.lit(ball(32, max_bits // 4))
    low, high = (_half(F.col("fp"), h) for h in (False, True))
    keyed = prints.select("fp", F.explode(F.concat(
        F.transform(masks, lambda m: low.bitwiseXOR(m)),
        F.transform(masks, lambda m: high.bitwiseXOR(m)))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Spark estimates exploded tables by the rows before: unhinted, it would gather these on the driver to broadcast them.
    met = settled(keyed.join(sizes.hint("merge"), "key"))

    few = met.where(F.col("n") <= crowd)
    a, b = F.col("a"), F.col("b")
    apart = a.bitwiseXOR(b)
    of_high = F.col("key") >= F.lit(1 << 32)
    own = F.when(of_high, _half(a, True)).otherwise(_half(a, False))
    half_apart = F.bit_count(F.when(of_high, F.shiftrightunsigned(apart, 32)).otherwise(_half(apart, False)))
    # Near halves also meet in a's own value; one report of such a pair is enough.
    once = (half_apart > max_bits // 4) | (F.col("key") == own)
    pairs = (few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")).hint("merge"), "key")
             .where((a < b) & (F.bit_count(apart) <= max_bits) & once).select("a", "b"))

    many = met.where(F.col("n") > crowd).select("fp").distinct()
    full = many.select("fp", F.explode(F.transform(F.lit(ball(64, max_bits // 2)),
                                                   lambda m: F.col("fp").bitwiseXOR(m))).alias("key"))
    hub = F.min("fp").over(Window.partitionBy("key"))  # at most one ball of fingerprints per key
    stars = full.select(F.col("fp").alias("a"), hub.alias("b")).where("a != b")
    return pairs.unionByName(stars).distinct()


def near_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, crowd: int = CROWD) -> DataFrame:
    """One row per document: doc_id, fp (signed 64 bits), component_id.

    ``docs`` needs the columns doc_id and text; other columns are ignored.
    The component_id is the smallest doc_id reachable over links.  Null and
    empty texts have fingerprint 0 and are linked like any other.  Documents
    with equal fingerprints are one node, so thousands of copies cost no more
    than one.  Repeated rows return a row each.
    """
    rows = settled(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")))
    nodes = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(nodes.select("fp"), max_bits, crowd))
    nodes = (nodes.join(roots.withColumnRenamed("node", "fp").hint("merge"), "fp", "left")
             .withColumn("root", F.coalesce("root", "fp")))
    # The small sides are written first, so that Spark can split the rows of a large group.
    smallest = written(nodes.groupBy("root").agg(F.min("first_id").alias("component_id")))
    groups = written(nodes.join(smallest.hint("merge"), "root").select("fp", "component_id"))
    return rows.join(groups.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with the smallest doc_id of each near-duplicate group, all columns as they were.

    Rows that share the kept doc_id stay.  Rows without a doc_id stay only when
    no document of their group has one.
    """
    keep = near_groups(docs, shingle, max_bits).where("doc_id <=> component_id").select("doc_id").distinct()
    packed = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    same = packed["doc_id"].eqNullSafe(keep["doc_id"])
    return packed.join(keep, same, "left_semi").select("row.*")
