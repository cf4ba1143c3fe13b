"""Mixing sources to target weights that change over the training run.

Every source has a weight schedule, linear in training progress from 0 to 1.
Its integral is the source's share of all words the mix takes.  Within a
source, documents are taken in the order of a keyed hash, pass after pass,
until the source's target is met.  A document's place in that order is turned
into a place in the training run by inverting the source's cumulative demand,
the integral of its schedule; the mix is the documents sorted by that place.

Running totals over a source never pass through one task: documents are dealt
into slots of about ``SLOT_ROWS``, slots are summed, and the totals before each
slot are added to running totals inside it.  Sources are a table like any other, so
there may be as many as there are web hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.text import settled, written
from cartwise.operators.joins import dimension_join

SLOT_ROWS = 10_000
# Tables of sources of up to this many bytes are sent to every task.
SMALL_TABLE = 8 << 20


def by_source(plan: dict[str | None, tuple[float, float]]):
    """Schedules for a few sources by name, each with its weight at the start and at the end.

    Sources that ``plan`` leaves out have no weight.
    """
    def of(source: Column, nth: Column) -> tuple[Column, Column]:
        ends = [F.lit(0.0), F.lit(0.0)]
        for name, weights in plan.items():
            ends = [F.when(source.eqNullSafe(F.lit(name)), F.lit(float(w))).otherwise(rest)
                    for w, rest in zip(weights, ends)]
        return tuple(ends)

    return of


def numbered_sources(sources: DataFrame) -> DataFrame:
    """``sources`` with ``nth``: the place of each by code point, from 0, null last.

    Sorted rows are counted per task, and each task's rows follow those of the tasks before it.
    """
    ordered = settled(sources.orderBy(F.asc_nulls_last("source")).withColumn("at", F.monotonically_increasing_id()))
    task = F.shiftright("at", 33)
    tasks = ordered.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n"))
    ahead = tasks.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("ahead"))
    within = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return (ordered.withColumn("task", task).join(F.broadcast(ahead), "task")
            .withColumn("nth", F.col("ahead") + within).drop("at", "task", "ahead"))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` with ``target``: ``share`` of all words by weight, at most ``most`` times its size.

    ``sources`` needs the columns source_size and weight.  What a full source cannot
    take is shared out again among the others: words per unit of weight rise until no
    further source is full, each time from sums over the whole table.
    """
    weight, room = F.col("weight"), F.lit(float(most)) * F.col("source_size")
    unit = 0.0
    while True:
        full = weight * F.lit(unit) >= room
        # Weights are summed as decimals, so that the order of rows cannot change the result.
        sums = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, F.col("source_size"))).alias("full"),
                           F.sum(F.when(~full, weight.cast("decimal(28,12)"))).alias("open")).first()
        if not sums["open"]:
            break
        higher = (share * sums["all"] - most * (sums["full"] or 0)) / float(sums["open"])
        if higher <= unit:
            break
        unit = higher
    return sources.withColumn("target", F.when(full, room).otherwise(weight * F.lit(unit)))


def training_place(share: Column, start: Column, end: Column) -> Column:
    """Progress at which a source has met ``share`` of its demand.

    Solves start * t + (end - start) * t^2 / 2 = share * (start + end) / 2 for t.
    """
    rise = end - start
    root = F.sqrt(F.greatest(start * start + rise * share * (start + end), F.lit(0.0)))
    return F.when(F.abs(rise) < 1e-9, share).otherwise((root - start) / rise)


def mix(docs: DataFrame, size: Column, schedules, share: float = 1.5, most: float = 2.0,
        seed: int = 42) -> DataFrame:
    """Every document with what the mix takes of it.

    ``docs`` needs the columns doc_id and source.  ``size`` is a document's
    length in words.  ``schedules`` maps two columns, a source and its place among
    the sources by code point (from 0, null last), to its weight at the start and at
    the end of the run.  Returns ``row`` (all columns
    of ``docs`` as they were), size, source_size, target (its source's), taken
    (words taken, passes added up) and place (0 to 1, of its first pass; null if
    nothing is taken).  The document at which a source's target is met is taken
    in part, so that the words taken from a source are its target, rounded.
    Documents without words are never taken.  Reruns give the same result;
    repeated rows are documents of their own.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id"), F.col("source"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    found = numbered_sources(rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), (1 + F.floor(F.count(F.lit(1)) / SLOT_ROWS)).alias("slots")))
    start, end = schedules(F.col("source"), F.col("nth"))
    found = written(found.withColumns({"start": start, "end": end, "weight": (start + end) / 2}))
    # Null is a source too, so sources meet by a key that is never null.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("of")
    table = source_targets(found, share, most).select(
        key, F.col("nth").alias("number"), "source_size", "target", "start", "end", "slots")
    dealt = (dimension_join(rows.select("*", key), table, "of", max_broadcast_bytes=SMALL_TABLE, salt_cols=["doc_id"])
             .withColumn("draw", F.xxhash64("doc_id", F.lit(seed))).withColumn("slot", F.pmod("draw", "slots")))
    slots = dealt.groupBy("number", "slot").agg(F.sum("size").alias("slot_size"))
    before = Window.partitionBy("number").orderBy("slot")
    slots = slots.select("number", "slot", (F.sum("slot_size").over(before) - F.col("slot_size")).alias("ahead"))
    inside = Window.partitionBy("number", "slot").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offset = F.col("ahead") + F.sum("size").over(inside) - F.col("size")
    goal = F.round("target").cast("long")
    passes = F.floor(goal / F.greatest("source_size", F.lit(1)))
    last = F.greatest(F.lit(0), F.least(F.col("size"), goal - passes * F.col("source_size") - F.col("offset")))
    return (dealt.join(slots, ["number", "slot"]).withColumn("offset", offset)
            .withColumn("taken", (passes * F.col("size") + last).cast("long"))
            .select("row", "size", "source_size", "target", "taken", "offset", "start", "end",
                    F.when(F.col("taken") > 0, training_place(F.col("offset") / F.col("target"), F.col("start"),
                                                              F.col("end"))).alias("place")))


def mixed_documents(docs: DataFrame, size: Column, schedules, **settings) -> DataFrame:
    """The mix itself: documents in training order, all columns as they were.

    A document taken twice is there twice, each at its own place.  Texts stay
    whole: the one that a source takes in part is there if at least half of it is
    taken.
    """
    taken = mix(docs, size, schedules, **settings).where("taken > 0")
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    placed = taken.where(copies > 0).select(
        "row", "target", "start", "end", "offset", "source_size",
        F.explode(F.sequence(F.lit(0), copies - 1)).alias("nth"))
    share = F.least(F.lit(1.0), (F.col("offset") + F.col("nth") * F.col("source_size")) / F.col("target"))
    return (placed.select("row", training_place(share, F.col("start"), F.col("end")).alias("place"))
            .orderBy("place").select("row.*"))
