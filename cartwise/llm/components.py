"""Connected components of a link table, as rounds of joins.

Kiveris et al. (2014), "Connected components in MapReduce and beyond":
alternate hanging each node's larger neighbours on its smallest one
(large star) and its smaller neighbours on the smallest (small star) until
nothing moves.  Links stay distributed; each round is written to the shared
folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.text import settled, written


def _hang(pairs: DataFrame) -> DataFrame:
    """Each node's neighbours ``b``, and itself, with the smallest of them as ``low``.

    The smallest ones are written first: joined as they are read, they let Spark split
    the neighbours of a node that holds a large share of all links.  The join is a merge,
    since there may be as many nodes as documents, too many to broadcast.
    """
    low = written(pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
    return pairs.join(low.hint("merge"), "a")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that is not itself the smallest of its component.

    ``links`` has the long columns ``a`` and ``b``, in any order, repeats allowed.
    """
    links = settled(links.where("a != b")
                    .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = settled(_hang(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .distinct())
        hung = _hang(large)
        small = (hung.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(hung.select("a", F.col("low").alias("b"))).distinct())
        links = settled(small)
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
