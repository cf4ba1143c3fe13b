"""Ranked search of all documents for a set of items, as multiplications of dense tiles.

A document scores the sum, over an item's terms, of the term's weight times its
impact in the document; both are whole numbers.  Documents are first reduced to
the terms that items use.  Then every task lays its documents' impacts out as
dense tiles and multiplies them with tiles of item weights, whose columns are
only the terms of those items.  Whole numbers below 2^53 are exact in float64, so
tiles hold no more terms than keeps every sum below that bound; sums of several
tiles are added as 64-bit integers.

Each task keeps the best documents it has seen per item.  A document that ties
with the last of them is kept until its doc_id decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.text import whole_text, written

DOC_TILE = 512
ITEM_TILE = 256
TERM_TILE = 4096
# Items searched in one pass over the documents; their terms go to every task.
ITEMS_PER_PASS = 10_000
EXACT = 1 << 53
NO_ID = (1 << 63) - 1
# Terms are runs of letters and digits, and of anything beyond ASCII; only A-Z are lower-cased.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(LETTERS).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms of the text), and the counts ``tfs`` of the ``terms`` that are in the vocabulary.

    Texts without terms are left out.  Rows without a doc_id get the largest one.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, found, per_doc = [], [], []
            for text in batch["text"]:
                terms = terms_of(text)
                known = [i for i in map(vocabulary.get, terms) if i is not None]
                sizes.append(len(terms))
                per_doc.append(len(known))
                found.extend(known)
            owner = np.repeat(np.arange(len(batch)), per_doc)
            keys, tfs = np.unique(owner * len(vocabulary) + np.array(found, dtype=np.int64), return_counts=True)
            cuts = np.searchsorted(keys, np.arange(1, len(batch)) * len(vocabulary))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n": sizes,
                "terms": np.split((keys % max(1, len(vocabulary))).astype("int32"), cuts),
                "tfs": np.split(tfs.astype("int32"), cuts)})

    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), whole_text("text").alias("text"))
    return rows.mapInPandas(count, "doc_id LONG, n LONG, terms ARRAY<INT>, tfs ARRAY<INT>").where("n > 0")


def term_weight(n_docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def impacts(tf: np.ndarray, n: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Saturating weight of a term's occurrences, lower in documents longer than the average."""
    length = 50 + 50 * n * n_docs // n_terms
    return 1_000_000_000 * tf // (1000 * tf + 20 * length)


class Best:
    """The ``k`` best documents of each item so far."""

    def __init__(self, k: int, n_items: int):
        self.k, self.least = k, np.ones(n_items, dtype=np.int64)
        self.item = self.score = self.doc = np.empty(0, dtype=np.int64)

    def add(self, first_item: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Take in a tile of scores, one row per document and one column per item from ``first_item`` on."""
        row, col = np.nonzero(scores >= self.least[first_item:first_item + scores.shape[1]])
        if not len(row):
            return
        item = np.concatenate([self.item, col + first_item])
        score = np.concatenate([self.score, scores[row, col]])
        doc = np.concatenate([self.doc, doc_ids[row]])
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        starts = np.searchsorted(item, item)
        rank = np.arange(len(item)) - starts
        last = rank == self.k - 1
        self.least[item[last]] = score[last]
        keep = rank < self.k
        self.item, self.score, self.doc = item[keep], score[keep], doc[keep]


def item_tiles(items: list[list[int]], weights: np.ndarray, item_tile: int, term_tile: int) -> list[tuple]:
    """(first item, columns, matrix) per tile: ``columns`` maps the vocabulary to the matrix's rows, or to -1."""
    width = min(term_tile, EXACT // (1_000_000 * max(1, int(weights.max(initial=1)))))
    tiles = []
    for first in range(0, len(items), item_tile):
        own = items[first:first + item_tile]
        used = np.unique([t for terms in own for t in terms]).astype(np.int64)
        for start in range(0, len(used), width):
            part = used[start:start + width]
            columns = np.full(len(weights), -1, dtype=np.int64)
            columns[part] = np.arange(len(part))
            matrix = np.zeros((len(part), len(own)))
            for i, terms in enumerate(own):
                at = columns[np.array(terms, dtype=np.int64)]
                matrix[at[at >= 0], i] = weights[part[at[at >= 0]]]
            tiles.append((first, columns, matrix))
    return tiles


def best_documents(counts: DataFrame, items: list[list[int]], weights: np.ndarray, n_docs: int, n_terms: int,
                   k: int, doc_tile: int = DOC_TILE, item_tile: int = ITEM_TILE,
                   term_tile: int = TERM_TILE) -> DataFrame:
    """(item, doc_id, score, task) with every task's ``k`` best documents of each item."""
    tiles = item_tiles(items, weights, item_tile, term_tile)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(k, len(items))
        for batch in batches:
            for start in range(0, len(batch), doc_tile):
                docs = batch.iloc[start:start + doc_tile]
                sizes = docs["terms"].map(len).to_numpy()
                row = np.repeat(np.arange(len(docs)), sizes)
                term = np.concatenate(docs["terms"].tolist()).astype(np.int64)
                tf = np.concatenate(docs["tfs"].tolist()).astype(np.int64)
                impact = impacts(tf, docs["n"].to_numpy()[row], n_docs, n_terms)
                ids, scores, at = docs["doc_id"].to_numpy(), None, 0
                for i, (first, columns, matrix) in enumerate(tiles):
                    col = columns[term]
                    dense = np.zeros((len(docs), matrix.shape[0]))
                    dense[row[col >= 0], col[col >= 0]] = impact[col >= 0]
                    part = (dense @ matrix).astype(np.int64)
                    scores = part if scores is None else scores + part
                    if i + 1 == len(tiles) or tiles[i + 1][0] != first:
                        best.add(first, scores, ids)
                        scores = None
        yield pd.DataFrame({"item": best.item, "doc_id": best.doc, "score": best.score})

    return (counts.mapInPandas(search, "item INT, doc_id LONG, score LONG")
            .withColumn("task", F.spark_partition_id()))


def _pass(docs: DataFrame, items: DataFrame, k: int, **tiles: int) -> DataFrame:
    texts: dict = {}
    for item_id, text in items.select("item_id", whole_text("text")).collect():
        texts.setdefault(item_id, set()).update(terms_of(text))
    words = sorted(set().union(*texts.values()))
    counts = written(term_counts(docs, {w: i for i, w in enumerate(words)}))
    n_docs, n_terms = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.full(len(words), term_weight(n_docs, 0), dtype=np.int64)
    for term, df in held.collect():  # no more rows than the items have terms
        weights[term] = term_weight(n_docs, df)
    place = {w: i for i, w in enumerate(words)}
    found = best_documents(counts, [[place[w] for w in own] for own in texts.values()], weights,
                           n_docs, n_terms, k, **tiles)
    order = [F.desc("score"), F.asc("doc_id")]
    # First among the tasks of one bucket, so that no task ranks what all others found for an item.
    for part in (["item", F.col("task") % 64], ["item"]):
        found = (found.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
                 .where(F.col("rank") <= k))
    names = docs.sparkSession.createDataFrame(
        list(enumerate(texts)), f"item INT, item_id {items.schema['item_id'].dataType.simpleString()}")
    return found.join(F.broadcast(names), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50, items_per_pass: int = ITEMS_PER_PASS,
           **tiles: int) -> DataFrame:
    """The ``k`` best documents of every item: item_id, rank (from 1), doc_id, score.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored.  Only documents that share a term with the item are returned, ties by
    ascending doc_id, rows without one last.  Null texts have no terms.  Repeated
    documents are ranked each; rows of ``items`` that share an item_id are one
    item with the terms of all.  ``items`` beyond ``items_per_pass`` are searched
    in further passes over the documents.
    """
    passes = math.ceil(items.count() / items_per_pass)
    nth = F.pmod(F.xxhash64("item_id"), F.lit(max(1, passes)))
    results = [_pass(docs, items.where(nth == i), k, **tiles) for i in range(max(1, passes))]
    return reduce(DataFrame.unionByName, results)
