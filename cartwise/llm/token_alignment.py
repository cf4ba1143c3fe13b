"""Which tokens of two vocabularies cover the same bytes of a text.

Both tokenizers cut the same bytes into tokens.  Wherever tokens of both end, the
text falls into groups that correspond; inside a group the cuts differ.  Groups
are found by pointer jumping: each token points to the token of the other side
that overlaps it farthest to the right, and pointers are replaced by their
target's pointer until nothing changes.  Each then points to the last token of its
group.  This runs over the tokens of many texts at once.

Neither tokenizer joins characters across a space that follows other text, so
texts are cut there, and each distinct chunk is encoded and aligned once per task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.text import whole_text, written
from cartwise.operators.joins import dimension_join

# A space and what follows, up to the next space that does not follow white space.
CHUNK = r" [^ ]*(?:(?<=\s) [^ ]*)*"
REMEMBERED = 200_000
SECOND = 1 << 32  # a linked pair of ids is first * SECOND + second

SCHEMA = """doc_id LONG, n_a LONG, n_b LONG, n_groups LONG, n_links LONG, groups_sha256 STRING,
            pairs ARRAY<LONG>, times ARRAY<INT>"""


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters stand for themselves, the characters from U+0100 on for the other bytes in order."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def terminals(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For every token of A, then of B, the last B token of its group.

    The ends are ascending byte offsets, and both sides end at the same one.
    """
    n_a = len(a_ends)
    to_b = np.searchsorted(b_ends, a_ends)
    to_a = np.searchsorted(a_ends, b_ends)
    shared = a_ends[to_a] == b_ends
    points = np.concatenate([n_a + to_b, np.where(shared, n_a + np.arange(len(b_ends)), to_a)])
    while True:
        further = points[points]
        if np.array_equal(further, points):
            return points - n_a
        points = further


def linked(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of all tokens that share a byte, in order."""
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), side="right")
    n = np.searchsorted(b_ends, a_ends) - first + 1
    a = np.repeat(np.arange(len(a_ends)), n)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + first[a]


class Aligner:
    """Aligns texts between a byte-level tokenizer file (A) and a sentencepiece model (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        import regex
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        letters = byte_letters()
        self.a_bytes = [bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode()
                        for piece in map(self.a.id_to_token, range(self.a.get_vocab_size()))]
        model = sentencepiece_model_pb2.ModelProto.FromString(pieces)
        model.normalizer_spec.add_dummy_prefix = False  # chunks bring their space
        self.b = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.b_bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace("▁", " ").encode()
                        for p in model.pieces]
        self.chunks, self.known = regex.compile(CHUNK).findall, {}

    def learn(self, chunks: list[str]) -> None:
        """Remember (number of A ids, B ids and groups, groups as text, linked pairs) of each chunk, or None."""
        ids_a = [e.ids for e in self.a.encode_batch(chunks, add_special_tokens=False)]
        ids_b = self.b.encode(chunks, num_threads=1)
        whole = [b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == c.encode()
                 for a, b, c in zip(ids_a, ids_b, chunks)]
        self.known.update((c, None) for c, ok in zip(chunks, whole) if not ok)
        chunks, ids_a, ids_b = ([x for x, ok in zip(xs, whole) if ok] for xs in (chunks, ids_a, ids_b))
        if not chunks:
            return
        flat_a, flat_b = [i for a in ids_a for i in a], [i for b in ids_b for i in b]
        a_ends = np.cumsum([len(self.a_bytes[i]) for i in flat_a])
        b_ends = np.cumsum([len(self.b_bytes[i]) for i in flat_b])
        last = terminals(a_ends, b_ends)
        group_b, b_in = np.unique(last[len(flat_a):], return_counts=True)
        _, a_in = np.unique(last[:len(flat_a)], return_counts=True)
        left, right = linked(a_ends, b_ends)
        pairs = np.array(flat_a, dtype=np.int64)[left] * SECOND + np.array(flat_b, dtype=np.int64)[right]
        link_cuts = np.searchsorted(left, np.cumsum([len(a) for a in ids_a]))
        text_a, text_b, names, i, j = list(map(str, flat_a)), list(map(str, flat_b)), [], 0, 0
        for n, m in zip(a_in.tolist(), b_in.tolist()):
            names.append(",".join(text_a[i:i + n]) + "|" + ",".join(text_b[j:j + m]))
            i, j = i + n, j + m
        group_cuts = np.searchsorted(group_b, np.cumsum([len(b) for b in ids_b])).tolist()
        at = link = 0
        for c, a, b, groups, links in zip(chunks, ids_a, ids_b, group_cuts, link_cuts.tolist()):
            self.known[c] = len(a), len(b), groups - at, ";".join(names[at:groups]), pairs[link:links]
            at, link = groups, links

    def align(self, texts: list[str]) -> list[tuple]:
        """(n_a, n_b, n_groups, n_links, groups_sha256, pairs, times) of each text."""
        cut = [self.chunks(" " + t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*cut).difference(self.known))
        if new:
            self.learn(new)
        return [self.joined([self.known[c] for c in chunks]) for chunks in cut]

    @staticmethod
    def joined(chunks: list[tuple | None]) -> tuple:
        if not chunks or None in chunks:
            return 0, 0, 0, 0, "", [], []
        n_a, n_b, n_groups, names, links = zip(*chunks)
        pairs, times = np.unique(np.concatenate(links), return_counts=True)
        return (sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), sha256(";".join(names).encode()).hexdigest(),
                pairs, times.astype("int32"))


def aligned(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): token and group counts, the groups' digest, and the distinct linked
    ``pairs`` of ids with how many ``times`` each occurs."""
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(byte_level, pieces)
        names = [c.split()[0] for c in SCHEMA.split(",")][1:]
        for batch in batches:
            found = pd.DataFrame(aligner.align(batch["text"].tolist()), columns=names)
            found.insert(0, "doc_id", pd.array(batch["doc_id"], dtype="Int64"))
            yield found

    return docs.select("doc_id", whole_text("text").alias("text")).mapInPandas(align, SCHEMA)


def alignment(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``docs`` needs doc_id and text; other columns are ignored.  ``byte_level`` is the
    content of a tokenizers file, ``pieces`` that of a sentencepiece model.  A pair's
    count is the number of documents in which its ids are linked; ``count_sum`` adds
    it up over a document's links, and ``n_best`` counts the links whose pair is
    the commonest of its first id.  Null and empty texts, and those that a
    tokenizer does not give back byte for byte, have no tokens: zeros and an empty
    digest.  Repeated rows count as documents each.
    """
    rows = written(aligned(docs, byte_level, pieces))
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("held"))
    counts = written(counts).withColumn("a", F.shiftright("pair", 32))
    top = counts.groupBy("a").agg(F.max("held").alias("top"))
    # Written, so that its size is known when the join below chooses how to bring it to the links.
    table = written(counts.join(top, "a").select("pair", "held", (F.col("held") == F.col("top")).alias("best")))
    own = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    links = (rows.withColumn("row", F.monotonically_increasing_id())
             .select(*own, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link"))
             .select(*own, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")))
    joined = dimension_join(links, table, "pair", "left", salt_cols=["row"])
    return joined.groupBy(*own).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0)).cast("long").alias("n_best"),
        F.coalesce(F.sum(F.col("times") * F.col("held")), F.lit(0)).cast("long").alias("count_sum"),
    ).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
