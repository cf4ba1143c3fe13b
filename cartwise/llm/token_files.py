"""Token ids in compressed files that allow reading any range without decoding the rest.

Documents are tokenised in ascending doc_id order and gathered into blocks.
Each block is compressed with a grammar (Larsson and Moffat, "Off-line
dictionary-based compression", 2000): frequent pairs of neighbouring ids are
replaced by new ids, again and again, and the block stores what each new id
stands for and how many tokens it expands to.  The lengths tell which stored ids
cover a wanted range.

A file set is a Parquet folder with one row per block:

* shard, first_token: the range of doc_ids the block belongs to, and its place in it;
* doc_ids, doc_tokens, doc_symbols: its documents, their tokens and stored ids;
* pairs, lengths: left and right part of each new id, and its expanded length;
* symbols: the stored ids.  All numbers are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.pieces import PieceEncoder
from cartwise.llm.text import whole_text

END = 2  # closes each document; never part of a pair, so that no pair spans documents
FIRST_NEW = 1 << 17  # above the ids of any vocabulary used here
BLOCK_TOKENS = 2_000_000
LEAST_COUNT = 8
SLOT_BITS = 20

FILE_SCHEMA = """shard INT, first_token LONG, doc_ids ARRAY<LONG>, doc_tokens ARRAY<LONG>,
                 doc_symbols ARRAY<LONG>, pairs BINARY, lengths BINARY, symbols BINARY"""


class Tokenizer:
    """Ids of whole texts by a byte-level tokenizer file, as little-endian unsigned 32-bit integers."""

    def __init__(self, json: str):
        from tokenizers import Tokenizer as Model

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.model = Model.from_str(json)
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        self.by_piece = PieceEncoder(lambda pieces: [
            e.ids for e in self.model.encode_batch_fast(pieces, add_special_tokens=False)])

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Texts that hold the string of a special token are encoded whole, the others by piece."""
        for special, group in groupby(texts, lambda t: any(s in t for s in self.special)):
            if special:
                yield from (array("I", self.model.encode(t, add_special_tokens=False).ids).tobytes() for t in group)
            else:
                yield from self.by_piece.encode(group)


def _frequent(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(found, rank): the pairs that occur ``LEAST_COUNT`` times, rarest first, and which of them begins
    at each position, -1 for none."""
    pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
    rank = np.full(len(pairs), -1, dtype=np.int64)
    # Pairs share slots, so a slot's count is at least that of its pairs; few positions are left to sort.
    slots = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    at = np.flatnonzero((np.bincount(slots, minlength=1 << SLOT_BITS)[slots] >= LEAST_COUNT)
                        & (symbols[:-1] != END) & (symbols[1:] != END))
    found, which, counts = np.unique(pairs[at], return_inverse=True, return_counts=True)
    order = np.argsort(counts, kind="stable")
    order = order[counts[order] >= LEAST_COUNT]
    ranks = np.full(len(found), -1, dtype=np.int64)
    ranks[order] = np.arange(len(order))
    rank[at] = ranks[which]
    return found[order], rank


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pairs, symbols): the grammar's pairs and the ids left after replacing them.

    Each pass replaces many pairs at once; where two overlap, the more frequent
    one goes first.  It ends when no pair is frequent any more.
    """
    symbols, rules, n_rules = ids.astype(np.uint32), [], 0
    while len(symbols) > 1:
        found, rank = _frequent(symbols)
        if not len(found):
            break
        beside = np.r_[-1, rank, -1]
        at = np.flatnonzero((rank >= 0) & (rank >= beside[:-2]) & (rank >= beside[2:]))
        # Neighbours are now the same pair, as in a run of one id: take every other one.
        begins = np.r_[True, np.diff(at) > 1]
        run_start = at[np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))]
        at = at[(at - run_start) % 2 == 0]
        # A pair that mostly gave way waits for the next pass; the most frequent one never does.
        used = 2 * np.bincount(rank[at], minlength=len(found)) >= LEAST_COUNT
        at = at[used[rank[at]]]
        names = FIRST_NEW + n_rules + np.cumsum(used) - 1
        symbols[at] = names[rank[at]]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, found = symbols[keep], found[used]
        rules.append(np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        n_rules += len(found)
    return (np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32)), symbols


def rule_lengths(pairs: np.ndarray) -> np.ndarray:
    """Tokens that each new id expands to; a pair only names ids made before it."""
    lengths = []
    for left, right in pairs.tolist():
        lengths.append(sum(1 if s < FIRST_NEW else lengths[s - FIRST_NEW] for s in (left, right)))
    return np.array(lengths, dtype=np.uint32)


class Grammar:
    """Expands the stored ids of one block."""

    def __init__(self, pairs: bytes, lengths: bytes):
        self.lengths, expanded = np.frombuffer(lengths, "<u4"), []
        for left, right in np.frombuffer(pairs, "<u4").reshape(-1, 2).tolist():
            expanded.append([t for s in (left, right) for t in ([s] if s < FIRST_NEW else expanded[s - FIRST_NEW])])
        self.expanded = np.array([t for e in expanded for t in e], dtype=np.uint32)
        self.at = np.cumsum(self.lengths, dtype=np.int64) - self.lengths

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """Tokens that each stored id stands for."""
        sizes = np.ones(len(symbols), dtype=np.int64)
        new = symbols >= FIRST_NEW
        sizes[new] = self.lengths[symbols[new] - FIRST_NEW]
        return sizes

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        sizes = self.sizes(symbols)
        out = np.repeat(symbols, sizes)
        new = out >= FIRST_NEW
        if new.any():
            nth = np.arange(len(out)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            out[new] = self.expanded[self.at[out[new] - FIRST_NEW] + nth[new]]
        return out

    def tokens(self, symbols: np.ndarray, first: int, last: int) -> np.ndarray:
        """Tokens ``first`` to ``last`` (exclusive) of the block, expanding only the ids that cover them."""
        ends = np.cumsum(self.sizes(symbols))
        a, b = np.searchsorted(ends, first, "right"), np.searchsorted(ends, last, "left") + 1
        skipped = first - (ends[a - 1] if a else 0)
        return self.expand(symbols[a:b])[skipped:skipped + last - first]


def _block(shard: int, first_token: int, doc_ids: list, texts: list[bytes]) -> dict:
    sizes = np.array([len(t) // 4 for t in texts])
    pairs, symbols = compress(np.frombuffer(b"".join(texts), "<u4"))
    lengths = rule_lengths(pairs)
    ends = np.cumsum(Grammar(pairs.tobytes(), lengths.tobytes()).sizes(symbols))
    doc_symbols = np.diff(np.searchsorted(ends, np.cumsum(sizes)) + 1, prepend=0)
    return {"shard": shard, "first_token": first_token, "doc_ids": doc_ids, "doc_tokens": sizes.tolist(),
            "doc_symbols": doc_symbols.tolist(), "pairs": pairs.astype("<u4").tobytes(),
            "lengths": lengths.astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes()}


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Tokenise ``docs`` (doc_id, text) in doc_id order into a new file set at ``path``.

    ``tokenizer`` is the content of a tokenizers file.  Every document ends with
    id 2; null and empty texts are just that.  Rows without a doc_id come
    first; repeated rows are written each.  A block closes after the document with
    which it reaches ``BLOCK_TOKENS``, so a task holds one block and one document.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, end = Tokenizer(tokenizer), np.array([END], "<u4").tobytes()
        shard, written, held, ids, texts = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc_id, tokens in zip(batch["doc_id"], model.encode(batch["text"])):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(tokens + end)
                held += len(texts[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield pd.DataFrame([_block(shard, written, ids, texts)])
                    written, held, ids, texts = written + held, 0, [], []
        if ids:
            yield pd.DataFrame([_block(shard, written, ids, texts)])

    (docs.select("doc_id", whole_text("text").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(blocks, FILE_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start and ids of every document in a file set.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                tokens = Grammar(b.pairs, b.lengths).expand(np.frombuffer(b.symbols, "<u4")).astype("<u4")
                ends = np.cumsum(b.doc_tokens)
                starts = ends - b.doc_tokens
                yield pd.DataFrame({
                    "doc_id": pd.array(b.doc_ids, dtype="Int64"), "start": b.shard_start + b.first_token + starts,
                    "ids": [tokens[i:j].tobytes() for i, j in zip(starts, ends)]})

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda n, x: n + x)
    # One row per shard, and there are no more shards than the writing job had tasks.
    totals = sorted(files.groupBy("shard").agg(F.sum(tokens)).collect())
    starts = np.cumsum([0] + [n for _, n in totals]).tolist()
    table = spark.createDataFrame([(s, at) for (s, _), at in zip(totals, starts)], "shard INT, shard_start LONG")
    return files.join(F.broadcast(table), "shard").mapInPandas(documents, "doc_id LONG, start LONG, ids BINARY")
