"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

Short texts are encoded whole.  A huge one is encoded in chunks that overlap, with
the place of every token.  Two neighbouring chunks are spliced at a place in
their overlap where both start a token and where no encoding of the text could
do otherwise: before a run of spaces that follows another character.  The
vocabulary is searched once to prove that no token spans such a place.  If an
overlap has none, it is widened until one is found or the text is covered.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwise.llm.text import whole_text

CHUNK = 100_000
OVERLAP = 1_000
MARK = "▁"  # stands for a space in the vocabulary
SPACE = ord(" ")


class Counter:
    """Counts the tokens of texts as a sentencepiece model encodes them."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.splits_at_spaces = not any(MARK in p.lstrip(MARK) for p in pieces)

    def count(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk else "" for t in texts]
        counts = [len(ids) for ids in self.model.encode(short, num_threads=1)]
        return [n if len(t) <= self.chunk else self.count_long(t) for t, n in zip(texts, counts)]

    def token_starts(self, data: bytes, start: int, end: int) -> list[int]:
        """Byte offsets at which the tokens of one chunk start in the whole text."""
        pieces = self.model.encode(data[start:end].decode(), return_type="proto").pieces
        return [start + p.begin for p in pieces]

    def count_long(self, text: str) -> int:
        """Tokens before each splice come from the chunk on its left, the rest from the one on its right."""
        if not self.splits_at_spaces:
            return len(self.model.encode(text))
        # The left chunk is data[first:end]; its tokens count from ``begin`` on.
        data, total, first, begin = text.encode(), 0, 0, 0
        end = whole_character(data, self.chunk)
        left = self.token_starts(data, first, end)
        while end < len(data):
            overlap, splice = self.overlap, None
            while splice is None and overlap < end - begin:
                start = whole_character(data, end - overlap)
                stop = whole_character(data, start + max(self.chunk, 2 * overlap))
                right = self.token_starts(data, start, stop)
                splice = max((p for p in set(left) & set(right)
                              if p > start and data[p] == SPACE and data[p - 1] != SPACE), default=None)
                overlap *= 2
            if splice is None:  # not one such place in the whole chunk: encode it anew, twice as long
                end = whole_character(data, first + 2 * (end - first))
                left = [p for p in self.token_starts(data, first, end) if p >= begin]
            else:
                total += sum(p < splice for p in left)
                left, first, begin, end = [p for p in right if p >= splice], start, splice, stop
        return total + len(left)


def whole_character(data: bytes, at: int) -> int:
    """``at``, or the next place that does not cut a UTF-8 character."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return min(at, len(data))


def token_count(text: Column, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """Number of tokens of each whole text, without special tokens; 0 for a null or empty text."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(model, chunk, overlap)
        for texts in batches:
            yield pd.Series(counter.count(texts.tolist()), dtype="int64")

    return count(whole_text(text))
