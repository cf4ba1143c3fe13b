"""Encoding texts piece by piece, for vocabularies whose tokens never span two pieces."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator

# How byte-level vocabularies of this family cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces remembered at a time; the bound limits memory and changes no result.
REMEMBERED = 200_000
BATCH_CHARS = 1_000_000


class PieceEncoder:
    """Encodes each distinct piece once and joins the ids, as little-endian unsigned 32-bit integers.

    ``encode_pieces`` maps a list of pieces to a list of ids for each.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[list[int]]]):
        import regex

        self.encode_pieces, self.split, self.known = encode_pieces, regex.compile(SPLIT).findall, {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        held, chars = [], 0
        for text in texts:
            held.append(self.split(text))
            chars += len(text)
            if chars >= BATCH_CHARS:
                yield from self._join(held)
                held, chars = [], 0
        yield from self._join(held)

    def _join(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*texts).difference(self.known))
        for piece, ids in zip(new, self.encode_pieces(new)):
            self.known[piece] = array("I", ids).tobytes()
        return (b"".join(map(self.known.__getitem__, pieces)) for pieces in texts)
