"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists byte strings in the order in which they were merged.  The
sentencepiece model holds the same strings, with every byte written as one
printable character, scored by negative rank; sentencepiece joins the best
scored neighbours first, so it makes the same merges.  It does not normalise
the text.  Pieces that the split pattern cuts from a text are encoded one by
one; each task remembers the pieces it has seen.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwise.llm.pieces import PieceEncoder
from cartwise.llm.text import whole_text


def byte_characters() -> str:
    """A printable character, none of them white space, for each of the 256 bytes."""
    return "".join(chr(b if 33 <= b <= 126 else 0x100 + b) for b in range(256))


def read_ranks(file: bytes) -> list[bytes]:
    """The byte strings in a rank file's content, by rank."""
    ranked = [line.split() for line in file.splitlines() if line.strip()]
    return [base64.b64decode(piece) for piece, _ in sorted(ranked, key=lambda r: int(r[1]))]


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised BPE model whose ids are the ranks."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model, letters = pb.ModelProto(), byte_characters()
    for rank, piece in enumerate(vocabulary):
        model.pieces.add(piece=piece.decode("latin-1").translate(letters), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(vocabulary)
    spec = model.normalizer_spec
    spec.name = "identity"
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
    return model.SerializeToString()


def encoder(vocabulary: list[bytes]) -> PieceEncoder:
    """Encodes texts to ids, as little-endian unsigned 32-bit integers."""
    from sentencepiece import SentencePieceProcessor

    model, letters = SentencePieceProcessor(model_proto=sentencepiece_model(vocabulary)), byte_characters()
    return PieceEncoder(lambda pieces: model.encode(
        [p.encode().decode("latin-1").translate(letters) for p in pieces], num_threads=1))


def encoded(text: Column, vocabulary: list[bytes]) -> Column:
    """The text's token ids as little-endian unsigned 32-bit integers; empty for a null or empty text."""
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = encoder(vocabulary)
        for texts in batches:
            yield pd.Series(list(codec.encode(texts)), dtype=object)

    return encode(whole_text(text))


def decoded(ids: Column, vocabulary: list[bytes]) -> Column:
    """The bytes that ``ids``, as made by :func:`encoded`, stand for."""
    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda own: b"".join(map(vocabulary.__getitem__, array("I", own))))

    return decode(ids)
