"""Byte-level BPE with a sentencepiece model that is written straight from a rank file.

The rank file lists the vocabulary in the order of its merges. A sentencepiece BPE model
merges the pair with the highest score first, so a piece with the score -rank merges as in
the rank file. Sentencepiece works on characters; each byte therefore gets a character of
its own, in pieces and in the text. The normaliser does nothing.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from txnflow.llm.textblocks import cut

#: Splits a text into the parts that are encoded one by one.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Character of each byte: letters from U+4E00, which no normaliser or splitter treats specially.
_CHARS = [chr(0x4E00 + b) for b in range(256)]
#: -1 as a 64-bit varint: the model has no such special piece.
_NONE = 2**64 - 1
_TO_CHARS = dict(enumerate(_CHARS))
#: Parts that an encoder remembers; when they are full, it keeps those that occur again.
_REMEMBERED = 120_000
#: Bytes of text encoded together.
_TOGETHER = 1 << 20


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file (base64 token and rank per line), by rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return sorted(ranks, key=ranks.__getitem__)


def _field(number: int, value: bytes | int | float) -> bytes:
    """A protocol buffer field."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def sentencepiece_model(vocabulary: Sequence[bytes]) -> bytes:
    """A serialised BPE model: `vocabulary` by rank, then single bytes it lacks and the unknown piece."""
    known = set(vocabulary)
    single = [bytes([b]) for b in range(256) if bytes([b]) not in known]
    pieces = [_field(1, "".join(_CHARS[b] for b in token).encode()) + _field(2, -float(rank)) for rank, token in enumerate([*vocabulary, *single])]
    unknown = _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)
    trainer = _field(3, 2) + _field(4, len(pieces) + 1) + _field(40, len(pieces)) + _field(41, _NONE) + _field(42, _NONE) + _field(43, _NONE)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in [*pieces, unknown]) + _field(2, trainer) + _field(3, normalizer)


class Encoder(dict):
    """Encodes texts. Remembers the ids of recent parts, as bytes of 32-bit numbers; `earlier` holds those from before it was full."""

    def __init__(self, vocabulary: Sequence[bytes]) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(vocabulary))
        self.ranks = {token: rank for rank, token in enumerate(vocabulary)}
        self.earlier: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def learn(self, parts: list[str]) -> None:
        """Encode these parts and remember them."""
        merge = []
        for part in parts:
            rank = self.ranks.get(part.encode())
            if rank is None:
                merge.append(part)
            else:  # such a part is this token, even if no merges lead to it
                self[part] = np.int32(rank).tobytes()
        pieces = self.model.encode([p.encode().decode("latin-1").translate(_TO_CHARS) for p in merge], num_threads=1)
        self.update((p, np.array(ids, np.int32).tobytes()) for p, ids in zip(merge, pieces))

    def __missing__(self, part: str) -> bytes:
        self[part] = ids = self.earlier[part]
        return ids

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. New parts of all texts are encoded together, as each call of the model takes a while."""
        parts = [self.split(text) for text in texts]
        every = set().union(*parts)
        if unknown := [p for p in every if p not in self and p not in self.earlier]:
            if len(self) > _REMEMBERED:
                self.earlier = dict(self)
                self.clear()
                unknown = [p for p in every if p not in self.earlier]
            self.learn(unknown)
        return [np.frombuffer(b"".join(map(self.__getitem__, p)), np.int32) for p in parts]


@lru_cache(maxsize=1)
def _encoder(vocabulary: tuple[bytes, ...]) -> Encoder:
    return Encoder(vocabulary)


def _bounds(lengths: list[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _encode(texts: pa.Array, vocabulary: tuple[bytes, ...]) -> pa.Array:
    encoder = _encoder(vocabulary)
    ids = [x for part in cut(texts, _TOGETHER) for x in encoder([t or "" for t in part.to_pylist()])]
    return pa.ListArray.from_arrays(pa.array(_bounds([len(x) for x in ids]).astype(np.int32)), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def _decode(lists: pa.Array, vocabulary: tuple[bytes, ...]) -> pa.Array:
    data = np.frombuffer(b"".join(vocabulary), np.uint8)
    starts = _bounds([len(t) for t in vocabulary])
    sizes, texts = np.diff(starts), []
    for row in lists:
        ids = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
        ends = np.cumsum(sizes[ids])
        texts.append(data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[ids] - ends + sizes[ids], sizes[ids])].tobytes())
    return pa.array(texts, pa.binary())


# Spark copies a deterministic function into each expression that uses its result, so those that encode aren't declared so.


def encode_texts(text: Column, vocabulary: Sequence[bytes]) -> Column:
    """Token ids of each whole text, without special tokens; none for a null or empty text."""
    vocabulary = tuple(vocabulary)
    return F.arrow_udf(lambda texts: _encode(texts, vocabulary), "array<int>").asNondeterministic()(text)


def decode_ids(ids: Column, vocabulary: Sequence[bytes]) -> Column:
    """The bytes that these token ids stand for. Null lists give no bytes."""
    vocabulary = tuple(vocabulary)
    return F.arrow_udf(lambda lists: _decode(lists, vocabulary), "binary")(ids)


def encode_and_decode(text: Column, vocabulary: Sequence[bytes]) -> Column:
    """Struct of the token ids of each whole text and the bytes that these ids decode to.

    One Python worker does both, which halves the memory of two functions in a row.
    """
    vocabulary = tuple(vocabulary)

    def run(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, vocabulary)
        return pa.StructArray.from_arrays([ids, _decode(ids, vocabulary)], ["ids", "decoded"])

    return F.arrow_udf(run, "ids array<int>, decoded binary").asNondeterministic()(text)
