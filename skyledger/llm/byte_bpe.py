"""Byte-level BPE encoding and decoding with a sentencepiece model built from the ranks.

A rank file lists byte strings and their merge ranks. Each byte is mapped to
one character, and the mapped strings become the pieces of a sentencepiece BPE
model, scored by negative rank with an identity normalizer, so that
sentencepiece merges in rank order. Text is split into pre-tokens first and
each is encoded on its own. Decoding maps ids back to their byte strings.
"""

from __future__ import annotations

import base64
import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from skyledger.llm.frames import append_columns
from skyledger.llm.pretokens import CHUNK, PRETOKEN

# Byte b is written as the character BYTE_BASE + b; none of these is white space.
BYTE_BASE = 0x100
# Chunks a Python worker remembers before it starts afresh.
CACHE_SIZE = 400_000


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 string and rank per line), in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _message(field: int, payload: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(payload)) + payload


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _mapped(token: bytes) -> str:
    return "".join(chr(BYTE_BASE + b) for b in token)


def serialize_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece ModelProto whose piece ids are the ranks; the unknown piece comes last."""
    # Fields of SentencePiece: piece 1, score 2, type 3 (unknown 2). Of ModelProto: pieces 1, trainer 2, normalizer 3.
    pieces = [
        _message(1, _message(1, _mapped(t).encode()) + _varint(2 << 3 | 5) + struct.pack("<f", -rank))
        for rank, t in enumerate(tokens)
    ]
    unknown = _message(1, _message(1, b"<unk>") + _number(3, 2))
    trainer = _message(2, _number(3, 2) + _number(40, len(tokens)))  # model type BPE, id of the unknown piece
    normalizer = _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))
    return b"".join([*pieces, unknown, trainer, normalizer])


class ByteBpe:
    """Encoder and decoder over one vocabulary, with a bounded cache of encoded chunks."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.cache: dict[str, bytes] = {}

    # Only encoding needs these two.
    @cached_property
    def whole(self) -> dict[str, int]:
        return {_mapped(t): i for i, t in enumerate(self.tokens)}

    @cached_property
    def model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=serialize_model(self.tokens))

    def _learn(self, chunks: list[str]) -> None:
        if len(self.cache) + len(chunks) > CACHE_SIZE:
            self.cache.clear()
        split = [[_mapped(p.encode()) for p in PRETOKEN.findall(c)] for c in chunks]
        # A pre-token that is itself a vocabulary entry is one token, whether or not merges lead to it.
        parts = list({p for pieces in split for p in pieces if p not in self.whole})
        merged = dict(zip(parts, self.model.encode(parts, num_threads=1))) if parts else {}
        for chunk, pieces in zip(chunks, split):
            ids = [i for p in pieces for i in ([self.whole[p]] if p in self.whole else merged[p])]
            self.cache[chunk] = np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers; none for a null text."""
        chunks = CHUNK.findall(text or "")
        try:
            return b"".join(map(self.cache.__getitem__, chunks))
        except KeyError:
            out = []
            for start in range(0, len(chunks), CACHE_SIZE // 4):
                part = chunks[start : start + CACHE_SIZE // 4]
                fresh = set(part).difference(self.cache)
                if len(self.cache) + len(fresh) > CACHE_SIZE:
                    self.cache.clear()
                    fresh = set(part)
                self._learn(list(fresh))
                out.append(b"".join(map(self.cache.__getitem__, part)))
            return b"".join(out)

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that encoded ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


_LOADED: dict[int, ByteBpe] = {}


def _coder(shared) -> ByteBpe:
    """This worker's coder for a broadcast vocabulary; kept between tasks together with its cache."""
    if shared.id not in _LOADED:
        _LOADED.clear()
        _LOADED[shared.id] = ByteBpe(shared.value)
    return _LOADED[shared.id]


class _Shared:
    """A broadcast value with an id by which workers recognize it."""

    def __init__(self, spark, tokens: list[bytes]):
        self.variable = spark.sparkContext.broadcast(tokens)
        self.id = hash(tuple(tokens[-64:])) ^ len(tokens)

    @property
    def value(self) -> list[bytes]:
        return self.variable.value


def encode_documents(docs: DataFrame, tokens: list[bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``.

    Whole texts are encoded; a null or empty text has no tokens. Columns of
    ``docs`` with these names are replaced.
    """
    shared = _Shared(docs.sparkSession, tokens)

    def compute(texts: pa.Array) -> list:
        coder = _coder(shared)
        ids = [coder.encode(t.as_py()) for t in texts]
        return [ids, [len(x) // 4 for x in ids]]

    return append_columns(docs, text, "token_ids binary, n_tokens bigint", compute)


def encode_and_decode(docs: DataFrame, tokens: list[bytes], text: str = "text") -> DataFrame:
    """As ``encode_documents``, with ``decoded`` besides: the bytes that the ids stand for, all in one pass."""
    shared = _Shared(docs.sparkSession, tokens)

    def compute(texts: pa.Array) -> list:
        coder = _coder(shared)
        ids = [coder.encode(t.as_py()) for t in texts]
        return [ids, [len(x) // 4 for x in ids], [coder.decode(x) for x in ids]]

    return append_columns(docs, text, "token_ids binary, n_tokens bigint, decoded binary", compute)


def decode_documents(encoded: DataFrame, tokens: list[bytes], ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of each row's token ids, empty for null ids."""
    shared = _Shared(encoded.sparkSession, tokens)

    def compute(arrays: pa.Array) -> list:
        coder = _coder(shared)
        return [[coder.decode(x.as_py()) for x in arrays]]

    return append_columns(encoded, ids, "decoded binary", compute)
