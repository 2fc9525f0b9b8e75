"""Byte-level BPE through sentencepiece.

A rank file (one base64 token and its rank per line) is turned into a
sentencepiece BPE model: each byte becomes one character, each token a piece
scored by its negative rank, and normalisation is switched off.  Merging the
best-scored neighbours first is then the same as merging by rank.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from array import array

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into pre-tokens; merges never cross them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

_FIRST_CHAR = 0x100  # byte b is written as the character U+0100 + b
_TO_CHARS = {b: _FIRST_CHAR + b for b in range(256)}
_CACHED_LENGTH = 64
#: Pre-tokens a worker keeps the ids of, at some 250 bytes each.
_REMEMBERED = 1 << 17


def read_ranks(raw: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, raw.splitlines()) if token}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_CHARS)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece ``ModelProto`` whose piece ids are the ranks.

    Ranks must run from 0 without gaps and cover all 256 single bytes.  The
    unknown piece that sentencepiece insists on gets the next free id and is
    never produced.
    """
    normal, unknown, bpe = 1, 2, 2
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    if any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("the vocabulary must hold every single byte")

    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, kind))

    trainer = _number(3, bpe) + _number(4, len(tokens) + 1)
    normaliser = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return (
        b"".join(piece(_characters(t), -float(ranks[t]), normal) for t in tokens)
        + piece("<unk>", 0.0, unknown) + _message(2, trainer) + _message(3, normaliser)
    )


class ByteBpe:
    """Encode text to token ids and decode ids to bytes."""

    def __init__(self, raw: bytes, pattern: str = PATTERN):
        self._ranks = read_ranks(raw)
        self._tokens = sorted(self._ranks, key=self._ranks.get)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(self._ranks))
        self._split = regex.compile(pattern).findall
        self._short = functools.lru_cache(_REMEMBERED)(self._merge)

    def _merge(self, pre_token: str) -> bytes:
        """Its ids, four bytes each: remembered ones take a third of the room of lists."""
        token = pre_token.encode()
        rank = self._ranks.get(token)
        return array("i", self._model.encode(_characters(token)) if rank is None else [rank]).tobytes()

    def encode(self, text: str) -> list[int]:
        ids = [(self._short if len(pre_token) <= _CACHED_LENGTH else self._merge)(pre_token) for pre_token in self._split(text)]
        return array("i", b"".join(ids)).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


@functools.lru_cache(2)
def _codec(raw: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(raw, pattern)


def read_rank_file(tokenizer_dir: str | None = None) -> bytes:
    """The rank file's content; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, raw: bytes, pattern: str = PATTERN) -> DataFrame:
    """``doc_id, ids, decoded``: each whole text encoded, and its ids decoded again.

    Row by row: repeated rows and null ids pass through, a null or empty text
    has no tokens, other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(raw)

    @F.arrow_udf("struct<ids array<int>, decoded binary>")  # one call, so that no text is encoded twice
    def round_trip(texts: pa.Array) -> pa.Array:
        codec = _codec(shared.value, pattern)
        ids = [np.array(codec.encode(t.as_py()), np.int32) for t in texts]
        ends = np.cumsum([0] + [len(i) for i in ids])
        flat = pa.array(np.concatenate([np.empty(0, np.int32), *ids]))
        decoded = pa.array((codec.decode(i.tolist()) for i in ids), pa.binary())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), decoded], ["ids", "decoded"])

    return docs.select("doc_id", round_trip(F.coalesce("text", F.lit(""))).alias("r")).select("doc_id", "r.*")
