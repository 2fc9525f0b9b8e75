"""Align the tokens that two tokenizers make of the same text.

Each document is encoded as a whole by a byte-level BPE and a sentencepiece
vocabulary.  Where tokens of both end at the same byte and both go on with a
token that starts with a blank, the document is cut into windows.  The same few
windows make up most of a corpus, so the alignment of a window is kept and
found again by its token ids.

Every pair of token ids is then counted over the corpus, and each document
gets the counts of the pairs it holds.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from operator import itemgetter
from struct import pack

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pipewright.llm.bpe import PATTERN
from pipewright.llm.common import staged
from pipewright.llm.token_counts import byte_characters, read_vocabulary_file

PIECE_MODEL_FILE = "piece_bpe_32k.model"
#: Pairs that hold at least this share of all links are looked up by broadcast; there are at most as many as its inverse.
COMMON_SHARE = 1e-5
#: Windows a worker keeps, at some 400 bytes each.
_REMEMBERED = 400_000
_SECOND = 1 << 31
_GROUPS, _LINKS = itemgetter(0), itemgetter(1)
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>").fullmatch
_NAMES = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
_TYPES = [*[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]


class _Windows(dict):
    """Alignments by the token ids of a window: its groups as text, and the linked pairs as 64-bit numbers.

    The ids come as one byte string, four bytes each, those of the second
    tokenizer with ``_SECOND`` added.  When half of the room is taken, those
    found since the last time stay and the older ones go.
    """

    def __init__(self, sizes_a: list[int], sizes_b: list[int]):
        super().__init__()
        self._sizes_a, self._sizes_b = sizes_a, sizes_b
        self._names = [*map(str, range(max(len(sizes_a), len(sizes_b))))]
        self._older: dict[bytes, tuple[str, bytes]] = {}

    def __missing__(self, window: bytes) -> tuple[str, bytes]:
        if len(self) >= _REMEMBERED // 2:
            self._older = dict(self)
            self.clear()
        if window in self._older:
            self[window] = found = self._older.pop(window)
            return found
        size_a, size_b, names = self._sizes_a, self._sizes_b, self._names
        ids = memoryview(window).cast("I").tolist()
        among_a = bisect_left(ids, _SECOND)
        groups, pairs, next_b = [], [], iter(ids[among_a:])
        next_a = iter(ids[:among_a])
        for a in next_a:
            b = next(next_b) - _SECOND
            pairs.append(a << 32 | b)
            end_a, end_b = size_a[a], size_b[b]
            if end_a == end_b:
                groups.append(f"{names[a]}|{names[b]}")
                continue
            group_a, group_b = names[a], names[b]
            while end_a != end_b:  # the token that ends first is followed by one that overlaps the other
                if end_a < end_b:
                    a = next(next_a)
                    end_a += size_a[a]
                    group_a += "," + names[a]
                else:
                    b = next(next_b) - _SECOND
                    end_b += size_b[b]
                    group_b += "," + names[b]
                pairs.append(a << 32 | b)
            groups.append(f"{group_a}|{group_b}")
        self[window] = found = ";".join(groups), pack(f"{len(pairs)}q", *pairs)
        return found


class Aligner:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, vocabulary: str, piece_model: bytes):
        to_byte = byte_characters()
        content = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        # Special tokens are named but never allowed: without any, the library looks for an empty one at every byte.
        self._encode_a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special).encode_to_numpy
        self._model_b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            bytes_a[i] = token
        self._bytes_b = [self._piece_bytes(self._model_b.id_to_piece(i)) for i in range(self._model_b.get_piece_size())]
        self._sizes_a, self._spaced_a = self._shape(bytes_a)
        self._sizes_b, self._spaced_b = self._shape(self._bytes_b)
        self._windows = _Windows(self._sizes_a.tolist(), self._sizes_b.tolist())

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = _BYTE_PIECE(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    @staticmethod
    def _shape(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.array([*map(len, tokens)]), np.array([t.startswith(b" ") for t in tokens])

    @staticmethod
    def _cut(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> Iterator[bytes]:
        """Each window's ids of both tokenizers."""
        bounds_a, bounds_b = (np.concatenate(([0], cuts, [len(ids)])) for ids, cuts in ((a, cuts_a), (b, cuts_b)))
        woven = np.empty(len(a) + len(b), np.uint32)
        woven[np.arange(len(a)) + np.repeat(bounds_b[:-1], np.diff(bounds_a))] = a
        woven[np.arange(len(b)) + np.repeat(bounds_a[1:], np.diff(bounds_b))] = b + np.uint32(_SECOND)
        bounds = (4 * (bounds_a + bounds_b)).tolist()
        return map(woven.tobytes().__getitem__, map(slice, bounds, bounds[1:]))

    def align(self, text: str) -> tuple:
        """``n_a, n_b, n_groups, n_links, groups, pairs, times`` of one text.

        Both tokenizers must return the text with one blank before it; where
        sentencepiece alters it, or if it is empty, nothing is aligned.
        """
        nothing = 0, 0, 0, 0, "", [], []
        if not text:
            return nothing
        b = self._model_b.encode(text, num_threads=1)
        if b"".join(map(self._bytes_b.__getitem__, b)) != b" " + text.encode():
            return nothing
        a, b = self._encode_a(" " + text, disallowed_special=()), np.array(b, np.uint32)
        ends_a, ends_b = self._sizes_a[a].cumsum(), self._sizes_b[b].cumsum()
        at = ends_b.searchsorted(ends_a[:-1])
        cut = (ends_b[at] == ends_a[:-1]) & self._spaced_a[a[1:]] & self._spaced_b[b[np.minimum(at + 1, len(b) - 1)]]
        found = [*map(self._windows.__getitem__, self._cut(a, b, np.flatnonzero(cut) + 1, at[cut] + 1))]
        groups, links = ";".join(map(_GROUPS, found)), np.frombuffer(b"".join(map(_LINKS, found)), np.int64)
        pairs, times = np.unique(links, return_counts=True)
        return len(a), len(b), groups.count(";") + 1, len(links), groups, pairs, times


@functools.lru_cache(1)
def _aligner(vocabulary: str, piece_model: bytes) -> Aligner:
    return Aligner(vocabulary, piece_model)


def read_piece_model(tokenizer_dir: str | None = None) -> bytes:
    """The sentencepiece model's content; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE), "rb") as f:
        return f.read()


def align_documents(docs: DataFrame, vocabulary: str, piece_model: bytes, digests: bool = False) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times`` of every whole text, one row per input row.

    ``groups`` lists the token ids between shared ends as ``a1,a2|b1;a3|b2,b3``;
    with ``digests`` it holds the SHA-256 of that list, which takes much less room.
    ``pairs`` are the linked ids (the first times 2^32, plus the second), and
    ``times`` how many links of the text join them.  Null and empty texts, and
    texts that sentencepiece alters, have no tokens.  Other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, piece_model))

    @F.arrow_udf("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<int>")
    def align(texts: pa.Array) -> pa.Array:
        rows = (_aligner(*shared.value).align(text.as_py()) for text in texts)
        if digests:
            rows = ((*ns, groups and hashlib.sha256(groups.encode()).hexdigest(), pairs, times) for *ns, groups, pairs, times in rows)
        return pa.StructArray.from_arrays([*map(pa.array, [*zip(*rows)] or [[]] * len(_TYPES), _TYPES)], _NAMES)

    return docs.select("doc_id", align(F.coalesce("text", F.lit(""))).alias("r")).select("doc_id", "r.*")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, n, best``: links of each pair in the corpus, and whether no pair of its second token has more."""
    counts = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n"))
    of_second = W.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    return counts.select("pair", "n", (F.col("n") == F.max("n").over(of_second)).alias("best"))


def score_alignments(docs: DataFrame, vocabulary: str, piece_model: bytes) -> DataFrame:
    """How usual each document's alignment is: ``align_documents`` with counts over the corpus.

    Adds ``n_best``, the links whose pair is the most frequent one of its second
    token, and ``count_sum``, the corpus counts of all links added up.
    ``groups`` is replaced by its digest ``groups_sha256``, empty without tokens.
    """
    aligned = staged(align_documents(docs, vocabulary, piece_model, digests=True).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.col("groups").alias("groups_sha256"), "pairs", "times"), "aligned")
    counts = staged(count_pairs(aligned), "pair-counts")
    links = counts.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(counts.where(F.col("n") >= COMMON_SHARE * links))
    held = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    found = held.join(common, "pair").union(held.join(common, "pair", "left_anti").join(counts, "pair"))
    sums = found.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"]).drop("row")
