"""Find benchmark passages inside training documents by winnowing.

A passage counts when ``WINDOW`` consecutive words of a benchmark item occur
in a document.  Both sides keep only the smallest hash of every ``GUARANTEE``
neighbouring word groups, so any shared window leaves at least one common
fingerprint.  Fingerprints are joined, and each meeting point is extended word
by word to the full shared run.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import staged, text_mark

WINDOW = 10
GRAM = 6
GUARANTEE = WINDOW - GRAM + 1

#: After lower-casing A-Z, words are runs of digits, a-z and non-ASCII characters.
WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_PLACES = 1 << 12
_BYTES = 1 << 20


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes belong to words, a random value per byte and an odd factor per place in a word."""
    draw = np.random.default_rng(20240601)
    in_word = np.zeros(256, bool)
    in_word[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
    values = draw.integers(1, 1 << 63, 256, np.uint64)
    return in_word, np.where(in_word, values, np.uint64(0)), draw.integers(1, 1 << 63, _PLACES, np.uint64) | np.uint64(1)


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, computed a bounded piece of the text at a time."""
    in_word, values, places = _tables()
    data = np.frombuffer(text.encode().lower(), np.uint8)
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(data):
        upto = at + _BYTES
        while upto < len(data) and in_word[data[upto - 1]]:
            upto += 1  # never cut a word
        piece = data[at:upto]
        edges = np.flatnonzero(np.diff(in_word[piece].view(np.int8), prepend=0, append=0))
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            place = np.arange(len(piece)) - np.repeat(
                np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(piece)]))))
            found.append(np.add.reduceat(values[piece] * places[place % _PLACES], starts))
        at = upto
    return np.concatenate(found)


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    total = len(words) - n + 1
    if total < 1:
        return np.empty(0, np.uint64)
    grams = np.zeros(total, np.uint64)
    for i in range(n):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[i:i + total]
        grams ^= grams >> np.uint64(29)
    return grams


def winnow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the word groups that are smallest in some run of ``GUARANTEE`` groups."""
    grams = _grams(words, GRAM)
    runs = len(grams) - GUARANTEE + 1
    if runs < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    least = np.minimum.reduce([grams[i:i + runs] for i in range(GUARANTEE)])
    chosen = np.zeros(len(grams), bool)
    for i in range(GUARANTEE):
        chosen[i:i + runs] |= grams[i:i + runs] == least
    at = np.flatnonzero(chosen)
    return grams[at], at


def _fingerprints(text: str, short: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a document: the winnowed ones, and every group of each length in ``short``."""
    words = word_hashes(text)
    parts = [winnow(words)] + [(g := _grams(words, n), np.arange(len(g))) for n in short]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _item_fingerprints(text: str) -> tuple[np.ndarray, np.ndarray]:
    words = word_hashes(text)
    if 0 < len(words) < WINDOW:
        return _grams(words, len(words)), np.zeros(1, np.int64)
    return winnow(words)


def _as_arrow(rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """``array<struct<hash, at>>`` without a Python object per fingerprint."""
    ends = np.cumsum([0] + [len(h) for h, _ in rows])
    hashes = np.concatenate([np.empty(0, np.uint64)] + [h for h, _ in rows]).view(np.int64)
    places = np.concatenate([np.empty(0, np.int64)] + [p for _, p in rows]).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(hashes), pa.array(places)], ["hash", "at"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)


def shared_runs(document: list[bytes], item: list[bytes], seeds: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges of the document inside which every window of the item's words occurs.

    Each seed is a pair of places (document, item) with the same fingerprint;
    it is extended in both directions as long as the words agree.
    """
    need = min(WINDOW, len(item))
    runs, reached = [], {}
    for d, i in sorted(seeds):
        if reached.get(d - i, -1) > d:
            continue
        lo, hi = 0, 0
        while lo < min(d, i) and document[d - lo - 1] == item[i - lo - 1]:
            lo += 1
        while d + hi < len(document) and i + hi < len(item) and document[d + hi] == item[i + hi]:
            hi += 1
        reached[d - i] = d + hi
        if lo + hi >= need:
            runs.append((d - lo, d + hi))
    return runs


def _judge(text: str, items: list[dict]) -> tuple[int, int, list[str]]:
    words = WORDS.findall(text.encode().lower())
    hit = np.zeros(len(words), bool)
    found = []
    for item in items:
        runs = shared_runs(words, WORDS.findall(item["text"].encode().lower()), [(s["d"], s["i"]) for s in item["seeds"]])
        for lo, hi in runs:
            hit[lo:hi] = True
        if runs:
            found.append(item["item_id"])
    return len(words), int(hit.sum()), sorted(set(found))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Measure how much of each document repeats benchmark text.

    ``benchmark`` has ``item_id, text``.  An item shorter than ``WINDOW``
    words, but not empty, must occur whole.  Returns one row per input row:
    ``doc_id, n_words, n_hit`` (words inside any occurrence) and ``items``
    (ids of occurring items as sorted text; an item without id counts as '').
    Null has no words, repeated rows get equal results, further columns are
    dropped, and an empty benchmark hits nothing.
    """
    @F.arrow_udf("array<struct<hash bigint, at int>>")
    def item_prints(texts: pa.Array) -> pa.Array:
        return _as_arrow([_item_fingerprints(t.as_py()) for t in texts])

    @F.arrow_udf("int")
    def word_count(texts: pa.Array) -> pa.Array:
        return pa.array((len(WORDS.findall(t.as_py().encode().lower())) for t in texts), pa.int32())

    items = staged(benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.coalesce("text", F.lit("")).alias("text")).distinct().withColumn("n", word_count("text")), "items")
    lengths = tuple(sorted(r.n for r in items.where(f"n BETWEEN 1 AND {WINDOW - 1}").select("n").distinct().collect()))
    targets = staged(items.select("item_id", F.xxhash64("text").alias("item_mark"), F.inline(item_prints("text"))), "item-prints")

    @F.arrow_udf("array<struct<hash bigint, at int>>")
    def document_prints(texts: pa.Array) -> pa.Array:
        return _as_arrow([_fingerprints(t.as_py(), lengths) for t in texts])

    @F.arrow_udf("struct<n_words bigint, n_hit bigint, items array<string>>")
    def judge(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = [_judge(t.as_py(), f.as_py() or []) for t, f in zip(texts, found)]
        return pa.StructArray.from_arrays([
            pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
            pa.array([r[2] for r in rows], pa.list_(pa.string()))], ["n_words", "n_hit", "items"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("mark", text_mark(F.col("text")))
    prints = texts.select("doc_id", "mark", F.inline(document_prints("text")))
    meetings = (
        prints.join(targets.withColumnRenamed("at", "i"), "hash")
        .groupBy("doc_id", "mark", "item_id", "item_mark")
        .agg(F.collect_set(F.struct(F.col("at").alias("d"), "i")).alias("seeds"))
    )
    found = (
        meetings.join(items.select("item_id", "text", F.xxhash64("text").alias("item_mark")), ["item_id", "item_mark"])
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("mark").alias("hit_mark"))
        .agg(F.collect_list(F.struct("item_id", "text", "seeds")).alias("found"))
    )
    same = texts["doc_id"].eqNullSafe(found["hit_id"]) & (texts["mark"] == found["hit_mark"])
    judged = texts.join(found, same, "left").select("doc_id", judge("text", "found").alias("j"))
    return judged.select("doc_id", "j.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark window; all columns stay.

    Rows that share a ``doc_id`` are one document and go together.
    """
    clean = contamination(docs, benchmark).groupBy("doc_id").agg(F.max("n_hit").alias("hits")).where("hits = 0")
    clean = clean.select(F.col("doc_id").alias("_clean"))
    return docs.join(clean, docs["doc_id"].eqNullSafe(clean["_clean"]), "left_semi")
