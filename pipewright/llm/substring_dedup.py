"""Remove byte strings that repeat anywhere in the corpus.

Only equality of strings of ``SPAN`` bytes matters, not their order, so
suffixes are grouped by hashes instead of sorted by their leading bytes.  Three
digits of growing length group them, and each pass drops what is already
unique or already known to repeat:

1. the ``ANCHOR``-byte string of smallest hash inside the first ``SPAN`` bytes.
   Neighbouring suffixes nearly always share it, so one row stands for a run
   of some sixty suffixes;
2. the whole stretch of text that such a run covers;
3. the first ``SPAN`` bytes of each single suffix, only where a digit group
   holds different stretches, that is around the ends of repeated passages.
   A group of few stretches is handled inside one task; the suffixes of a
   crowded group are spread over all tasks.

Equal groups after the last pass are exactly the repeated strings.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import pack, staged, text_mark, unpack

SPAN = 200
ANCHOR = 64
#: Groups with more different stretches than this, some five megabytes, are sorted across tasks.
CROWD = 1 << 14
_PIECE = 1 << 20
_TOGETHER = _PIECE // (2 * SPAN)  # so many stretches always fit in a piece
_ODD = 0xD1342543DE82EF95


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return of(_ODD), of(pow(_ODD, -1, 1 << 64))


@functools.cache
def _values(salt: int) -> np.ndarray:
    return np.random.default_rng(salt).integers(1, 1 << 63, 256, np.uint64)


class _Hasher:
    """Hashes of any stretch of a piece of text, from running sums modulo 2^64."""

    def __init__(self, piece: np.ndarray, salt: int = 1):
        self._up, self._down = _powers(_PIECE + SPAN)
        self._sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_values(salt)[piece] * self._up[:len(piece)], out=self._sums[1:])

    def __call__(self, starts, ends) -> np.ndarray:
        """Hashes of ``piece[start:end]``; arguments are both slices or both index arrays."""
        h = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0x9E3779B97F4A7C15)
        return h ^ h >> np.uint64(29)


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbours."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes sharing their first digit: first start, number of starts, both digits.

    A run ends where the smallest string changes or its leftmost occurrence
    is left behind, so no run holds the same suffix digit at two places.
    """
    parts = []
    for at in range(0, len(data) - SPAN + 1, _PIECE):
        piece = data[at:at + _PIECE + SPAN - 1]
        hashes = _Hasher(piece)
        anchors = hashes(slice(0, len(piece) - ANCHOR + 1), slice(ANCHOR, len(piece) + 1))
        least = _least_of_each(anchors, SPAN - ANCHOR + 1)
        ends = (least[1:] != least[:-1]) | (anchors[:len(least) - 1] == least[:-1])
        cuts = np.concatenate(([0], np.flatnonzero(ends) + 1, [len(least)]))
        starts, lengths = cuts[:-1], np.diff(cuts)
        parts.append((starts + at, lengths, least[starts], hashes(starts, starts + lengths + SPAN - 1)))
    if not parts:
        none = np.empty(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    return tuple(np.concatenate(p) for p in zip(*parts))


def _lists(rows: list[tuple[np.ndarray, ...]], fields: dict[str, type]) -> pa.Array:
    """``array<struct<...>>`` from one tuple of arrays per row."""
    ends = np.cumsum([0] + [len(r[0]) for r in rows])
    columns = []
    for i, kind in enumerate(fields.values()):
        column = np.concatenate([np.empty(0, kind)] + [r[i].view(np.int64) for r in rows])
        columns.append(pa.array(column.astype(kind)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, list(fields)))


def _runs(texts: pa.Array) -> pa.Array:
    rows = [runs(np.frombuffer(t.as_py().encode(), np.uint8)) for t in texts]
    return _lists(rows, dict.fromkeys(("start", "n", "first", "stretch"), np.int64))


def _stretches(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The bytes of the wanted runs of each text."""
    found = []
    for text, chosen in zip(texts, wanted):
        data = unpack(text)
        found.append([data[r["start"]:r["start"] + r["n"] + SPAN - 1] for r in chosen.as_py()])
    return pa.array(found, pa.list_(pa.binary()))


def _suffixes(stretches: pa.Array) -> pa.Array:
    """Two hashes for each ``SPAN``-byte string of each stretch."""
    rows = []
    for stretch in stretches:
        data = np.frombuffer(stretch.as_py(), np.uint8)
        n = len(data) - SPAN + 1
        heads, tails = slice(0, n), slice(SPAN, SPAN + n)
        rows.append((_Hasher(data, 2)(heads, tails), _Hasher(data, 3)(heads, tails), np.arange(n)))
    return _lists(rows, dict.fromkeys(("a", "b", "at"), np.int64))


def _joint_hashes(stretches: list[bytes]) -> np.ndarray:
    """Hashes of the ``SPAN``-byte strings of several stretches, in order."""
    data = np.frombuffer(b"".join(stretches), np.uint8)
    ends = np.cumsum([len(s) for s in stretches])
    inside = np.ones(len(data), bool)
    for back in range(1, SPAN):
        inside[ends - back] = False
    begin = np.flatnonzero(inside)
    return _Hasher(data, 2)(begin, begin + SPAN)


def repeats_in_group(stretches: list[bytes], copies: np.ndarray) -> list[tuple[int, int, int]]:
    """Byte ranges (stretch, start, end) covered by strings that occur more than once in the group.

    ``copies`` says how often each stretch occurs; stretches with several
    copies repeat anyway and are not reported.
    """
    n = np.array([len(s) for s in stretches]) - SPAN + 1
    member = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(member)) - np.repeat(np.cumsum(n) - n, n)
    hashes = np.concatenate([_joint_hashes(stretches[i:i + _TOGETHER]) for i in range(0, len(stretches), _TOGETHER)])
    _, which = np.unique(hashes, return_inverse=True)
    hit = (np.bincount(which, copies[member])[which] > 1) & (copies[member] == 1)
    opens = np.flatnonzero(hit & ~(np.roll(hit, 1) & (at > 0)))
    closes = np.flatnonzero(hit & ~(np.roll(hit, -1) & (at < n[member] - 1)))
    return list(zip(member[opens].tolist(), at[opens].tolist(), (at[closes] + SPAN).tolist()))


def _group_repeats(groups: pa.Array) -> pa.Array:
    """Repeated ranges of all groups, each with its stretch's place in the group."""
    found = []
    for group in groups:
        members = group.values
        ranges = repeats_in_group(members.field("bytes").to_pylist(), members.field("copies").to_numpy())
        found.append([{"member": m, "lo": a, "hi": b} for m, a, b in ranges])
    return pa.array(found, pa.list_(pa.struct([("member", pa.int32()), ("lo", pa.int64()), ("hi", pa.int64())])))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching ranges joined into maximal ones."""
    out: list[tuple[int, int]] = []
    for lo, hi in sorted(spans):
        if out and lo <= out[-1][1]:
            out[-1] = out[-1][0], max(hi, out[-1][1])
        else:
            out.append((lo, hi))
    return out


def _cut(texts: pa.Array, found: pa.Array) -> pa.Array:
    kept, removed = [], []
    for text, spans in zip(texts, found):
        data = unpack(text)
        spans = merged([(s["start"], s["end"]) for s in spans.as_py() or []])
        edges = [0] + [e for span in spans for e in span] + [len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append([{"start": a, "end": b} for a, b in spans])
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.list_(span))], ["kept", "spans"])


def _spot(n: Column, start: Column) -> Column:
    """A run's length and its start in one number, to keep sorted rows small."""
    return F.shiftleft(n, 32).bitwiseOR(start)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a ``SPAN``-byte string that starts more than once in the corpus.

    Texts are taken as UTF-8 bytes (null: empty), and strings never cross
    documents.  Overlapping occurrences count, and all occurrences go, the
    first one included.  Returns one row per input row: ``doc_id, n_bytes,
    kept`` (the remaining bytes) and ``spans`` (maximal removed byte ranges,
    end exclusive).  Repeated rows are repeated text.  Texts under ``SPAN``
    bytes stay whole; further columns are dropped.
    """
    runs_of = F.arrow_udf(_runs, "array<struct<start bigint, n bigint, first bigint, stretch bigint>>")
    stretches_of = F.arrow_udf(_stretches, "array<binary>")
    suffixes_of = F.arrow_udf(_suffixes, "array<struct<a bigint, b bigint, at bigint>>")
    repeats_of = F.arrow_udf(_group_repeats, "array<struct<member int, lo bigint, hi bigint>>")
    cut_out = F.arrow_udf(_cut, "struct<kept binary, spans array<struct<start bigint, end bigint>>>")

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "mark", text_mark(F.col("text")))
    packed = texts.select("doc_id", "mark", F.octet_length("text").cast("long").alias("n_bytes"),
                          F.arrow_udf(pack, "binary")("text").alias("packed"))
    start, n = F.col("spot").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftright("spot", 32)

    digits = texts.select("doc_id", "mark", F.inline(runs_of("text"))).select(
        "doc_id", "mark", _spot(F.col("n"), F.col("start")).alias("spot"), "first", "stretch")
    shared = staged(digits.groupBy("first").agg(
        F.count(F.lit(1)).alias("rows"), F.min("stretch").alias("low"), F.max("stretch").alias("high")
    ).where("rows > 1").select("first", (F.col("low") != F.col("high")).alias("mixed")), "digits")
    second = staged(digits.join(shared, "first").select("doc_id", "mark", "spot", "first", "stretch", "mixed"), "runs")

    stretches = staged(second.where("mixed").groupBy("first", "stretch").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "mark", "spot")).alias("place")), "stretches")
    crowded = stretches.groupBy("first").agg((F.count(F.lit(1)) > CROWD).alias("crowded"))
    wanted = (
        stretches.join(crowded, "first").select("first", "copies", "crowded", "place.*")
        .select(F.col("doc_id").alias("run_id"), F.col("mark").alias("run_mark"),
                F.struct(start.alias("start"), n.alias("n"), "first", "copies", "crowded").alias("run"))
        .groupBy("run_id", "run_mark").agg(F.collect_list("run").alias("runs"))
    )
    in_run = packed["doc_id"].eqNullSafe(wanted["run_id"]) & (packed["mark"] == wanted["run_mark"])
    third = staged(
        packed.join(wanted, in_run)
        .select("doc_id", "mark", F.inline(F.arrays_zip("runs", stretches_of("packed", "runs").alias("bytes"))))
        .select("doc_id", "mark", "runs.*", "bytes"), "stretch-bytes")

    groups = third.where("NOT crowded").groupBy("first").agg(
        F.collect_list(F.struct("doc_id", "mark", "start", "copies", "bytes")).alias("members"))
    in_groups = (
        groups.select("members", F.inline(repeats_of("members")))
        .select(F.element_at("members", F.col("member") + 1).alias("m"), "lo", "hi")
        .select("m.doc_id", "m.mark", (F.col("m.start") + F.col("lo")).alias("start"), (F.col("m.start") + F.col("hi")).alias("end"))
    )
    suffixes = third.where("crowded").select("doc_id", "mark", "start", "copies", F.inline(suffixes_of("bytes")))
    repeated = suffixes.groupBy("a", "b").agg(F.sum("copies").alias("total")).where("total > 1").select("a", "b")
    across = suffixes.where("copies = 1").join(repeated, ["a", "b"]).select(
        "doc_id", "mark", (F.col("start") + F.col("at")).alias("start"), (F.col("start") + F.col("at") + SPAN).alias("end"))

    again = second.where("mixed").join(stretches.where("copies > 1").select("first", "stretch"), ["first", "stretch"])
    whole = second.where("NOT mixed").select("doc_id", "mark", "spot").union(again.select("doc_id", "mark", "spot")).select(
        "doc_id", "mark", start.alias("start"), (start + n + (SPAN - 1)).alias("end"))
    found = whole.union(in_groups).union(across).groupBy(F.col("doc_id").alias("cut_id"), F.col("mark").alias("cut_mark")).agg(
        F.collect_list(F.struct("start", "end")).alias("found"))
    in_cut = packed["doc_id"].eqNullSafe(found["cut_id"]) & (packed["mark"] == found["cut_mark"])
    cut = packed.join(found, in_cut, "left").select("doc_id", "n_bytes", cut_out("packed", "found").alias("cut"))
    return cut.select("doc_id", "n_bytes", "cut.*")
