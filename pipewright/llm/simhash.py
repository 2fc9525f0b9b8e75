"""Near-duplicate documents by SimHash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pipewright.llm.common import staged
from pipewright.llm.links import linked_fingerprints

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: With seven blocks, close fingerprints agree on three: about 27 bits, so chance meetings stay rare.
BLOCKS = 7
_CHUNK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text; zero if it has no words.

    Words are runs of anything but ASCII white space, lower-cased in A-Z only.
    A bit is set if more than half of the shingle hashes have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    counts = np.zeros(64, np.int64)
    total = len(words) - span
    for at in range(0, total, _CHUNK):
        upto = min(at + _CHUNK, total)
        hashes = np.fromiter(
            (xxh64_intdigest(joined[a:b], HASH_SEED)
             for a, b in zip(starts[at:upto].tolist(), ends[at + span:upto + span].tolist())),
            np.uint64, upto - at)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, blocks: int = BLOCKS,
) -> DataFrame:
    """Label every document with its group of near duplicates.

    Fingerprints link at ``max_bits`` or fewer differing bits; a group is
    everything reachable through links.  Returns one row per input row:
    ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the group's
    smallest ``doc_id`` (null only if no member has one).  Null, empty and
    white-space texts have fingerprint zero and group like any other; repeated
    rows get the same labels; further columns are dropped.
    """
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    marked = staged(docs.select("doc_id", simhash(F.coalesce("text", F.lit(""))).alias("fp")), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = linked_fingerprints(distinct.select("fp"), max_bits, blocks)
    rooted = staged(distinct.join(roots, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"), "first_id"), "roots")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = staged(rooted.join(smallest, "root").select("fp", "component_id"), "labels")
    return marked.join(labels, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with only the smallest ``doc_id`` of each group of near duplicates left.

    All columns stay.  Rows sharing that ``doc_id`` are one document and stay
    together; rows without an id stay only if their whole group has none.
    """
    labels = near_duplicates(docs, shingle_words, max_bits)
    stay = labels.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_stays")).distinct()
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["_stays"]), "left_semi")
