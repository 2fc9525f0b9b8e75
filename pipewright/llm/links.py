"""Groups of 64-bit fingerprints that lie within a few bits of each other.

The work is joins and aggregations on distinct fingerprints only; no step
pairs up all members of a group.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pipewright.llm.common import staged


def _signed(n: int) -> int:
    n &= (1 << 64) - 1
    return n - (1 << 64) if n >> 63 else n


def block_keys(fingerprint: Column, max_bits: int, blocks: int) -> Column:
    """Keys of which any two fingerprints within ``max_bits`` share at least one.

    The 64 bits are cut into ``blocks`` ranges.  At most ``max_bits`` ranges
    differ between close fingerprints, so some choice of ``blocks - max_bits``
    ranges agrees in full; each such choice gives one key.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(chosen)
        free = min(b for b in range(64) if not mask >> b & 1)
        tag = sum(1 << b for j, b in enumerate(x for x in range(free, 64) if not mask >> x & 1) if i >> j & 1)
        keys.append(fingerprint.bitwiseAND(F.lit(_signed(mask))).bitwiseOR(F.lit(_signed(tag))))
    return F.array(*keys)


def _close(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an edge table ``a, b``: ``node, root`` with the smallest node as root.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Rows never
    exceed the number of edges, hubs are met by partial aggregation, and each
    pass is written out, so lost executors cost one pass at most.
    """
    def facts(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = staged(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = facts(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        linked = larger.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(linked.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "edges")
        after = facts(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def linked_fingerprints(fingerprints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """``fp, root`` for every fingerprint connected to another through steps of ``max_bits`` or fewer.

    ``fingerprints`` holds distinct values in a column ``fp``.  First every
    member of a block group is compared with the group's smallest member only.
    Groups that the resulting components already join are done.  In the
    others, members outside the smallest member's component are compared with
    the whole group.  Every close pair thus ends in one component, while a
    dense group of thousands of variants costs about one comparison each.
    """
    keyed = fingerprints.select("fp", F.explode(block_keys(F.col("fp"), max_bits, blocks)).alias("key"))
    in_order = W.partitionBy("key").orderBy("fp")
    grouped = staged(
        keyed.select("key", "fp", F.first("fp").over(in_order).alias("first"), F.lead("fp").over(in_order).alias("next"))
        .where("fp != first OR next IS NOT NULL").drop("next"), "blocks")
    near_first = grouped.where("fp != first").where(_close("fp", "first", max_bits))
    roots = components(near_first.select(F.col("fp").alias("a"), F.col("first").alias("b")))

    rooted = grouped.select("key", "fp").join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "key", "fp", F.coalesce("root", "fp").alias("root"))
    split = rooted.groupBy("key").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.min_by("root", "fp").alias("main")
    ).where("low != high")
    open_groups = staged(rooted.join(split.select("key", "main"), "key"), "open-blocks")
    outside = open_groups.where("root != main").select(
        "key", F.col("fp").alias("other"), F.col("root").alias("other_root"))
    bridges = (
        open_groups.join(outside, "key").where("root != other_root").where(_close("fp", "other", max_bits))
        .select(F.greatest("root", "other_root").alias("a"), F.least("root", "other_root").alias("b")).distinct()
    )
    merged = components(bridges)
    known = roots.withColumnRenamed("node", "fp")
    loose = merged.join(known.select(F.col("root").alias("node")).distinct(), "node", "left_anti")
    return (
        known.join(merged.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
        .select("fp", F.coalesce("top", "root").alias("root"))
        .union(loose.select(F.col("node").alias("fp"), "root"))
    )
