"""Exact deduplication that stays balanced when one text makes up much of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import ascii_lower, staged

SALTS = 16


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Label every document with the copy that stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  The largest ``doc_id`` of equal texts stays (a null id only when
    no copy has an id).  Copies are combined in three steps, each comparing
    the full text beside its digest: within each task before any shuffle,
    then per digest and salt, then the few salt winners per digest.  No task
    ever sees more than one row per (task, salt) of a text, however often the
    text occurs.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  Rows repeating the winning ``doc_id`` are the same document
    and all stay.  An empty table gives an empty result.
    """
    rows = docs.select("doc_id", ascii_lower(F.col("text")).alias("content")).withColumn(
        "text_sha256", F.sha2("content", 256))
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("text_sha256", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    )
    winners = staged(
        salted.groupBy("text_sha256", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .select("text_sha256", F.xxhash64("content").alias("mark"), "keep_id", "group_size"),
        "winners",
    )
    labelled = rows.select("doc_id", "text_sha256", F.xxhash64("content").alias("mark"))
    return labelled.join(winners, ["text_sha256", "mark"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )
