"""Keyed table mutations as DataFrame transforms.

Without a row-level table format these are whole-table rewrites, written as
a new version of the target (see ``pipewright.sources.lake``).  Each is a
single shuffle on the key; duplicate detection uses aggregation with
map-side combining, so a key repeated millions of times costs one partial row
per task, not a skewed reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def split_unique_keys(
    source: DataFrame, key: str, group: str | Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Accept rows whose key is not null and occurs once (within ``group``).

    Returns (accepted, rejected).  Rejected rows keep their columns and get a
    ``reason``: 'null_key', or 'duplicate_key' for every row of a repeated
    key.  Accepted rows come out of one aggregation: a key seen once carries
    its only row in ``any_value``.
    """
    group = _as_list(group)
    cols = source.columns
    keyed = source.where(F.col(key).isNotNull())
    per_key = keyed.groupBy(*group, key).agg(
        F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*cols)).alias("_row")
    )
    accepted = per_key.where(F.col("_n") == 1).select("_row.*")
    repeated = per_key.where(F.col("_n") > 1).select(*group, key)
    rejected = (
        source.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
        .unionByName(keyed.join(repeated, [*group, key], "left_semi").withColumn("reason", F.lit("duplicate_key")))
    )
    return accepted, rejected


def upsert(target: DataFrame, source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Replace matched target rows whole, insert new ones, keep the rest.

    ``source`` must be unique on ``key`` (see ``split_unique_keys``).  No
    recency test: an older source row still wins, and source nulls overwrite.
    """
    keys = _as_list(key)
    source = source.select(*target.columns)
    return target.join(source.select(*keys), keys, "left_anti").unionByName(source)


def latest_per_key(rows: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` value for each key, whole."""
    keys = _as_list(key)
    cols = rows.columns
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in cols]
    )


def first_per_key(rows: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """The row with the smallest ``order`` value for each key, whole."""
    keys = _as_list(key)
    cols = rows.columns
    return rows.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in cols]
    )


def merge_runs(target: DataFrame, accepted: DataFrame, key: str, run: str) -> DataFrame:
    """Apply accepted rows of many runs in run order, in one pass.

    Every run replaces rows whole, so the final row of a key is the one from
    the latest run that carried it; keys no run carried keep the target row.
    That equals applying the runs one after another, with a single shuffle.
    """
    winners = latest_per_key(accepted, key, run).drop(run)
    return upsert(target, winners.select(*target.columns), key)


def conditional_update(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows matching ``predicate``; every assignment tests the old row."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def keyed_put(writes: DataFrame, key: str, sequence: str) -> DataFrame:
    """Store one item per key: the write with the greatest sequence wins whole."""
    return latest_per_key(writes, key, sequence)


def constraint_check(
    rows: DataFrame, key: str, required: Sequence[str], sequence: str,
) -> tuple[DataFrame, DataFrame]:
    """Enforce not-null and unique-key constraints of a bulk load.

    A row with a null key or required value is rejected as 'null'; among the
    rest the first row per key in ``sequence`` order is kept and later ones
    are rejected as 'duplicate key'.  Returns (kept, rejects).
    """
    complete = F.col(key).isNotNull()
    for c in required:
        complete = complete & F.col(c).isNotNull()
    valid = rows.where(complete)
    kept = first_per_key(valid, key, sequence)
    nulls = rows.where(~complete).withColumn("reason", F.lit("null"))
    dups = valid.join(kept.select(key, sequence), [key, sequence], "left_anti").withColumn(
        "reason", F.lit("duplicate key")
    )
    return kept, nulls.unionByName(dups)
