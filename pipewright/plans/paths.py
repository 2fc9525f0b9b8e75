"""The paths that many sessions take through products, cart and cancellation."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.functions.times import click_wallclock
from pipewright.plans.clicks import with_product_id
from pipewright.sources.tables import read_table

MIN_SHARE = 0.02
_ANY_LENGTH = 2**31 - 1


def session_steps(clicks: DataFrame) -> DataFrame:
    """``session_id, sequence``: each session's steps in order of time, those of one time together.

    A step is the product that was viewed, or ``cart`` or ``cancel``.  Repeated
    rows are one step; clicks without a readable time or a product are none.
    """
    step = F.when(F.col("event_type") == "product", F.col("product_id")).when(F.col("event_type").isin("cart", "cancel"), F.col("event_type"))
    steps = with_product_id(clicks).select("session_id", click_wallclock("created_at").alias("at"), step.alias("step")).where("at IS NOT NULL AND step IS NOT NULL")
    moments = steps.groupBy("session_id", "at").agg(F.collect_set("step").alias("steps"))
    return moments.groupBy("session_id").agg(F.array_sort(F.collect_list(F.struct("at", "steps"))).alias("m")).select("session_id", F.col("m.steps").alias("sequence"))


def click_paths(clicks: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Paths of two or more steps that at least ``min_share`` of all sessions with a step contain.

    Other steps may lie between those of a path.  Sessions are mined as
    sequences of sets; sets of several steps are dropped, as steps of a path
    follow each other in time.
    """
    sessions = session_steps(clicks).persist()
    try:
        total = sessions.count()
        # the search starts a little below the share, and whole numbers decide
        found = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=_ANY_LENGTH).findFrequentSequentialPatterns(sessions)
        single = F.forall("sequence", lambda s: F.size(s) == 1) & (F.size("sequence") > 1)
        return found.where(single & (F.col("freq") >= F.lit(min_share) * total - 1e-6)).select(
            F.array_join(F.flatten("sequence"), " > ").alias("path"), F.col("freq").alias("sessions"), (F.col("freq") / total).alias("share"))
    finally:
        sessions.unpersist()


def run_click_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_paths(read_table(spark, tables_dir, "click_events"))
