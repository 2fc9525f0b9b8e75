"""How many sessions that view a product lead to an order within 24 hours, while clicks and orders come in.

Both streams are reduced to small facts: each session's first view, and the
first and last order of each user and day.  These are kept in buckets by user,
so that a micro-batch reads and writes only the buckets of users it brings,
and an earlier view or an order that arrives late still corrects the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.functions.times import click_wallclock, utc_instant
from pipewright.plans.clicks import CLICK_TIME_SQL
from pipewright.session import new_run_dir
from pipewright.sources.lake import bucket_of, read_buckets, touched_buckets, write_buckets
from pipewright.sources.tables import read_table, stream_table
from pipewright.streaming.runner import run_available

FIRST_VIEWS = "session_id string, user_id string, first_view_at timestamp_ntz"
ORDER_DAYS = "user_id string, day date, first timestamp_ntz, last timestamp_ntz"
HOURS = "part int, hour_start timestamp, sessions bigint, converted bigint"


def converted_sessions(views: DataFrame, order_days: DataFrame) -> DataFrame:
    """``views`` with ``converted``: whether an order came from the first view to 24 hours later.

    Those hours end on the next day.  So either the last order of the day of
    the view came late enough, or the first one of the next day early enough.
    """
    same = order_days.select("user_id", "day", "last")
    following = order_days.select("user_id", F.date_sub("day", 1).alias("day"), "first")
    in_time = (F.col("last") >= F.col("first_view_at")) | (F.col("first") <= F.col("first_view_at") + F.expr("INTERVAL 24 HOURS"))
    return views.withColumn("day", F.to_date("first_view_at")).join(same, ["user_id", "day"], "left").join(
        following, ["user_id", "day"], "left").select(*views.columns, F.coalesce(in_time, F.lit(False)).alias("converted"))


def live_conversion(spark: SparkSession, clicks: DataFrame, orders: DataFrame, root: str) -> DataFrame:
    """Run both streams over what is there; returns the result per hour of the first view.

    Every micro-batch builds its buckets from the versions before its own, so a
    replay after a crash neither loses nor repeats anything.
    """
    views = clicks.where("event_type = 'product' AND user_id != ''").select("session_id", "user_id", click_wallclock("created_at").alias("at"))
    placed = orders.select(F.lit(None).cast("string").alias("session_id"), F.col("user_id").cast("string").alias("user_id"), F.col("created_at").alias("at"))

    def write(batch: DataFrame, epoch: int) -> None:
        version = epoch + 1
        batch.persist()
        try:
            touched = touched_buckets(batch, "user_id")
            if not touched:
                return
            held = lambda name, schema, before: read_buckets(spark, f"{root}/{name}", schema, before=before, only=touched)
            first_views = batch.where("session_id IS NOT NULL").withColumnRenamed("at", "first_view_at").unionByName(held("views", FIRST_VIEWS, version))
            write_buckets(first_views.groupBy("session_id", "user_id").agg(F.min("first_view_at").alias("first_view_at")), f"{root}/views", bucket_of("user_id"), version)
            days = batch.where("session_id IS NULL").select("user_id", F.to_date("at").alias("day"), F.col("at").alias("first"), F.col("at").alias("last"))
            write_buckets(days.unionByName(held("order_days", ORDER_DAYS, version)).groupBy("user_id", "day").agg(
                F.min("first").alias("first"), F.max("last").alias("last")), f"{root}/order_days", bucket_of("user_id"), version)
            judged = converted_sessions(held("views", FIRST_VIEWS, version + 1), held("order_days", ORDER_DAYS, version + 1))
            per_hour = judged.groupBy(bucket_of("user_id").alias("part"), utc_instant(F.concat(F.substring(F.col("first_view_at").cast("string"), 1, 13), F.lit(":00:00"))).alias("hour_start")).agg(
                F.count(F.lit(1)).alias("sessions"), F.count_if("converted").alias("converted"))
            write_buckets(per_hour, f"{root}/hours", F.col("part"), version)
        finally:
            batch.unpersist()

    facts = views.union(placed).where("at IS NOT NULL")
    run_available(facts.writeStream.foreachBatch(write), f"{root}/_checkpoints/conversion")
    total = read_buckets(spark, f"{root}/hours", HOURS).groupBy("hour_start").agg(F.sum("sessions").alias("sessions"), F.sum("converted").alias("converted"))
    return total.select("hour_start", "sessions", "converted", (F.col("converted") / F.col("sessions")).alias("share"))


def run_job_live_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    for name in ("click_events", "ecom_orders"):
        read_table(spark, tables_dir, name)  # a missing input raises before anything starts
    return live_conversion(spark, stream_table(spark, tables_dir, "click_events"), stream_table(spark, tables_dir, "ecom_orders"),
                           new_run_dir(spark, "live_conversion"))


JOB_LIVE_CONVERSION_SQL = f"""
WITH v AS (SELECT session_id, user_id, min({CLICK_TIME_SQL}) AS seen FROM click_events
           WHERE event_type = 'product' AND user_id <> '' GROUP BY 1, 2 HAVING min({CLICK_TIME_SQL}) IS NOT NULL),
c AS (SELECT seen, EXISTS (SELECT 1 FROM ecom_orders o WHERE CAST(o.user_id AS VARCHAR) = v.user_id AND o.created_at BETWEEN v.seen AND v.seen + INTERVAL 24 HOUR) AS converted FROM v)
SELECT date_trunc('hour', seen) AS hour_start, count(*) AS sessions, count(*) FILTER (converted) AS converted, avg(CAST(converted AS INT)) AS share FROM c GROUP BY 1
"""
