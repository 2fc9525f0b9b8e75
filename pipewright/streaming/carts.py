"""Abandoned carts: sessions in which a known user carted something but ordered nothing within a day.

Cart clicks and orders arrive as two streams in any order.  Every micro-batch
writes its new facts and then judges the carts of the users it touched again,
so an order or a later cart click that arrives late corrects the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.functions.times import click_wallclock, utc_instant
from pipewright.session import new_run_dir
from pipewright.sources.lake import path_exists
from pipewright.sources.tables import read_table, stream_table
from pipewright.streaming.runner import epoch_path, run_available

CART_CLICKS = "session_id string, user_id string, at timestamp_ntz, mark string, epoch bigint"
ORDER_DAYS = "user_id string, day date, first timestamp_ntz, last timestamp_ntz, epoch bigint"
JUDGED = "session_id string, user_id string, last_cart_at timestamp_ntz, cart_clicks bigint, abandoned boolean, epoch bigint"


def cart_clicks(clicks: DataFrame) -> DataFrame:
    """Cart clicks of known users; ``mark`` tells different rows of the same time apart."""
    mark = F.sha2(F.to_json(F.struct(*clicks.columns)), 256)
    return clicks.where("event_type = 'cart' AND user_id != ''").select(
        "session_id", "user_id", click_wallclock("created_at").alias("at"), mark.alias("mark")).where("at IS NOT NULL")


def judge_carts(carts: DataFrame, order_days: DataFrame) -> DataFrame:
    """Each session's latest cart click, and whether no order followed within 24 hours.

    The 24 hours end on the next day.  On the day of the click an order
    follows if the day's last one is late enough, and on the next day if its
    first one is early enough.  Two lookups by user and day thus replace a
    comparison of all carts with all orders of a user.
    """
    latest = carts.select("session_id", "user_id", "at", "mark").distinct().groupBy("session_id", "user_id").agg(
        F.max("at").alias("last_cart_at"), F.count(F.lit(1)).alias("cart_clicks"))
    days = order_days.groupBy("user_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    same = days.select("user_id", "day", "last")
    following = days.select("user_id", F.date_sub("day", 1).alias("day"), "first")
    in_time = (F.col("last") >= F.col("last_cart_at")) | (F.col("first") <= F.col("last_cart_at") + F.expr("INTERVAL 24 HOURS"))
    return (
        latest.withColumn("day", F.to_date("last_cart_at")).join(same, ["user_id", "day"], "left").join(following, ["user_id", "day"], "left")
        .select("session_id", "user_id", "last_cart_at", "cart_clicks", (~F.coalesce(in_time, F.lit(False))).alias("abandoned"))
    )


def current_carts(spark: SparkSession, root: str) -> DataFrame:
    """The abandoned carts as of the last micro-batch."""
    if not path_exists(spark, f"{root}/judged"):  # nothing has arrived yet
        return spark.createDataFrame([], "session_id string, user_id string, last_cart_at timestamp, cart_clicks bigint")
    judged = spark.read.schema(JUDGED).parquet(f"{root}/judged")
    newest = judged.groupBy("session_id", "user_id").agg(
        F.max_by(F.struct("last_cart_at", "cart_clicks", "abandoned"), "epoch").alias("cart"))
    return newest.where("cart.abandoned").select("session_id", "user_id", utc_instant("cart.last_cart_at").alias("last_cart_at"), "cart.cart_clicks")


def abandoned_carts(spark: SparkSession, clicks: DataFrame, orders: DataFrame, root: str) -> DataFrame:
    """Run both streams over what is there; returns the current result.

    Facts and judgements are written per micro-batch with overwrite, and a
    micro-batch only reads facts up to its own, so a replay after a crash
    neither loses nor repeats anything.
    """
    nothing = F.lit(None).cast("string")
    placed = orders.where("created_at IS NOT NULL").select(
        nothing.alias("session_id"), F.col("user_id").cast("string").alias("user_id"), F.col("created_at").alias("at"), nothing.alias("mark"))
    facts = cart_clicks(clicks).union(placed)

    def write(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            batch.where("mark IS NOT NULL").distinct().write.mode("overwrite").parquet(epoch_path(f"{root}/carts", epoch))
            batch.where("mark IS NULL").groupBy("user_id", F.to_date("at").alias("day")).agg(
                F.min("at").alias("first"), F.max("at").alias("last")
            ).write.mode("overwrite").parquet(epoch_path(f"{root}/order_days", epoch))
            touched = batch.select("user_id").distinct()
            carts, days = (
                spark.read.schema(schema).parquet(f"{root}/{name}").where(F.col("epoch") <= epoch).join(touched, "user_id", "left_semi")
                for name, schema in (("carts", CART_CLICKS), ("order_days", ORDER_DAYS)))
            judge_carts(carts, days).write.mode("overwrite").parquet(epoch_path(f"{root}/judged", epoch))
        finally:
            batch.unpersist()

    run_available(facts.writeStream.foreachBatch(write), f"{root}/_checkpoints/carts")
    return current_carts(spark, root)


def run_job_abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    for name in ("click_events", "ecom_orders"):
        read_table(spark, tables_dir, name)  # a missing input raises before anything starts
    return abandoned_carts(
        spark, stream_table(spark, tables_dir, "click_events"), stream_table(spark, tables_dir, "ecom_orders"),
        new_run_dir(spark, "abandoned_carts"))


JOB_ABANDONED_CARTS_SQL = r"""
WITH c AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC')
                          THEN try_cast(replace(created_at, ' UTC', '') AS TIMESTAMP) END AS clicked_at
  FROM click_events WHERE event_type = 'cart' AND user_id <> ''),
g AS (SELECT session_id, user_id, max(clicked_at) AS last_cart_at, count(*) AS cart_clicks FROM c WHERE clicked_at IS NOT NULL GROUP BY 1, 2)
SELECT * FROM g WHERE NOT EXISTS (
  SELECT 1 FROM ecom_orders o WHERE CAST(o.user_id AS VARCHAR) = g.user_id
   AND o.created_at BETWEEN g.last_cart_at AND g.last_cart_at + INTERVAL 24 HOUR)
"""
