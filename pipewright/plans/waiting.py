"""How long until the next order: after a session's first product view, and after an earlier order.

The next order of a user is looked up in two bounded steps, first within the
day and then among the first orders of later days.  A user with a large part
of all rows is thus spread over as many tasks as there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewright.functions.times import click_wallclock, hours_between, utc_instant
from pipewright.plans.clicks import CLICK_TIME_SQL
from pipewright.sources.tables import read_table


def next_order(events: DataFrame, orders: DataFrame, after_itself: bool = False) -> DataFrame:
    """``events`` with ``next``, the user's first order at or after ``at``: ``created_at, order_id``; null if there is none.

    Events and orders have ``user, at, order_id``, orders placed at the same
    time follow each other by ``order_id``.  With ``after_itself`` an event is
    an order, and its next order is one that follows it in that sequence.
    """
    order = F.struct(F.col("at").alias("created_at"), "order_id")
    nothing = F.lit(None).cast("struct<created_at:timestamp_ntz,order_id:bigint>")
    others = [c for c in events.columns if c not in ("user", "at", "order_id")]
    asked = events.withColumns({"is_event": F.lit(True), "order": nothing})
    placed = orders.select("user", "at", "order_id", *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in others]).withColumns(
        {"is_event": F.lit(False), "order": order})
    rows = asked.unionByName(placed).withColumn("day", F.to_date("at"))

    in_day = Window.partitionBy("user", "day")
    if after_itself:  # an order's own row and its event are peers, so the frame starts behind both
        position = F.dense_rank().over(in_day.orderBy("at", "order_id"))
        rows = rows.withColumn("position", position)
        rest_of_day = in_day.orderBy("position").rangeBetween(1, Window.unboundedFollowing)
    else:
        rest_of_day = in_day.orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    same_day = rows.withColumn("today", F.min("order").over(rest_of_day)).where("is_event")
    later_days = Window.partitionBy("user").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = rows.groupBy("user", "day").agg(F.min("order").alias("first")).select("user", "day", F.min("first").over(later_days).alias("later"))
    return same_day.join(days, ["user", "day"]).select(*events.columns, F.coalesce("today", "later").alias("next"))


def _placed(orders: DataFrame) -> DataFrame:
    return orders.where("created_at IS NOT NULL").select(F.col("user_id").cast("string").alias("user"), F.col("created_at").alias("at"), "order_id")


def session_to_order_lag(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Per session and known user: the first product view and the order that followed it."""
    views = clicks.where("event_type = 'product' AND user_id != ''").select(
        "session_id", F.col("user_id").alias("user"), click_wallclock("created_at").alias("at")).where("at IS NOT NULL")
    first = views.groupBy("session_id", "user").agg(F.min("at").alias("at")).withColumn("order_id", F.lit(None).cast("bigint"))
    return next_order(first, _placed(orders)).select(
        "session_id", F.col("user").alias("user_id"), utc_instant("at").alias("first_view_at"), "next.order_id",
        hours_between("at", "next.created_at").alias("lag_hours"))


def reorder_waiting_times(orders: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of the days to a customer's next order.

    Customers who have not ordered again count as waiting up to the newest
    order of the table, and not as lost.  The result has a row per number of
    days, so its running sums are small whatever the number of orders.
    """
    placed = _placed(orders)
    newest = F.lit(placed.agg(F.max("at")).first()[0]).cast("timestamp_ntz")
    waits = next_order(placed, placed, after_itself=True).select(
        F.floor(hours_between("at", F.coalesce("next.created_at", newest)) / 24).cast("int").alias("days"), F.col("next").isNotNull().alias("followed"))
    per_day = waits.groupBy("days").agg(F.count_if("followed").alias("reordered"), F.count_if(~F.col("followed")).alias("censored"))
    all_days = Window.partitionBy(F.lit(0)).orderBy("days")
    waiting = per_day.withColumn("waiting", F.sum(F.col("reordered") + F.col("censored")).over(all_days.rowsBetween(0, Window.unboundedFollowing)))
    share = F.product(1 - F.col("reordered") / F.col("waiting")).over(all_days.rowsBetween(Window.unboundedPreceding, 0))
    return waiting.select("days", "waiting", "reordered", "censored", share.alias("share_waiting"))


def run_session_to_order_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_to_order_lag(read_table(spark, tables_dir, "click_events"), read_table(spark, tables_dir, "ecom_orders"))


def run_reorder_waiting_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reorder_waiting_times(read_table(spark, tables_dir, "ecom_orders"))


SESSION_TO_ORDER_LAG_SQL = f"""
WITH v AS (SELECT session_id, user_id, min({CLICK_TIME_SQL}) AS at FROM click_events
           WHERE event_type = 'product' AND user_id <> '' GROUP BY 1, 2 HAVING min({CLICK_TIME_SQL}) IS NOT NULL)
SELECT v.session_id, v.user_id, v.at AS first_view_at, o.order_id, (epoch_us(o.created_at) - epoch_us(v.at)) / 3600000000.0 AS lag_hours
FROM v LEFT JOIN ecom_orders o ON CAST(o.user_id AS VARCHAR) = v.user_id AND o.created_at >= v.at
QUALIFY row_number() OVER (PARTITION BY v.session_id, v.user_id ORDER BY o.created_at, o.order_id) = 1
"""

REORDER_WAITING_TIMES_SQL = """
WITH o AS (SELECT created_at, lead(created_at) OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS following,
                  max(created_at) OVER () AS newest FROM ecom_orders WHERE created_at IS NOT NULL),
d AS (SELECT CAST((epoch_us(coalesce(following, newest)) - epoch_us(created_at)) // 86400000000 AS INT) AS days,
             count(following) AS reordered, count(*) - count(following) AS censored FROM o GROUP BY 1),
w AS (SELECT *, CAST(sum(reordered + censored) OVER (ORDER BY days DESC) AS BIGINT) AS waiting FROM d)
SELECT days, waiting, reordered, censored, product(1 - reordered / waiting) OVER (ORDER BY days) AS share_waiting FROM w
"""
