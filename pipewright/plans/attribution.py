"""What discount offers sold: each order credited to the last offer its user had received.

A user's offers and orders are matched in two bounded steps, first within a
day and then across days, so that a user with a large part of all clicks is
spread over as many tasks as there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewright.functions.times import click_wallclock, utc_instant
from pipewright.plans.clicks import TIMED_OFFERS_SQL, eligible_users, history_store, product_clicks
from pipewright.sources.tables import read_table


def timed_offers(clicks: DataFrame, store: DataFrame) -> DataFrame:
    """``user_id, at, product_id``: one offer per user and time, the smallest product id of several."""
    offers = product_clicks(clicks).select("user_id", click_wallclock("created_at").alias("at"), "product_id")
    return (
        offers.where("at IS NOT NULL").join(eligible_users(store).select("user_id"), "user_id")
        .groupBy("user_id", "at").agg(F.min("product_id").alias("product_id"))
    )


def last_offer_before(orders: DataFrame, offers: DataFrame) -> DataFrame:
    """``order_id, user_id, offer`` for orders whose user had an offer at or before ``created_at``."""
    nothing = F.lit(None).cast("bigint")
    offered = offers.select(
        F.col("user_id").alias("user"), "at", nothing.alias("order_id"), nothing.alias("user_id"),
        F.struct(F.col("at").alias("offered_at"), "product_id").alias("offer"))
    ordered = orders.where("created_at IS NOT NULL").select(
        F.col("user_id").cast("string").alias("user"), F.col("created_at").alias("at"), "order_id", "user_id",
        F.lit(None).cast(offered.schema["offer"].dataType).alias("offer"))
    events = offered.union(ordered).withColumn("day", F.to_date("at"))

    # rows of the same time are peers in this frame, so an offer made at the very time of the order counts
    within_day = Window.partitionBy("user", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = events.withColumn("today", F.max("offer").over(within_day)).where("order_id IS NOT NULL")

    earlier_days = Window.partitionBy("user").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("user", "day").agg(F.max("offer").alias("newest")).select(
        "user", "day", F.max("newest").over(earlier_days).alias("earlier"))
    return same_day.join(days, ["user", "day"]).select(
        "order_id", "user_id", F.coalesce("today", "earlier").alias("offer")).where("offer IS NOT NULL")


def offer_attribution(clicks: DataFrame, history: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per credited order: the offer, whether its product was bought, and the order's revenue."""
    credited = last_offer_before(orders, timed_offers(clicks, history_store(history)))
    bought = lines.select("order_id", F.col("product_id").cast("string").alias("bought"), "sale_price")
    return credited.join(bought, "order_id", "left").groupBy("order_id", "user_id", "offer").agg(
        F.coalesce(F.bool_or(F.col("bought") == F.col("offer.product_id")), F.lit(False)).alias("took_offer"),
        F.coalesce(F.sum("sale_price"), F.lit(0.0)).alias("revenue"),
    ).select("order_id", "user_id", utc_instant("offer.offered_at").alias("offered_at"), "offer.product_id", "took_offer", "revenue")


def run_job_offer_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offer_attribution(*[read_table(spark, tables_dir, t) for t in ("click_events", "purchase_history", "ecom_orders", "order_lines")])


JOB_OFFER_ATTRIBUTION_SQL = f"""
WITH offers AS ({TIMED_OFFERS_SQL}),
credited AS (
  SELECT o.order_id, o.user_id, f.at AS offered_at, f.product_id
  FROM ecom_orders o JOIN offers f ON f.user_id = CAST(o.user_id AS VARCHAR) AND f.at <= o.created_at
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY f.at DESC, f.product_id) = 1)
SELECT c.order_id, c.user_id, c.offered_at, c.product_id,
       coalesce(bool_or(CAST(l.product_id AS VARCHAR) = c.product_id), false) AS took_offer, coalesce(sum(l.sale_price), 0) AS revenue
FROM credited c LEFT JOIN order_lines l ON l.order_id = c.order_id
GROUP BY c.order_id, c.user_id, c.offered_at, c.product_id
"""
