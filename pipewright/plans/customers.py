"""What customers buy together, how they return, and orders whose lines tell another story."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewright.sources.tables import read_table


def _status(c: str) -> Column:
    return F.lower(F.trim(c))


def order_line_status_mix(orders: DataFrame, lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Share of current line statuses per order status.

    A line's latest update (by time, then id) overrides its own status.
    Statuses compare without case and surrounding spaces; null is a status.
    """
    latest = updates.groupBy("line_id").agg(F.max_by(F.struct("status"), F.struct("updated_at", "update_id")).alias("u"))
    current = lines.join(latest, "line_id", "left").select(
        "order_id", _status(F.when(F.col("u").isNotNull(), F.col("u.status")).otherwise(F.col("status"))).alias("line_status"))
    per_order = current.groupBy("order_id", "line_status").agg(F.count(F.lit(1)).alias("lines"))
    mix = per_order.join(orders.select("order_id", _status("status").alias("order_status")), "order_id").groupBy(
        "order_status", "line_status").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"))
    total = F.sum("lines").over(Window.partitionBy("order_status"))  # one row per pair of statuses
    return mix.select("order_status", "line_status", "lines", "orders", (F.col("lines") / total).alias("share"))


def products_bought_together(lines: DataFrame, most: int = 5) -> DataFrame:
    """The ``most`` companions that share the most orders with each product, ties by smaller id."""
    bought = lines.where("product_id IS NOT NULL").select("order_id", "product_id").distinct()
    pairs = bought.join(bought.withColumnRenamed("product_id", "companion_id"), "order_id").where("product_id != companion_id")
    counted = pairs.groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders"))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders"), "companion_id")
    top = counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    totals = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("total"))
    return top.join(totals, "product_id").select(
        "product_id", "rank", "companion_id", "orders", (F.col("orders") / F.col("total")).alias("share"))


def customer_retention(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly cohorts by first order: who comes back in later months, and what they spend."""
    spend = lines.groupBy("order_id").agg(F.sum("sale_price").alias("spend"))
    monthly = (
        orders.where("created_at IS NOT NULL").join(spend, "order_id", "left")
        .groupBy("user_id", F.trunc("created_at", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))
    )
    first = monthly.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    cells = monthly.join(first, "user_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("spend").alias("spend"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cells.select("cohort_month", "months_since", "customers", (F.col("customers") / everyone).alias("share"), "orders", "spend")


# --- runners over a folder of raw tables -------------------------------------------------


def run_order_line_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_line_status_mix(*[read_table(spark, tables_dir, t) for t in ("ecom_orders", "order_lines", "line_updates")])


def run_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(read_table(spark, tables_dir, "order_lines"))


def run_job_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(read_table(spark, tables_dir, "ecom_orders"), read_table(spark, tables_dir, "order_lines"))


ORDER_LINE_STATUS_MIX_SQL = """
WITH latest AS (SELECT * FROM line_updates QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC, update_id DESC) = 1),
rows AS (
  SELECT o.order_id, lower(trim(o.status, ' ')) AS order_status,
         lower(trim(CASE WHEN u.line_id IS NULL THEN l.status ELSE u.status END, ' ')) AS line_status
  FROM order_lines l JOIN ecom_orders o USING (order_id) LEFT JOIN latest u USING (line_id))
SELECT order_status, line_status, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY order_status) AS share
FROM rows GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, companion_id) AS rank FROM p)
SELECT r.product_id, rank, companion_id, orders, orders / (SELECT count(*) FROM b WHERE b.product_id = r.product_id) AS share
FROM r WHERE rank <= 5
"""

JOB_CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT order_id, user_id, CAST(date_trunc('month', created_at) AS DATE) AS m FROM ecom_orders WHERE created_at IS NOT NULL),
f AS (SELECT user_id, min(m) AS cohort_month FROM o GROUP BY 1),
s AS (SELECT order_id, sum(sale_price) AS spend FROM order_lines GROUP BY 1),
c AS (SELECT cohort_month, date_diff('month', cohort_month, m) AS months_since, count(DISTINCT user_id) AS customers,
             count(*) AS orders, coalesce(sum(spend), 0) AS spend
      FROM o JOIN f USING (user_id) LEFT JOIN s USING (order_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, customers,
       customers / (SELECT count(*) FROM f WHERE f.cohort_month = c.cohort_month) AS share, orders, spend
FROM c
"""
