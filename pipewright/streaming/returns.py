"""Daily sales after returns and cancellations, corrected as status changes of order lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.session import new_run_dir
from pipewright.sources.lake import latest_version, read_buckets, touched_buckets, upsert_buckets
from pipewright.sources.tables import read_table, stream_table
from pipewright.streaming.runner import run_available

SOLD_LINES = "line_id bigint, date date, sale_price double, status string, updated_at timestamp_ntz, update_id bigint"


def sold_lines(orders: DataFrame, lines: DataFrame, users: DataFrame) -> DataFrame:
    """Lines of existing orders of known users, each with the date of its order and no change yet."""
    known = orders.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return lines.join(known.select("order_id", F.to_date("created_at").alias("date")), "order_id").select(
        "line_id", "date", F.coalesce("sale_price", F.lit(0.0)).alias("sale_price"), "status",
        F.lit(None).cast("timestamp_ntz").alias("updated_at"), F.lit(None).cast("bigint").alias("update_id"))


def net_sales(lines: DataFrame) -> DataFrame:
    """Sales per order date, split by what became of the lines."""
    status = F.lower(F.trim("status"))
    fate = F.when(status.isin("returned", "cancelled"), status).otherwise("net_sales")
    total = lambda which: F.sum(F.when(which, F.col("sale_price")).otherwise(0.0))
    return lines.groupBy("date").agg(
        F.sum("sale_price").alias("total_sales"), *[total(fate == name).alias(name) for name in ("returned", "cancelled", "net_sales")])


def follow_line_updates(spark: SparkSession, updates: DataFrame, sold: DataFrame, root: str) -> DataFrame:
    """Apply streamed status changes to the sold lines and return the current daily sales.

    The lines are kept in key buckets with the change that each shows.  A
    micro-batch writes the buckets in which it brought a newer change, from
    the versions before its own, so that a replay writes the same and a late
    change never replaces a newer one.
    """
    table = f"{root}/lines"
    if latest_version(spark, table) is None:
        upsert_buckets(sold, table, SOLD_LINES, "line_id", version=0)

    def write(batch: DataFrame, epoch: int) -> None:
        order = F.struct("updated_at", "update_id")
        newest = batch.groupBy("line_id").agg(F.max_by(F.struct("status", "updated_at", "update_id"), order).alias("new")).persist()
        try:
            held = read_buckets(spark, table, SOLD_LINES, before=epoch + 1, only=touched_buckets(newest, "line_id"))
            newer = F.col("updated_at").isNull() | (F.struct("new.updated_at", "new.update_id") > order)
            upsert_buckets(held.join(newest, "line_id").where(newer).select("line_id", "date", "sale_price", "new.*"),
                           table, SOLD_LINES, "line_id", version=epoch + 1)
        finally:
            newest.unpersist()

    run_available(updates.writeStream.foreachBatch(write), f"{root}/_checkpoints/lines")
    return net_sales(read_buckets(spark, table, SOLD_LINES))


def run_job_net_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    sold = sold_lines(*[read_table(spark, tables_dir, t) for t in ("ecom_orders", "order_lines", "shop_users")])
    read_table(spark, tables_dir, "line_updates")  # a missing input raises before anything starts
    return follow_line_updates(spark, stream_table(spark, tables_dir, "line_updates"), sold, new_run_dir(spark, "net_sales"))


JOB_NET_SALES_SQL = """
WITH u AS (SELECT line_id, arg_max(status, (updated_at, update_id)) AS status FROM line_updates GROUP BY 1),
l AS (SELECT CAST(o.created_at AS DATE) AS date, coalesce(l.sale_price, 0) AS price, lower(trim(CASE WHEN u.line_id IS NULL THEN l.status ELSE u.status END)) AS status
      FROM order_lines l JOIN ecom_orders o USING (order_id) JOIN shop_users s ON s.id = o.user_id LEFT JOIN u ON u.line_id = l.line_id)
SELECT date, sum(price) AS total_sales, coalesce(sum(price) FILTER (status = 'returned'), 0) AS returned,
       coalesce(sum(price) FILTER (status = 'cancelled'), 0) AS cancelled,
       coalesce(sum(price) FILTER (status IS NULL OR status NOT IN ('returned', 'cancelled')), 0) AS net_sales
FROM l GROUP BY 1
"""
