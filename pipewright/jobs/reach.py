"""How many users clicked, bought or did both, by week and month, from stored days.

Each day is stored once as two theta sketches, of its clicking and its buying
users.  Sketches of days can be united and intersected, so any longer period
is answered from a few kilobytes a day, without reading clicks or orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.functions.times import click_wallclock
from pipewright.plans.clicks import CLICK_TIME_SQL
from pipewright.session import new_run_dir
from pipewright.sources.files import write_parquet
from pipewright.sources.tables import read_table

#: Sketches keep up to two to this power of hashes; estimates then stay within about one percent.
SKETCH_SIZE = 14


def daily_reach(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """``date, clicked, bought``: each day's users as sketches; a day without clicks or orders has an empty one."""
    clicked = clicks.where("user_id != ''").select(F.to_date(click_wallclock("created_at")).alias("date"), F.col("user_id").alias("clicker"), F.lit(None).cast("string").alias("buyer"))
    bought = orders.select(F.to_date("created_at").alias("date"), F.lit(None).cast("string").alias("clicker"), F.col("user_id").cast("string").alias("buyer"))
    return clicked.union(bought).where("date IS NOT NULL").groupBy("date").agg(
        F.theta_sketch_agg("clicker", SKETCH_SIZE).alias("clicked"), F.theta_sketch_agg("buyer", SKETCH_SIZE).alias("bought"))


def reach_report(days: DataFrame) -> DataFrame:
    """Estimated users of each week (from Monday) and month of the stored days."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("start_date")) for p in ("week", "month")]))
    united = days.select(periods.alias("p"), "clicked", "bought").groupBy("p.period", "p.start_date").agg(
        F.theta_union_agg("clicked", SKETCH_SIZE).alias("clicked"), F.theta_union_agg("bought", SKETCH_SIZE).alias("bought"))
    users = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return united.select("period", "start_date", users("clicked").alias("clickers"), users("bought").alias("buyers"),
                         users(F.theta_intersection("clicked", "bought")).alias("clicked_and_bought"))


def run_job_reach_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_run_dir(spark, "daily_reach")
    write_parquet(daily_reach(read_table(spark, tables_dir, "click_events"), read_table(spark, tables_dir, "ecom_orders")), path)
    return reach_report(spark.read.parquet(path))


#: Exact counts, which the report estimates.
REACH_SQL = f"""
WITH c AS (SELECT DISTINCT CAST({CLICK_TIME_SQL} AS DATE) AS day, user_id FROM click_events WHERE user_id <> ''),
b AS (SELECT DISTINCT CAST(created_at AS DATE) AS day, CAST(user_id AS VARCHAR) AS user_id FROM ecom_orders),
a AS (SELECT day, user_id, 1 AS clicked, 0 AS bought FROM c UNION ALL SELECT day, user_id, 0, 1 FROM b),
p AS (SELECT unnest(['week', 'month']) AS period, * FROM a WHERE day IS NOT NULL),
u AS (SELECT period, CAST(date_trunc(period, day) AS DATE) AS start_date, user_id, max(clicked) AS clicked, max(bought) AS bought FROM p GROUP BY ALL)
SELECT period, start_date, sum(clicked) AS clickers, sum(bought) AS buyers, sum(clicked * bought) AS clicked_and_bought FROM u GROUP BY 1, 2
"""
