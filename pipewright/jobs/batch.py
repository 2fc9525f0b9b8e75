"""End-to-end batch jobs: daily sales, post extract and views, message publishing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from pipewright.functions.times import seconds_wallclock
from pipewright.plans import flights as FL
from pipewright.plans import posts as P
from pipewright.plans import sales as S
from pipewright.schemas import LANDED_POSTS
from pipewright.session import new_run_dir
from pipewright.sources.files import land_json, read_csv_positional, read_landing, write_csv, write_parquet
from pipewright.sources.lake import next_version_path, read_version, write_version
from pipewright.sources.tables import read_table

log = logging.getLogger(__name__)

MONTHLY_VIEWS_CSV = StructType([
    StructField("post_type", StringType()),
    StructField("creation_year", IntegerType()),
    StructField("creation_month", IntegerType()),
    StructField("monthly_views", LongType()),
])


def daily_sales_job(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Read the three inputs with declared schemas, write the daily report as Parquet, return it.

    A missing input raises while the plan is built, before anything is
    written.  Each run writes a new version below ``out``; a run that fails
    leaves the earlier report in place.
    """
    result = S.daily_sales(*S._sales_inputs(spark, tables_dir))
    write_version(result, out)
    return read_version(spark, out, result.schema)


def post_extract(spark: SparkSession, posts: DataFrame, landing: str) -> DataFrame:
    """Full extract of the posts table to a new version of its JSON landing, read back.

    Readers take the newest complete version, so a failed extract leaves the
    previous one in use.
    """
    version = next_version_path(spark, landing)
    land_json(posts, version)
    return read_landing(spark, version, LANDED_POSTS)


def post_views_job(spark: SparkSession, posts: DataFrame, root: str) -> dict[str, DataFrame]:
    """Extract and land posts; only then class them and total views per class and month.

    The monthly result is written as headerless CSV (replacing earlier
    output); the running totals and the preview are computed from that
    written aggregate instead of recomputing it.
    """
    landed = post_extract(spark, posts, f"{root}/landing")
    created = seconds_wallclock("creation_date")
    monthly = P.monthly_views(landed, created)
    write_csv(monthly, f"{root}/monthly_views")
    written = read_csv_positional(spark, f"{root}/monthly_views", MONTHLY_VIEWS_CSV)
    running = P.running_views(written)
    write_parquet(running, f"{root}/running_views")
    return {"monthly_views": written, "running_views": running, "views_preview": P.views_preview(running)}


def publish_batch(df: DataFrame, key: str, sink: str, name: str) -> tuple[DataFrame, int]:
    """Publish each row as a keyed JSON message appended to ``sink``; returns (messages, sent).

    The sent count is observed on the write itself, so it counts messages
    that were actually written.
    """
    observed = Observation(name)
    FL.messages(df, key).observe(observed, F.count(F.lit(1)).alias("sent")).write.mode("append").json(sink)
    from pipewright.streaming.jobs import read_messages

    sent = int(observed.get["sent"])
    log.info("%s: sent %d messages", name, sent)
    return read_messages(df.sparkSession, sink), sent


# --- runners over a folder of raw tables -------------------------------------------------


def run_job_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sales_job(spark, tables_dir, new_run_dir(spark, "daily_sales"))


def run_job_post_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_extract(spark, read_table(spark, tables_dir, "forum_posts"), new_run_dir(spark, "post_extract"))


def run_job_post_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_views_job(spark, read_table(spark, tables_dir, "forum_posts"), new_run_dir(spark, "post_views"))[
        "monthly_views"
    ]


def run_job_click_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, _ = publish_batch(
        read_table(spark, tables_dir, "click_events"), "session_id", new_run_dir(spark, "click_stream"), "clicks"
    )
    return messages


def run_publish_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, _ = publish_batch(
        read_table(spark, tables_dir, "flight_records"), "flight_id", new_run_dir(spark, "flight_stream"), "flights"
    )
    return messages


def run_publish_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent by each producer, as observed while publishing."""
    _, clicks = publish_batch(
        read_table(spark, tables_dir, "click_events"), "session_id", new_run_dir(spark, "click_stream"), "clicks"
    )
    _, flights = publish_batch(
        read_table(spark, tables_dir, "flight_records"), "flight_id", new_run_dir(spark, "flight_stream"), "flights"
    )
    return spark.createDataFrame([("clicks", clicks), ("flights", flights)], "stream string, sent bigint")


JOB_POST_EXTRACT_SQL = """
SELECT id, title, body, accepted_answer_id, answer_count, comment_count,
       strftime(community_owned_date, '%Y-%m-%d %H:%M:%S') AS community_owned_date,
       strftime(creation_date, '%Y-%m-%d %H:%M:%S') AS creation_date, favorite_count,
       strftime(last_activity_date, '%Y-%m-%d %H:%M:%S') AS last_activity_date,
       strftime(last_edit_date, '%Y-%m-%d %H:%M:%S') AS last_edit_date,
       last_editor_display_name, last_editor_user_id, owner_display_name, owner_user_id, parent_id,
       post_type_id, score, tags, view_count
FROM forum_posts
"""

PUBLISH_COUNT_SQL = """
SELECT 'clicks' AS stream, count(*) AS sent FROM click_events
UNION ALL SELECT 'flights', count(*) FROM flight_records
"""
