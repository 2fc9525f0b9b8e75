"""Forum post analytics: tag classes, monthly views and year-to-date totals.

Posts are classed by a case-sensitive prefix test on the whole tag text:
'python-3.x|pandas' is python, 'Python', ' python' and 'java|python' are
others.  Views are summed per class and calendar month; the running total is
taken over the (at most twelve) monthly rows of each class and year, after
the aggregate, so the window never sees raw posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewright.functions.times import hours_between
from pipewright.sources.tables import read_table

PYTHON_PREFIX = "python"


def post_type(tags: Column | str = "tags", prefix: str = PYTHON_PREFIX, label: str = "python",
              default: str = "others") -> Column:
    """'python' when the tag text starts with the exact prefix, else 'others' (null included)."""
    tags = F.col(tags) if isinstance(tags, str) else tags
    return F.when(tags.startswith(prefix), F.lit(label)).otherwise(F.lit(default))


def classify_posts(posts: DataFrame) -> DataFrame:
    return posts.select("id", "tags", post_type().alias("post_type"))


def monthly_views(posts: DataFrame, created: Column | str = "creation_date") -> DataFrame:
    """Summed views per (post_type, creation_year, creation_month).

    ``created`` is a timestamp column (or an expression giving one); a null
    time forms one group with null year and month.
    """
    created = F.col(created) if isinstance(created, str) else created
    return posts.groupBy(
        post_type().alias("post_type"),
        F.year(created).alias("creation_year"),
        F.month(created).alias("creation_month"),
    ).agg(F.sum("view_count").cast("long").alias("monthly_views"))


def running_views(monthly: DataFrame) -> DataFrame:
    """Adds the year-to-date total of monthly views within class and year; absent months stay absent."""
    ytd = (
        Window.partitionBy("post_type", "creation_year")
        .orderBy("creation_month")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return monthly.withColumn("running_total_views", F.sum("monthly_views").over(ytd))


def views_preview(running: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows by month, then year, then class (nulls first); a top-k, not a full sort."""
    return running.orderBy(
        F.col("creation_month").asc_nulls_first(),
        F.col("creation_year").asc_nulls_first(),
        F.col("post_type").asc_nulls_first(),
    ).limit(n)


def tag_names(tags: Column | str = "tags") -> Column:
    """The different tags of a post: split on '|', trimmed of spaces and lower-cased, without empty pieces."""
    pieces = F.transform(F.split(tags, r"\|"), lambda t: F.lower(F.trim(t)))
    return F.array_distinct(F.filter(pieces, lambda t: t != F.lit("")))


def post_tag_views(posts: DataFrame) -> DataFrame:
    """Posts and views per individual tag and creation year; a tag repeated within one post counts once for it."""
    exploded = posts.select(
        F.explode(tag_names()).alias("tag"), F.year("creation_date").alias("creation_year"), "view_count"
    )
    return exploded.groupBy("tag", "creation_year").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("view_count").cast("long").alias("views")
    )


def question_answer_times(posts: DataFrame) -> DataFrame:
    """Per tag and year of the question: how many were answered, and the median hours to the first answer.

    Posts loaded twice count once.  They are told apart by a digest of the
    whole row, so that long bodies are not shuffled.
    """
    row = F.sha2(F.to_json(F.struct(*posts.columns)), 256)
    kept = posts.where("post_type_id IN (1, 2) AND creation_date IS NOT NULL").select(
        row.alias("row"), "id", "parent_id", "post_type_id", "creation_date", "accepted_answer_id", "tags").distinct()
    questions = kept.where("post_type_id = 1")
    answers = kept.where("post_type_id = 2").select(F.col("parent_id").alias("question"), F.col("creation_date").alias("answered_at")).distinct()
    in_time = (F.col("id") == F.col("question")) & (F.col("answered_at") >= F.col("creation_date"))
    first = questions.join(answers, in_time).groupBy("row").agg(F.min("answered_at").alias("answered_at"))
    hours = hours_between("creation_date", "answered_at")
    return questions.join(first, "row", "left").select(
        F.explode(tag_names()).alias("tag"), F.year("creation_date").alias("creation_year"), "accepted_answer_id", hours.alias("hours"),
    ).groupBy("tag", "creation_year").agg(
        F.count(F.lit(1)).alias("questions"), F.count("hours").alias("answered"), F.count("accepted_answer_id").alias("accepted"),
        F.median("hours").alias("median_hours"))


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forum_posts")


def run_post_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_posts(_posts(spark, tables_dir))


def run_monthly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_views(_posts(spark, tables_dir))


def run_running_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_views(monthly_views(_posts(spark, tables_dir)))


def run_views_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views_preview(running_views(monthly_views(_posts(spark, tables_dir))))


def run_post_tag_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_tag_views(_posts(spark, tables_dir))


def run_question_answer_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_answer_times(_posts(spark, tables_dir))


# DuckDB statements over the raw tables.

POST_CLASSIFY_SQL = """
SELECT id, tags, CASE WHEN starts_with(tags, 'python') THEN 'python' ELSE 'others' END AS post_type
FROM forum_posts
"""

MONTHLY_VIEWS_SQL = """
SELECT CASE WHEN starts_with(tags, 'python') THEN 'python' ELSE 'others' END AS post_type,
       CAST(year(creation_date) AS INT) AS creation_year,
       CAST(month(creation_date) AS INT) AS creation_month,
       CAST(sum(view_count) AS BIGINT) AS monthly_views
FROM forum_posts GROUP BY 1, 2, 3
"""

RUNNING_VIEWS_SQL = f"""
WITH m AS ({MONTHLY_VIEWS_SQL})
SELECT *, CAST(sum(monthly_views) OVER (PARTITION BY post_type, creation_year ORDER BY creation_month
          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_views
FROM m
"""

VIEWS_PREVIEW_SQL = f"""
SELECT * FROM ({RUNNING_VIEWS_SQL})
ORDER BY creation_month NULLS FIRST, creation_year NULLS FIRST, post_type NULLS FIRST
LIMIT 10
"""

POST_TAG_VIEWS_SQL = """
WITH p AS (SELECT row_number() OVER () AS r, tags, creation_date, view_count FROM forum_posts),
t AS (
  SELECT DISTINCT r, lower(trim(tag, ' ')) AS tag, creation_date, view_count
  FROM (SELECT r, unnest(string_split(tags, '|')) AS tag, creation_date, view_count
        FROM p WHERE tags IS NOT NULL))
SELECT tag, CAST(year(creation_date) AS INT) AS creation_year, count(*) AS posts,
       CAST(sum(view_count) AS BIGINT) AS views
FROM t WHERE tag <> '' GROUP BY 1, 2
"""

QUESTION_ANSWER_TIMES_SQL = """
WITH p AS (SELECT DISTINCT * FROM forum_posts),
q AS (SELECT row_number() OVER () AS r, * FROM p WHERE post_type_id = 1 AND creation_date IS NOT NULL),
f AS (SELECT q.r, q.tags, q.creation_date, q.accepted_answer_id, min(a.creation_date) AS answered_at
      FROM q LEFT JOIN p a ON a.post_type_id = 2 AND a.parent_id = q.id AND a.creation_date >= q.creation_date GROUP BY ALL),
t AS (SELECT DISTINCT * EXCLUDE (tags, tag), lower(trim(tag, ' ')) AS tag FROM (SELECT *, unnest(string_split(tags, '|')) AS tag FROM f WHERE tags IS NOT NULL))
SELECT tag, CAST(year(creation_date) AS INT) AS creation_year, count(*) AS questions, count(answered_at) AS answered, count(accepted_answer_id) AS accepted,
       median((epoch_us(answered_at) - epoch_us(creation_date)) / 3600000000.0) AS median_hours
FROM t WHERE tag <> '' GROUP BY 1, 2
"""
