"""Order sync: bookmarks, incremental extracts, landings and the lake copy.

The source ``ecom_orders`` is extracted incrementally: rows whose change
column is at or after a stored bookmark.  The bookmark is inclusive and kept
in whole seconds, so boundary rows are read again next time (harmless: the
merge replaces rows whole).  Landed rows carry times as whole-second text and
``num_of_item`` as bigint: the "landed form" used by the lake table and by
every comparison with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pipewright.functions.times import seconds_text
from pipewright.operators.mutations import merge_runs, split_unique_keys, upsert
from pipewright.schemas import LANDED_ORDERS, ORDER_COLUMNS, ORDER_TIME_COLUMNS
from pipewright.sources.tables import read_table

DEFAULT_FILTER_COLUMN = "last_updated_ts"
DEFAULT_SINCE = "2024-04-18 00:00:00"


def landed_orders(orders: DataFrame) -> DataFrame:
    """Orders in landed form: times as 'YYYY-MM-DD HH:MM:SS' text, num_of_item as bigint."""
    return orders.select(
        *[
            seconds_text(c).alias(c) if c in ORDER_TIME_COLUMNS
            else F.col(c).cast("long").alias(c) if c == "num_of_item"
            else F.col(c)
            for c in ORDER_COLUMNS
        ]
    )


def _since_literal(df: DataFrame, column: str, since: str) -> Column:
    """The bookmark as a literal of the column's type, so the comparison is pushed to the scan."""
    return F.lit(since).cast(df.schema[column].dataType)


def incremental_extract(source: DataFrame, column: str, since: str) -> DataFrame:
    """Rows whose ``column`` is at or after ``since`` (inclusive; null never qualifies).

    The predicate is a plain comparison with a constant, so it reaches the
    source read: Parquet row-group skipping, or the WHERE clause of a JDBC
    query.
    """
    return source.where(F.col(column) >= _since_literal(source, column, since))


def bookmark_read(
    state: DataFrame, tables: Sequence[str],
    default_column: str = DEFAULT_FILTER_COLUMN, default_since: str = DEFAULT_SINCE,
) -> DataFrame:
    """Filter column and start value for each requested table, with defaults.

    A stored row applies only when its ``last_extracted_value`` is not null.
    The requested list is a small parameter; the state table is joined to it.
    """
    spark = state.sparkSession
    schema = StructType([StructField("table_name", StringType())])
    requested = spark.createDataFrame([(t,) for t in tables], schema)
    stored = state.where(F.col("last_extracted_value").isNotNull()).select(
        "table_name", "filter_column", F.col("last_extracted_value").alias("since")
    )
    found = F.col("since").isNotNull()
    return requested.join(stored, "table_name", "left").select(
        "table_name",
        F.when(found, F.col("filter_column")).otherwise(F.lit(default_column)).alias("filter_column"),
        F.when(found, F.col("since")).otherwise(F.lit(default_since)).alias("since"),
    )


def resolve_bookmark(state: DataFrame, table: str) -> tuple[str, str]:
    """The (filter column, since) pair for one table, as driver-side parameters.

    Two short strings, needed to plan the extract's pushed-down filter.
    """
    row = bookmark_read(state, [table]).first()
    return row["filter_column"], row["since"]


def bookmark_advance(
    state: DataFrame, batch: DataFrame, table: str, column: str, run_ts: str,
) -> DataFrame:
    """New bookmark state after an extract: the batch maximum of ``column``, stamped ``run_ts``.

    Other tables' rows are unchanged; an empty batch leaves the state
    unchanged (the new row simply does not exist).
    """
    new_row = batch.agg(F.max(column).alias("m")).where(F.col("m").isNotNull()).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("filter_column"),
        seconds_text("m").alias("last_extracted_value"),
        F.lit(run_ts).alias("last_run_ts"),
    )
    kept = state.join(new_row.select("table_name"), "table_name", "left_anti")
    return kept.unionByName(new_row)


def _differs(left: str, right: str, columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def sync_reconcile(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Keys missing on one side or whose landed-form rows differ: one shuffle per side."""
    s = landed_orders(source).alias("s")
    t = lake.select(*ORDER_COLUMNS).alias("t")
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    joined = s.join(t, F.col("s.order_id") == F.col("t.order_id"), "full_outer")
    kind = (
        F.when(F.col("t.order_id").isNull(), F.lit("missing_in_lake"))
        .when(F.col("s.order_id").isNull(), F.lit("missing_in_source"))
        .when(_differs("s", "t", others), F.lit("changed"))
    )
    return joined.select(
        F.coalesce(F.col("s.order_id"), F.col("t.order_id")).alias("order_id"), kind.alias("kind")
    ).where(F.col("kind").isNotNull())


def missed_changes_audit(source: DataFrame, lake: DataFrame, bookmark: str = "2024-06-01 00:00:00") -> DataFrame:
    """Source orders an inclusive change-time bookmark can never pick up.

    'null_change_time' for a null change time; 'changed_before_bookmark' when
    the change time is before the bookmark and the lake row is absent or
    differs in landed form.
    """
    lut = F.col("last_updated_ts")
    candidates = source.where(lut.isNull() | (lut < _since_literal(source, "last_updated_ts", bookmark)))
    s_landed = landed_orders(candidates).withColumn("s_lut", F.col("last_updated_ts")).alias("s")
    t = lake.select(*ORDER_COLUMNS).alias("t")
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    joined = s_landed.join(t, F.col("s.order_id") == F.col("t.order_id"), "left")
    reason = (
        F.when(F.col("s.s_lut").isNull(), F.lit("null_change_time"))
        .when(F.col("t.order_id").isNull() | _differs("s", "t", others), F.lit("changed_before_bookmark"))
    )
    return joined.select(F.col("s.order_id").alias("order_id"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def landing_rows(landings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into (accepted, rejected) per run: null and in-run repeated keys are rejected."""
    return split_unique_keys(landings, "order_id", group="run_id")


def merge_landings(lake: DataFrame, landings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply every landed run to the lake table in run order.  Returns (table, rejected)."""
    accepted, rejected = landing_rows(landings)
    table = merge_runs(lake.select(*ORDER_COLUMNS), accepted.select("run_id", *ORDER_COLUMNS), "order_id", "run_id")
    return table, rejected


def replay_stats(lake: DataFrame, landings: DataFrame, accepted: DataFrame) -> DataFrame:
    """What each run did when runs are applied one at a time, from the landings and their accepted rows.

    A key is inserted by the first run that accepts it unless the lake held it
    already; every other accepted row replaces.  Table size after a run is the
    lake size plus the inserts so far (a running sum over the per-run table,
    one row per run).
    """
    first_run = accepted.groupBy("order_id").agg(F.min("run_id").alias("run_id"))
    inserted = first_run.join(lake.select("order_id"), "order_id", "left_anti").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("inserted")
    )
    acc = accepted.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("accepted"), F.max("last_updated_ts").alias("bookmark")
    )
    runs = landings.groupBy("run_id").agg(F.count(F.lit(1)).alias("landed"))
    stats = runs.join(acc, "run_id", "left").join(inserted, "run_id", "left").select(
        "run_id",
        F.coalesce("accepted", F.lit(0)).alias("accepted"),
        (F.col("landed") - F.coalesce("accepted", F.lit(0))).alias("rejected"),
        F.coalesce("inserted", F.lit(0)).alias("inserted"),
        "bookmark",
    )
    lake_rows = lake.select(F.count(F.lit(1))).scalar()
    so_far = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    return stats.select(
        "run_id", "accepted", "rejected", "inserted",
        (F.col("accepted") - F.col("inserted")).alias("replaced"),
        (lake_rows + F.sum("inserted").over(so_far)).alias("table_rows"),
        "bookmark",
    )


def table_as_of(lake: DataFrame, accepted: DataFrame, run_id: int) -> DataFrame:
    """The lake table after runs up to ``run_id``, from the base and the accepted change log."""
    upto = accepted.where(F.col("run_id") <= F.lit(run_id))
    return merge_runs(lake.select(*ORDER_COLUMNS), upto.select("run_id", *ORDER_COLUMNS), "order_id", "run_id")


def order_history(lake: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every state an order has had: the lake row first, then each accepted row that changed it.

    ``valid_from`` is the run that brought a state (null: the lake had it),
    ``valid_to`` the run that replaced it (null: it still holds).  An order
    has at most one row per run, which bounds the window.
    """
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    base = lake.select(F.lit(None).cast("long").alias("run_id"), *ORDER_COLUMNS)
    by_run = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("run_id"))
    states = base.unionByName(accepted.select("run_id", *ORDER_COLUMNS)).withColumn("_state", F.struct(*others))
    changes = states.withColumn("_before", F.lag("_state").over(by_run)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    return changes.select(
        "order_id", F.row_number().over(by_run).alias("version"), F.col("run_id").alias("valid_from"),
        F.lead("run_id").over(by_run).alias("valid_to"), *others)


def accept_run(run_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of a single landed run (no run column needed)."""
    accepted, rejected = split_unique_keys(run_rows, "order_id")
    return accepted.select(*ORDER_COLUMNS), rejected


# --- runners over a folder of raw tables -------------------------------------------------


def run_sync_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sync_reconcile(read_table(spark, tables_dir, "ecom_orders"), read_table(spark, tables_dir, "lake_orders"))


def run_missed_changes_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missed_changes_audit(
        read_table(spark, tables_dir, "ecom_orders"), read_table(spark, tables_dir, "lake_orders")
    )


def run_incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_extract(read_table(spark, tables_dir, "ecom_orders"), "last_updated_ts", "2024-06-15 00:00:00")


BOOKMARK_TABLES = ["ecom_orders", "order_lines", "forum_posts", "shop_users", "flight_records"]


def run_bookmark_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookmark_read(read_table(spark, tables_dir, "extract_state"), BOOKMARK_TABLES)


def run_timestamp_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_table(spark, tables_dir, "ecom_orders")
    return orders.select("order_id", *[seconds_text(c).alias(c) for c in ORDER_TIME_COLUMNS])


def run_lenient_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pipewright.functions.casts import to_int, to_key_text, to_wallclock

    landings = read_table(spark, tables_dir, "order_landings")
    return landings.select(
        "run_id",
        to_key_text("order_id").alias("order_key"),
        to_wallclock("created_at").alias("created_ts"),
        to_wallclock("last_updated_ts").alias("updated_ts"),
        to_int("num_of_item").alias("items"),
    )


def run_conditional_update(spark: SparkSession, tables_dir: str, now: str = "2024-06-30 12:00:00") -> DataFrame:
    from pipewright.operators.mutations import conditional_update

    orders = read_table(spark, tables_dir, "ecom_orders")
    stamp = F.lit(now).cast("timestamp_ntz")
    return conditional_update(
        orders, F.col("status") == F.lit("Shipped"),
        {"status": F.lit("Complete"), "delivered_at": stamp, "last_updated_ts": stamp},
    )


# DuckDB statements over the raw tables.

LANDED_SOURCE_SQL = """
SELECT order_id, user_id, status, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       strftime(shipped_at, '%Y-%m-%d %H:%M:%S') AS shipped_at,
       strftime(delivered_at, '%Y-%m-%d %H:%M:%S') AS delivered_at,
       CAST(num_of_item AS BIGINT) AS num_of_item,
       strftime(last_updated_ts, '%Y-%m-%d %H:%M:%S') AS last_updated_ts
FROM ecom_orders
"""

SYNC_RECONCILE_SQL = f"""
WITH s AS ({LANDED_SOURCE_SQL})
SELECT coalesce(s.order_id, t.order_id) AS order_id,
       CASE WHEN t.order_id IS NULL THEN 'missing_in_lake'
            WHEN s.order_id IS NULL THEN 'missing_in_source'
            ELSE 'changed' END AS kind
FROM s FULL OUTER JOIN lake_orders t ON s.order_id = t.order_id
WHERE t.order_id IS NULL OR s.order_id IS NULL
   OR s.user_id IS DISTINCT FROM t.user_id OR s.status IS DISTINCT FROM t.status
   OR s.created_at IS DISTINCT FROM t.created_at OR s.shipped_at IS DISTINCT FROM t.shipped_at
   OR s.delivered_at IS DISTINCT FROM t.delivered_at OR s.num_of_item IS DISTINCT FROM t.num_of_item
   OR s.last_updated_ts IS DISTINCT FROM t.last_updated_ts
"""

MISSED_CHANGES_AUDIT_SQL = f"""
WITH s AS ({LANDED_SOURCE_SQL}), raw AS (SELECT order_id, last_updated_ts AS lut FROM ecom_orders)
SELECT s.order_id,
       CASE WHEN raw.lut IS NULL THEN 'null_change_time' ELSE 'changed_before_bookmark' END AS reason
FROM s JOIN raw ON raw.order_id = s.order_id
LEFT JOIN lake_orders t ON s.order_id = t.order_id
WHERE raw.lut IS NULL OR (raw.lut < TIMESTAMP '2024-06-01 00:00:00' AND (t.order_id IS NULL
   OR s.user_id IS DISTINCT FROM t.user_id OR s.status IS DISTINCT FROM t.status
   OR s.created_at IS DISTINCT FROM t.created_at OR s.shipped_at IS DISTINCT FROM t.shipped_at
   OR s.delivered_at IS DISTINCT FROM t.delivered_at OR s.num_of_item IS DISTINCT FROM t.num_of_item
   OR s.last_updated_ts IS DISTINCT FROM t.last_updated_ts))
"""

INCREMENTAL_EXTRACT_SQL = """
SELECT * FROM ecom_orders WHERE last_updated_ts >= TIMESTAMP '2024-06-15 00:00:00'
"""

BOOKMARK_READ_SQL = """
WITH r(table_name) AS (VALUES ('ecom_orders'), ('order_lines'), ('forum_posts'), ('shop_users'), ('flight_records'))
SELECT r.table_name,
       CASE WHEN s.last_extracted_value IS NOT NULL THEN s.filter_column ELSE 'last_updated_ts' END AS filter_column,
       coalesce(s.last_extracted_value, '2024-04-18 00:00:00') AS since
FROM r LEFT JOIN extract_state s ON s.table_name = r.table_name
"""

TIMESTAMP_FORMAT_SQL = """
SELECT order_id, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       strftime(shipped_at, '%Y-%m-%d %H:%M:%S') AS shipped_at,
       strftime(delivered_at, '%Y-%m-%d %H:%M:%S') AS delivered_at,
       strftime(last_updated_ts, '%Y-%m-%d %H:%M:%S') AS last_updated_ts
FROM ecom_orders
"""

LENIENT_CASTS_SQL = """
SELECT run_id, CAST(order_id AS VARCHAR) AS order_key,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_cast(created_at AS TIMESTAMP) END AS created_ts,
       CASE WHEN regexp_full_match(last_updated_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_cast(last_updated_ts AS TIMESTAMP) END AS updated_ts,
       try_cast(num_of_item AS INTEGER) AS items
FROM order_landings
"""

CONDITIONAL_UPDATE_SQL = """
SELECT order_id, user_id,
       CASE WHEN status = 'Shipped' THEN 'Complete' ELSE status END AS status,
       created_at, shipped_at,
       CASE WHEN status = 'Shipped' THEN TIMESTAMP '2024-06-30 12:00:00' ELSE delivered_at END AS delivered_at,
       num_of_item,
       CASE WHEN status = 'Shipped' THEN TIMESTAMP '2024-06-30 12:00:00' ELSE last_updated_ts END AS last_updated_ts
FROM ecom_orders
"""

_ACCEPTED_LANDINGS = """
WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY run_id, order_id) AS n FROM order_landings WHERE order_id IS NOT NULL),
acc AS (SELECT * FROM counted WHERE n = 1)
"""

LANDING_MERGE_SQL = _ACCEPTED_LANDINGS + """,
win AS (SELECT order_id, user_id, status, created_at, shipped_at, delivered_at, num_of_item, last_updated_ts
        FROM acc QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC) = 1)
SELECT * FROM lake_orders WHERE order_id NOT IN (SELECT order_id FROM win)
UNION ALL SELECT * FROM win
"""

JOB_ORDER_HISTORY_SQL = _ACCEPTED_LANDINGS + """,
states AS (SELECT 0 AS run, NULL::BIGINT AS run_id, * FROM lake_orders
           UNION ALL SELECT run_id, run_id, order_id, user_id, status, created_at, shipped_at, delivered_at, num_of_item, last_updated_ts FROM acc),
marked AS (SELECT *, row(user_id, status, created_at, shipped_at, delivered_at, num_of_item, last_updated_ts)::VARCHAR AS state FROM states),
changes AS (SELECT * FROM marked QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY run))
SELECT order_id, CAST(row_number() OVER w AS INT) AS version, run_id AS valid_from, lead(run_id) OVER w AS valid_to,
       user_id, status, created_at, shipped_at, delivered_at, num_of_item, last_updated_ts
FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY run)
"""

MERGE_UPSERT_SQL = """
WITH r AS (SELECT * FROM order_landings WHERE run_id = 15 AND order_id IS NOT NULL),
acc AS (SELECT order_id, user_id, status, created_at, shipped_at, delivered_at, num_of_item, last_updated_ts
        FROM r QUALIFY count(*) OVER (PARTITION BY order_id) = 1)
SELECT * FROM lake_orders WHERE order_id NOT IN (SELECT order_id FROM acc)
UNION ALL SELECT * FROM acc
"""

MERGE_BOOTSTRAP_SQL = """
WITH r AS (SELECT * FROM order_landings WHERE run_id IN (1, 2) AND order_id IS NOT NULL),
acc AS (SELECT * FROM r QUALIFY count(*) OVER (PARTITION BY run_id, order_id) = 1),
win AS (SELECT order_id, user_id, status, created_at, shipped_at, delivered_at, num_of_item, last_updated_ts
        FROM acc QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_id DESC) = 1)
SELECT * FROM win
"""

LANDING_REPLAY_SQL = _ACCEPTED_LANDINGS + """,
first_run AS (SELECT order_id, min(run_id) AS run_id FROM acc GROUP BY 1),
ins AS (SELECT run_id, count(*) AS inserted FROM first_run
        WHERE order_id NOT IN (SELECT order_id FROM lake_orders) GROUP BY 1),
a AS (SELECT run_id, count(*) AS accepted, max(last_updated_ts) AS bookmark FROM acc GROUP BY 1),
tot AS (SELECT run_id, count(*) AS total FROM order_landings GROUP BY 1),
s AS (
  SELECT tot.run_id, coalesce(a.accepted, 0) AS accepted, tot.total - coalesce(a.accepted, 0) AS rejected,
         coalesce(ins.inserted, 0) AS inserted, a.bookmark
  FROM tot LEFT JOIN a USING (run_id) LEFT JOIN ins USING (run_id))
SELECT run_id, accepted, rejected, inserted, accepted - inserted AS replaced,
       (SELECT count(*) FROM lake_orders) + sum(inserted) OVER (ORDER BY run_id) AS table_rows, bookmark
FROM s
"""

BOOKMARK_ADVANCE_SQL = """
WITH m AS (SELECT max(last_updated_ts) AS m FROM ecom_orders
           WHERE last_updated_ts >= TIMESTAMP '2024-06-15 00:00:00'),
n AS (SELECT 'ecom_orders' AS table_name, 'last_updated_ts' AS filter_column,
             strftime(m, '%Y-%m-%d %H:%M:%S') AS last_extracted_value, '2024-06-30 02:00:00' AS last_run_ts
      FROM m WHERE m IS NOT NULL)
SELECT * FROM extract_state WHERE table_name NOT IN (SELECT table_name FROM n)
UNION ALL SELECT * FROM n
"""

_EXTRACT_BATCH = """
WITH b AS (
  SELECT coalesce(max(CASE WHEN last_extracted_value IS NOT NULL THEN last_extracted_value END),
                  '2024-04-18 00:00:00') AS since
  FROM extract_state WHERE table_name = 'ecom_orders'),
batch AS (""" + LANDED_SOURCE_SQL + """
  WHERE last_updated_ts >= (SELECT CAST(since AS TIMESTAMP) FROM b))
"""

JOB_ORDER_EXTRACT_SQL = _EXTRACT_BATCH + "SELECT * FROM batch"

JOB_ORDER_SYNC_SQL = _EXTRACT_BATCH + """
SELECT * FROM lake_orders WHERE order_id NOT IN (SELECT order_id FROM batch)
UNION ALL SELECT * FROM batch
"""

JSON_LANDING_SQL = """
SELECT line_id, order_id, user_id, product_id, status,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at, sale_price
FROM order_lines
"""
