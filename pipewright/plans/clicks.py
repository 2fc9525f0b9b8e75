"""Clickstream analytics and batch discount offers.

A *qualifying* (identified product) click has a non-empty ``user_id``, the
event type exactly 'product' and a product id in its URI.  The purchase
history store keeps, per user_id text, the latest valid row of the loaded
history; users with more than two orders and more than two items are
eligible, and every qualifying click of an eligible user yields a 20% offer
(repeats included: the consumer has no memory of earlier offers).

Joins against the history store are on the user_id *text*: ' 10042' and
'0010042' are other keys.  The eligibility test runs on the history side
before the join, which shrinks the build side of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewright.functions.text import is_ipv4, product_id
from pipewright.functions.times import click_time, click_wallclock
from pipewright.operators.mutations import latest_per_key
from pipewright.schemas import HISTORY_STORE
from pipewright.sources.lake import read_version, write_version
from pipewright.sources.tables import read_table

MIN_ORDERS = 2
MIN_ITEMS = 2
DISCOUNT = "20%"
EVENT_TYPES = ("product", "cart", "cancel")


# --- purchase history store --------------------------------------------------------------


def history_load(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load per-user counts into a store keyed by user_id text.

    A row with a null count is rejected (and reported with its user_id and
    line_no); among valid rows the latest line of a user wins whole.  Returns
    (store, rejects).
    """
    valid = F.col("total_orders").isNotNull() & F.col("total_items_purchased").isNotNull()
    rows = history.select("user_id", "total_orders", "total_items_purchased", "line_no")
    store = latest_per_key(rows.where(valid), "user_id", "line_no").select(
        "user_id", F.col("total_orders").cast("int"), F.col("total_items_purchased").cast("int")
    )
    rejects = rows.where(~valid).select("user_id", "line_no", F.lit("missing count").alias("reason"))
    return store, rejects


def history_store(history: DataFrame) -> DataFrame:
    return history_load(history)[0]


def write_history_store(history: DataFrame, path: str) -> DataFrame:
    """Load the history as a new version of the store at ``path``; returns the rejects.

    Readers keep the version they opened, and see the new one once it is complete.
    """
    store, rejects = history_load(history)
    write_version(store.repartition("user_id"), path)
    return rejects


def read_history_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's latest complete version."""
    return read_version(spark, path, HISTORY_STORE)


def eligible_users(store: DataFrame, min_orders: int = MIN_ORDERS, min_items: int = MIN_ITEMS) -> DataFrame:
    """Stored users with strictly more than ``min_orders`` orders and ``min_items`` items."""
    return store.where(
        (F.col("total_orders") > min_orders) & (F.col("total_items_purchased") > min_items)
    )


# --- clicks ------------------------------------------------------------------------------


def with_product_id(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("product_id", product_id("uri"))


def product_clicks(clicks: DataFrame) -> DataFrame:
    """Identified product-view clicks that carry a product id (all click columns plus product_id)."""
    return with_product_id(clicks).where(
        (F.col("user_id") != F.lit("")) & (F.col("event_type") == F.lit("product"))
        & F.col("product_id").isNotNull()
    )


def click_enrichment(clicks: DataFrame, store: DataFrame) -> DataFrame:
    """Qualifying clicks with their user's counts; clicks of users without history drop out."""
    return product_clicks(clicks).join(store, "user_id").select(
        "session_id", "user_id", "created_at", "product_id", "total_orders", "total_items_purchased"
    )


def discount_offers(clicks: DataFrame, store: DataFrame, discount: str = DISCOUNT) -> DataFrame:
    """One offer per qualifying click of an eligible user."""
    eligible = eligible_users(store).select("user_id")
    return product_clicks(clicks).join(eligible, "user_id").select(
        "user_id", "product_id", F.lit(discount).alias("discount")
    )


def offer_pairs(offers: DataFrame) -> DataFrame:
    return offers.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("offers"))


def click_funnel_daily(clicks: DataFrame) -> DataFrame:
    """Daily session funnel: product views, carts, cancels, and carts after a view.

    Two aggregations: per (date, session) with map-side combining, then per
    date.  A session spanning midnight counts on both dates.
    """
    t = click_wallclock("created_at")
    parsed = clicks.select("session_id", "event_type", t.alias("t")).where(F.col("t").isNotNull())
    per_session = parsed.groupBy(F.to_date("t").alias("date"), "session_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min(F.when(F.col("event_type") == "product", F.col("t"))).alias("first_view"),
        F.max(F.when(F.col("event_type") == "cart", F.col("t"))).alias("last_cart"),
        F.max((F.col("event_type") == "cancel").cast("int")).alias("cancelled"),
    )
    return per_session.groupBy("date").agg(
        F.sum("clicks").alias("clicks"),
        F.count("first_view").alias("product_sessions"),
        F.count("last_cart").alias("cart_sessions"),
        F.count(F.when(F.col("cancelled") == 1, F.lit(1))).alias("cancel_sessions"),
        F.count(F.when(F.col("last_cart") > F.col("first_view"), F.lit(1))).alias("carted_after_view"),
    )


def top_clicked_products(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked products per UTC day (ties by product id text).

    Counts are combined map-side; the rank filter becomes a per-day group
    limit that Spark applies before the window's shuffle.
    """
    pc = product_clicks(clicks).select(F.to_date(click_wallclock("created_at")).alias("date"), "product_id")
    counts = pc.where(F.col("date").isNotNull()).groupBy("date", "product_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    w = Window.partitionBy("date").orderBy(F.col("clicks").desc(), F.col("product_id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "date", "rank", "product_id", "clicks"
    )


def validate_clicks(clicks: DataFrame) -> DataFrame:
    """Each click with its first failing rule: no_session, bad_time, bad_ip, bad_event."""
    ts = click_time("created_at")
    reason = (
        F.when(F.col("session_id") == F.lit(""), F.lit("no_session"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(~is_ipv4("ip_address"), F.lit("bad_ip"))
        .when(~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)), F.lit("bad_event"))
    )
    return clicks.select("*", ts.alias("created_ts"), reason.alias("reason")).withColumn(
        "valid", F.col("reason").isNull()
    )


def approx_daily_unique_users(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct identified users per UTC day, with exact click counts."""
    t = click_wallclock("created_at")
    parsed = clicks.select("user_id", F.to_date(t).alias("date")).where(F.col("date").isNotNull())
    return parsed.groupBy("date").agg(
        F.approx_count_distinct(F.when(F.col("user_id") != F.lit(""), F.col("user_id")), rsd).alias("users"),
        F.count(F.lit(1)).alias("clicks"),
    )


def approx_distinct_sessions_by_state(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    return clicks.groupBy("state").agg(
        F.approx_count_distinct("session_id", rsd).alias("sessions"), F.count(F.lit(1)).alias("clicks")
    )


def heavy_hitter_products(clicks: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding more than ``share`` of all qualifying clicks.

    Per-product counts are exact and combined map-side, so their size is the
    number of products, not clicks.  The total is a scalar subquery; no row
    is collected to the driver.
    """
    pc = product_clicks(clicks).select("product_id")
    counts = pc.groupBy("product_id").agg(F.count(F.lit(1)).alias("clicks"))
    total = pc.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("clicks") > total * F.lit(share)).select(
        "product_id", "clicks", (F.col("clicks") / total).alias("share")
    )


# --- runners over a folder of raw tables -------------------------------------------------


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_events")


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_store(read_table(spark, tables_dir, "purchase_history"))


def run_product_id_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_product_id(_clicks(spark, tables_dir)).select("session_id", "uri", "product_id")


def run_product_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_clicks(_clicks(spark, tables_dir)).select("session_id", "user_id", "created_at", "product_id")


def run_eligible_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eligible_users(_store(spark, tables_dir))


def run_click_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_enrichment(_clicks(spark, tables_dir), _store(spark, tables_dir))


def run_discount_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discount_offers(_clicks(spark, tables_dir), _store(spark, tables_dir))


def run_offer_pairs_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offer_pairs(discount_offers(_clicks(spark, tables_dir), _store(spark, tables_dir)))


def run_click_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_funnel_daily(_clicks(spark, tables_dir))


def run_top_clicked_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_clicked_products(_clicks(spark, tables_dir))


def run_click_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every click; invalid rows are written to a quarantine table."""
    from pipewright.session import new_run_dir
    from pipewright.sources.files import write_parquet

    checked = validate_clicks(_clicks(spark, tables_dir))
    write_parquet(checked.where(~F.col("valid")), new_run_dir(spark, "quarantine", "click_events"))
    return checked.select("session_id", "created_ts", "valid", "reason")


def run_approx_daily_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_unique_users(_clicks(spark, tables_dir))


def run_approx_distinct_sessions_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_sessions_by_state(_clicks(spark, tables_dir))


def run_heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_products(_clicks(spark, tables_dir))


def run_job_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the history store (written keyed by user_id) and report rejected rows."""
    from pipewright.session import new_run_dir
    from pipewright.sources.files import write_parquet

    root = new_run_dir(spark, "purchase_history_store")
    rejects = write_history_store(read_table(spark, tables_dir, "purchase_history"), f"{root}/store")
    write_parquet(rejects, f"{root}/rejects")
    return read_history_store(spark, f"{root}/store")


# DuckDB statements over the raw tables.

_STORE = """
store AS (
  SELECT user_id, total_orders, total_items_purchased FROM purchase_history
  WHERE total_orders IS NOT NULL AND total_items_purchased IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1)
"""

_PRODUCT_ID = r"nullif(regexp_extract(uri, '/product/(\p{Nd}+)', 1), '')"

CLICK_TIME_SQL = (
    "CASE WHEN regexp_full_match(created_at, "
    r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC') "
    "THEN try_cast(replace(created_at, ' UTC', '') AS TIMESTAMP) END"
)

_PC = f"""
pc AS (SELECT *, {_PRODUCT_ID} AS product_id FROM click_events),
q AS (SELECT * FROM pc WHERE user_id <> '' AND event_type = 'product' AND product_id IS NOT NULL)
"""

PRODUCT_ID_EXTRACT_SQL = f"SELECT session_id, uri, {_PRODUCT_ID} AS product_id FROM click_events"

PRODUCT_CLICKS_SQL = f"WITH {_PC} SELECT session_id, user_id, created_at, product_id FROM q"

ELIGIBLE_USERS_SQL = f"WITH {_STORE} SELECT * FROM store WHERE total_orders > 2 AND total_items_purchased > 2"

JOB_HISTORY_LOAD_SQL = f"WITH {_STORE} SELECT * FROM store"

CLICK_ENRICHMENT_SQL = f"""
WITH {_STORE}, {_PC}
SELECT q.session_id, q.user_id, q.created_at, q.product_id, s.total_orders, s.total_items_purchased
FROM q JOIN store s ON s.user_id = q.user_id
"""

DISCOUNT_OFFERS_SQL = f"""
WITH {_STORE}, {_PC}
SELECT q.user_id, q.product_id, '20%' AS discount
FROM q JOIN store s ON s.user_id = q.user_id
WHERE s.total_orders > 2 AND s.total_items_purchased > 2
"""

TIMED_OFFERS_SQL = f"""
WITH {_STORE}, {_PC}
SELECT q.user_id, q.product_id, {CLICK_TIME_SQL} AS at
FROM q JOIN store s ON s.user_id = q.user_id
WHERE s.total_orders > 2 AND s.total_items_purchased > 2
"""

OFFER_PAIRS_DISTINCT_SQL = f"""
SELECT user_id, product_id, count(*) AS offers FROM ({DISCOUNT_OFFERS_SQL}) GROUP BY 1, 2
"""

CLICK_FUNNEL_DAILY_SQL = f"""
WITH p AS (SELECT session_id, event_type, {CLICK_TIME_SQL} AS t FROM click_events),
s AS (
  SELECT CAST(t AS DATE) AS date, session_id, count(*) AS clicks,
         min(CASE WHEN event_type = 'product' THEN t END) AS fv,
         max(CASE WHEN event_type = 'cart' THEN t END) AS lc,
         max(CASE WHEN event_type = 'cancel' THEN 1 ELSE 0 END) AS cx
  FROM p WHERE t IS NOT NULL GROUP BY 1, 2)
SELECT date, sum(clicks)::BIGINT AS clicks, count(fv) AS product_sessions, count(lc) AS cart_sessions,
       count(*) FILTER (WHERE cx = 1) AS cancel_sessions,
       count(*) FILTER (WHERE lc > fv) AS carted_after_view
FROM s GROUP BY 1
"""

TOP_CLICKED_PRODUCTS_SQL = f"""
WITH {_PC}, c AS (
  SELECT CAST({CLICK_TIME_SQL} AS DATE) AS date, product_id, count(*) AS clicks
  FROM q WHERE {CLICK_TIME_SQL} IS NOT NULL GROUP BY 1, 2)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY clicks DESC, product_id) AS INT) AS rank,
       product_id, clicks
FROM c QUALIFY rank <= 10
"""

CLICK_VALIDATION_SQL = f"""
WITH v AS (
  SELECT session_id, {CLICK_TIME_SQL} AS created_ts,
         CASE WHEN session_id = '' THEN 'no_session'
              WHEN {CLICK_TIME_SQL} IS NULL THEN 'bad_time'
              WHEN NOT regexp_full_match(ip_address,
                '(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])')
                THEN 'bad_ip'
              WHEN event_type NOT IN ('product', 'cart', 'cancel') THEN 'bad_event' END AS reason
  FROM click_events)
SELECT session_id, created_ts, reason IS NULL AS valid, reason FROM v
"""

HEAVY_HITTER_PRODUCTS_SQL = f"""
WITH {_PC}, c AS (SELECT product_id, count(*) AS clicks FROM q GROUP BY 1)
SELECT product_id, clicks, clicks / (SELECT count(*) FROM q) AS share
FROM c WHERE clicks > 0.01 * (SELECT count(*) FROM q)
"""


def run_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and not-null constraints of the history bulk load; rejects go to a quarantine folder."""
    from pipewright.operators.mutations import constraint_check
    from pipewright.session import new_run_dir
    from pipewright.sources.files import write_parquet

    kept, rejects = constraint_check(
        read_table(spark, tables_dir, "purchase_history"), "user_id",
        ["total_orders", "total_items_purchased"], "line_no",
    )
    write_parquet(rejects, new_run_dir(spark, "quarantine", "purchase_history"))
    return kept


CONSTRAINT_CHECK_SQL = """
SELECT user_id, total_orders, total_items_purchased, line_no FROM purchase_history
WHERE user_id IS NOT NULL AND total_orders IS NOT NULL AND total_items_purchased IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no) = 1
"""
