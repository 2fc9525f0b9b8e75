"""Flight feed: keyed messages, validation, latest state and departure delays.

Flight rows are text as received.  Three time layouts occur
('YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DDTHH:MM:SSZ', 'MM/DD/YYYY HH:MM'), all UTC
wall-clock; anything else does not parse.  A flight can be reported several
times; its current state is the record with the latest parsed ``created_at``,
ties going to a record with an actual departure, then to the greatest row
comparing texts in column order, so the choice never depends on file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewright.functions.times import flight_wallclock, minutes_between, utc_instant
from pipewright.schemas import FLIGHT_COLUMNS
from pipewright.sources.tables import read_table

_GATE_BLOCK_SECONDS = 2 * 60 * 60


def messages(df: DataFrame, key: str) -> DataFrame:
    """One keyed JSON message per row: key column text and every column as a JSON member."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"))


def recency(created: Column | None = None) -> Column:
    """Ordering key of flight records: parsed created_at (unparsed lowest), actual departure, texts."""
    t = flight_wallclock("created_at") if created is None else created
    return F.struct(
        t.isNotNull().alias("parsed"), t.alias("t"),
        (F.col("actual_departure_time") != F.lit("")).alias("departed"),
        *[F.col(c) for c in FLIGHT_COLUMNS],
    )


def latest_records(flights: DataFrame) -> DataFrame:
    """One row per flight_id: its most recent record, whole."""
    return flights.groupBy("flight_id").agg(
        F.max_by(F.struct(*FLIGHT_COLUMNS), recency()).alias("r")
    ).select(*[F.col(f"r.{c}").alias(c) for c in FLIGHT_COLUMNS])


def validate_flights(flights: DataFrame) -> DataFrame:
    """Each row with its first failing rule, or null."""
    dep = flight_wallclock("scheduled_departure_time")
    arr = flight_wallclock("scheduled_arrival_time")

    def bad_actual(c: str) -> Column:
        return (F.col(c) != F.lit("")) & flight_wallclock(c).isNull()

    reason = (
        F.when(F.col("flight_id") == F.lit(""), F.lit("no_id"))
        .when(F.col("departure_airport") == F.col("arrival_airport"), F.lit("same_airport"))
        .when(dep.isNull() | arr.isNull(), F.lit("bad_schedule"))
        .when(bad_actual("actual_departure_time") | bad_actual("actual_arrival_time"), F.lit("bad_actual"))
        .when(arr < dep, F.lit("arrival_before_departure"))
    )
    return flights.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def flight_delays(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Departure delays per airline and scheduled departure date, from each flight's latest record."""
    latest = latest_records(flights)
    timed = latest.select(
        "flight_id", "airline",
        flight_wallclock("scheduled_departure_time").alias("dep"),
        flight_wallclock("actual_departure_time").alias("act"),
    ).where(F.col("dep").isNotNull())
    delay = minutes_between("dep", "act")
    return timed.groupBy("airline", F.to_date("dep").alias("dep_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("act").alias("departed"),
        F.avg(delay).alias("avg_delay_min"),
        F.count(F.when(delay > late_minutes, F.lit(1))).alias("late_15"),
    )


def gate_places(records: DataFrame) -> DataFrame:
    """Each flight's first and last gate and terminal, and how often they changed between records.

    Empty values and records without a readable time do not count; repeated
    rows are one record.
    """
    timed = records.select("flight_id", "gate", "terminal", flight_wallclock("created_at").alias("at")).where("at IS NOT NULL")
    places = timed.select("flight_id", "at", F.explode(F.map_from_arrays(
        F.array(F.lit("gate"), F.lit("terminal")), F.array("gate", "terminal"))).alias("what", "value")).where("value != ''").distinct()
    in_order = Window.partitionBy("flight_id", "what").orderBy("at", "value")
    moved = places.withColumn("change", F.coalesce(F.col("value") != F.lag("value").over(in_order), F.lit(False)))
    order = F.struct("at", "value")
    columns = []
    for what in ("gate", "terminal"):
        is_it = F.col("what") == what
        value = F.when(is_it, F.col("value"))
        columns += [F.count_if(is_it & F.col("change")).alias(f"{what}_changes"),
                    F.min_by(value, F.when(is_it, order)).alias(f"first_{what}"),
                    F.max_by(value, F.when(is_it, order)).alias(f"last_{what}")]
    return moved.groupBy("flight_id").agg(*columns)


def gate_changes(records: DataFrame) -> DataFrame:
    """Flights whose gate or terminal changed between records, with first and last values."""
    return gate_places(records).where("gate_changes + terminal_changes > 0")


def gate_conflicts(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Pairs of flights that hold the same gate at overlapping times, and for how many minutes.

    A flight holds its last known gate from an hour before its scheduled
    departure until it has left, or should have.  Flights meet in the blocks of
    time that they touch, and a pair counts in the block in which the later of
    the two arrives at the gate, so no flight is compared with all others.
    """
    places = gate_places(flights.unionByName(updates)).where("last_gate IS NOT NULL AND last_terminal IS NOT NULL").select(
        "flight_id", F.col("last_gate").alias("gate"), F.col("last_terminal").alias("terminal"))
    due = flight_wallclock("scheduled_departure_time")
    held = latest_records(flights).select(
        "flight_id", "departure_airport", (due - F.expr("INTERVAL 60 MINUTES")).alias("since"),
        F.coalesce(flight_wallclock("actual_departure_time"), due).alias("until")).where("since < until").join(places, "flight_id")
    block = lambda at: F.floor(F.unix_seconds(utc_instant(at)) / _GATE_BLOCK_SECONDS)
    first = held.withColumn("block", F.explode(F.sequence(block("since"), block("until"))))
    other = first.select(*[F.col(c).alias(f"other_{c}") for c in ("flight_id", "since", "until")], "departure_airport", "terminal", "gate", "block")
    start, end = F.greatest("since", "other_since"), F.least("until", "other_until")
    return first.join(other, ["departure_airport", "terminal", "gate", "block"]).where(
        (F.col("flight_id") < F.col("other_flight_id")) & (start < end) & (F.col("block") == block(start))
    ).select("flight_id", "other_flight_id", "departure_airport", "terminal", "gate", minutes_between(start, end).alias("overlap_min"))


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_records")


def run_flight_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every flight row; invalid rows are written to a quarantine table."""
    from pipewright.session import new_run_dir
    from pipewright.sources.files import write_parquet

    checked = validate_flights(_flights(spark, tables_dir))
    write_parquet(checked.where(~F.col("valid")), new_run_dir(spark, "quarantine", "flight_records"))
    return checked.select("flight_id", "created_at", "valid", "reason")


def run_flight_gate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate_changes(_flights(spark, tables_dir).unionByName(read_table(spark, tables_dir, "flight_updates")))


def run_gate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate_conflicts(_flights(spark, tables_dir), read_table(spark, tables_dir, "flight_updates"))


def run_flight_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_delays(_flights(spark, tables_dir))


# DuckDB statements over the raw tables.

_FLIGHT_TS = """CASE
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_cast({c} AS TIMESTAMP)
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') THEN try_cast(replace(replace({c}, 'T', ' '), 'Z', '') AS TIMESTAMP)
  WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%m/%d/%Y %H:%M')
END"""


def _ts(c: str) -> str:
    return _FLIGHT_TS.format(c=c)


FLIGHT_VALIDATION_SQL = f"""
WITH v AS (
  SELECT flight_id, created_at,
    CASE WHEN flight_id = '' THEN 'no_id'
         WHEN departure_airport = arrival_airport THEN 'same_airport'
         WHEN {_ts('scheduled_departure_time')} IS NULL OR {_ts('scheduled_arrival_time')} IS NULL THEN 'bad_schedule'
         WHEN (actual_departure_time <> '' AND {_ts('actual_departure_time')} IS NULL)
           OR (actual_arrival_time <> '' AND {_ts('actual_arrival_time')} IS NULL) THEN 'bad_actual'
         WHEN {_ts('scheduled_arrival_time')} < {_ts('scheduled_departure_time')} THEN 'arrival_before_departure'
    END AS reason
  FROM flight_records)
SELECT flight_id, created_at, reason IS NULL AS valid, reason FROM v
"""

_LATEST_FLIGHTS = f"""
latest AS (
  SELECT * FROM flight_records
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY
    {_ts('created_at')} IS NOT NULL DESC, {_ts('created_at')} DESC NULLS LAST,
    actual_departure_time <> '' DESC,
    flight_id DESC, airline DESC, flight_number DESC, aircraft_type DESC, departure_airport DESC,
    arrival_airport DESC, scheduled_departure_time DESC, actual_departure_time DESC,
    scheduled_arrival_time DESC, actual_arrival_time DESC, gate DESC, terminal DESC, created_at DESC) = 1)
"""

FLIGHT_DELAYS_SQL = f"""
WITH {_LATEST_FLIGHTS},
t AS (SELECT airline, {_ts('scheduled_departure_time')} AS dep, {_ts('actual_departure_time')} AS act FROM latest)
SELECT airline, CAST(dep AS DATE) AS dep_date, count(*) AS flights, count(act) AS departed,
       avg(epoch_us(act) - epoch_us(dep)) / 60000000.0 AS avg_delay_min,
       count(*) FILTER (WHERE (epoch_us(act) - epoch_us(dep)) / 60000000.0 > 15) AS late_15
FROM t WHERE dep IS NOT NULL GROUP BY 1, 2
"""

FLIGHT_LATEST_STATE_SQL = f"WITH {_LATEST_FLIGHTS} SELECT * FROM latest"

_GATE_PLACES = f"""
WITH r AS (SELECT flight_id, gate, terminal, {_ts('created_at')} AS made FROM (SELECT * FROM flight_records UNION ALL SELECT * FROM flight_updates)),
v AS (SELECT DISTINCT * FROM (SELECT flight_id, 'g' AS what, gate AS value, made FROM r UNION ALL SELECT flight_id, 't', terminal, made FROM r)
      WHERE made IS NOT NULL AND value <> ''),
c AS (SELECT *, coalesce(value <> lag(value) OVER (PARTITION BY flight_id, what ORDER BY made, value), false) AS change FROM v),
s AS (SELECT flight_id, what, count(*) FILTER (change) AS n, first(value ORDER BY made, value) AS f, last(value ORDER BY made, value) AS l
      FROM c GROUP BY 1, 2),
places AS (
SELECT flight_id, coalesce(g.n, 0) AS gate_changes, g.f AS first_gate, g.l AS last_gate,
       coalesce(t.n, 0) AS terminal_changes, t.f AS first_terminal, t.l AS last_terminal
FROM (SELECT * FROM s WHERE what = 'g') g FULL JOIN (SELECT * FROM s WHERE what = 't') t USING (flight_id))
"""

FLIGHT_GATE_CHANGES_SQL = f"{_GATE_PLACES} SELECT * FROM places WHERE gate_changes + terminal_changes > 0"

GATE_CONFLICTS_SQL = f"""
{_GATE_PLACES}, {_LATEST_FLIGHTS},
h AS (SELECT flight_id, departure_airport, last_terminal AS terminal, last_gate AS gate, {_ts('scheduled_departure_time')} - INTERVAL 1 HOUR AS since,
             coalesce({_ts('actual_departure_time')}, {_ts('scheduled_departure_time')}) AS until
      FROM latest JOIN places USING (flight_id) WHERE last_gate IS NOT NULL AND last_terminal IS NOT NULL)
SELECT a.flight_id, b.flight_id AS other_flight_id, a.departure_airport, a.terminal, a.gate,
       (epoch_us(least(a.until, b.until)) - epoch_us(greatest(a.since, b.since))) / 60000000.0 AS overlap_min
FROM h a JOIN h b ON a.departure_airport = b.departure_airport AND a.terminal = b.terminal AND a.gate = b.gate AND a.flight_id < b.flight_id
WHERE a.since < a.until AND b.since < b.until AND greatest(a.since, b.since) < least(a.until, b.until)
"""
