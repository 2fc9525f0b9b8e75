"""Streaming jobs over clicks, delivery batches, flights and landed order runs.

Sources are file streams over a table folder (or a landing folder), read with
declared schemas.  Each job takes a ``root`` folder for its outputs and
checkpoints; ``run_*`` wrappers pick a fresh root under the session's work
folder and return the final table read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from pipewright.functions.times import click_time
from pipewright.plans import clicks as C
from pipewright.plans import deliveries as D
from pipewright.plans import flights as FL
from pipewright.plans.order_sync import accept_run
from pipewright.schemas import (
    CLICK_COLUMNS,
    FLIGHT_COLUMNS,
    FLIGHT_RECORDS,
    LAKE_ORDERS,
    ORDER_COLUMNS,
    LANDED_ORDERS,
)
from pipewright.session import new_run_dir
from pipewright.sources.catalog import declare_table
from pipewright.sources.lake import latest_version, path_exists, read_buckets, upsert_buckets
from pipewright.sources.tables import read_table, stream_table
from pipewright.streaming.runner import epoch_path, run_available

#: Names one landed run that is complete.
RUN_MANIFEST = StructType([StructField("run_dir", StringType())])
MESSAGE = StructType([StructField("key", StringType()), StructField("value", StringType())])


def _result(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """What a stream has written to ``path``; no rows if its input was empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# --- publishing ----------------------------------------------------------------------------


def publish(stream: DataFrame, key: str, sink: str, checkpoint: str) -> None:
    """Publish each row as a keyed JSON message to a message folder (append, exactly once)."""
    run_available(FL.messages(stream, key).writeStream.format("json").outputMode("append"), checkpoint, sink)


def read_messages(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(MESSAGE).json(sink).select("key", "value")


def stream_messages(spark: SparkSession, sink: str) -> DataFrame:
    return spark.readStream.schema(MESSAGE).json(sink)


# --- flight ingest -------------------------------------------------------------------------


def flight_ingest(spark: SparkSession, flights: DataFrame, root: str) -> DataFrame:
    """Publish flight rows keyed by flight_id, then land the message stream in a 13-column text table.

    Nothing is parsed, trimmed or deduplicated: the landed table equals the
    input as a multiset, also across a stop and restart.
    """
    publish(flights, "flight_id", f"{root}/flight_stream", f"{root}/_checkpoints/publish")
    landed = stream_messages(spark, f"{root}/flight_stream").select(
        F.from_json("value", FLIGHT_RECORDS).alias("m")
    ).select(*[F.col(f"m.{c}").alias(c) for c in FLIGHT_COLUMNS])
    run_available(landed.writeStream.format("parquet").outputMode("append"), f"{root}/_checkpoints/land", f"{root}/flights")
    return spark.read.schema(FLIGHT_RECORDS).parquet(f"{root}/flights")


def flight_latest_state(spark: SparkSession, flights: DataFrame, root: str) -> DataFrame:
    """Keep each flight's latest record as rows arrive; the table is updated by key per micro-batch.

    The streaming aggregation keeps the best record per flight in the state
    store; each micro-batch's changed flights are upserted into the key
    buckets they belong to, as the version numbered by the micro-batch, so a
    replay rewrites the same version from the same predecessors.
    """
    latest = flights.groupBy("flight_id").agg(
        F.max_by(F.struct(*FLIGHT_COLUMNS), FL.recency()).alias("r")
    ).select(*[F.col(f"r.{c}").alias(c) for c in FLIGHT_COLUMNS])
    table = f"{root}/flights_current"

    def write(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            upsert_buckets(batch, table, FLIGHT_RECORDS, "flight_id", version=epoch + 1)
        finally:
            batch.unpersist()

    run_available(latest.writeStream.outputMode("update").foreachBatch(write), f"{root}/_checkpoints/latest")
    return read_buckets(spark, table, FLIGHT_RECORDS)


# --- delivery batches ----------------------------------------------------------------------


def consume_deliveries(spark: SparkSession, deliveries: DataFrame, root: str) -> DataFrame:
    """Decoded click records the consumer can process, landed with a checkpoint."""
    good = D.consumable_clicks(D.decode_records(D.records(deliveries).drop("_present")))
    out = f"{root}/clicks"
    run_available(good.writeStream.format("parquet").outputMode("append"), f"{root}/_checkpoints/consume", out)
    fields = ["batch_id bigint", "sequence_number string", *(f"{c} string" for c in CLICK_COLUMNS)]
    return _result(spark, out, ", ".join(fields))


def stream_folder(spark: SparkSession, folder: str, schema=None, max_files: int | None = 1) -> DataFrame:
    """A Parquet file stream over ``folder`` (delivery batches by default), oldest files first."""
    from pipewright.schemas import CLICK_DELIVERIES

    reader = spark.readStream.schema(schema or CLICK_DELIVERIES).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def offer_stream(
    spark: SparkSession, deliveries: DataFrame, store_path: str, root: str
) -> tuple[DataStreamWriter, dict[str, str]]:
    """Act on each micro-batch of a stream of delivery batches.

    Per micro-batch: quarantine error records, count processed and error
    records per delivery batch, and publish offers keyed by user_id.  The
    history store is read again for every micro-batch, so history loaded
    while the stream runs is seen by later clicks.  Outputs are written per
    micro-batch id with overwrite: a replay after a crash neither loses nor
    repeats offers.  Returns the stream, not yet started, and its output folders.
    """
    paths = {
        "offers": f"{root}/offers", "messages": f"{root}/offer_stream",
        "rejects": f"{root}/quarantine", "counts": f"{root}/consumer_counts",
    }
    decoded = D.decode_records(D.records(deliveries, keep_empty=True))

    def write(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            current_store = C.read_history_store(spark, store_path)
            real = batch.where(F.col("_present"))
            offers = D.stream_offers(real, current_store)
            offers.write.mode("overwrite").parquet(epoch_path(paths["offers"], epoch))
            D.offer_messages(offers).write.mode("overwrite").json(epoch_path(paths["messages"], epoch))
            D.stream_rejects(real).write.mode("overwrite").parquet(epoch_path(paths["rejects"], epoch))
            D.count_outcomes(batch).write.mode("overwrite").parquet(epoch_path(paths["counts"], epoch))
        finally:
            batch.unpersist()

    return decoded.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoints/offers"), paths


def offers_from_stream(spark: SparkSession, deliveries: DataFrame, store_path: str, root: str) -> dict[str, str]:
    """Run ``offer_stream`` over the deliveries that are there now; returns the output folders."""
    writer, paths = offer_stream(spark, deliveries, store_path, root)
    run_available(writer, f"{root}/_checkpoints/offers")
    return paths


def discount_offers_stream(spark: SparkSession, deliveries: DataFrame, history: DataFrame, root: str) -> dict[str, str]:
    """The discount offer job: load the purchase history store first, then stream the offers."""
    store_path = f"{root}/history_store"
    C.write_history_store(history, store_path).write.mode("overwrite").parquet(f"{root}/history_rejects")
    return {**offers_from_stream(spark, deliveries, store_path, root), "store": store_path}


def dedup_deliveries(spark: SparkSession, deliveries: DataFrame, root: str) -> DataFrame:
    """Drop re-delivered records: one row per sequence_number, from the smallest batch holding it.

    The streaming aggregation keeps the earliest (batch_id, data) per
    sequence number in the state store, which survives restarts; each
    micro-batch writes the keys it changed.  The table is the earliest entry
    per key over those writes, so the result does not depend on arrival order.
    """
    recs = D.records(deliveries).select("sequence_number", "batch_id", "data")
    earliest = recs.groupBy("sequence_number").agg(F.min(F.struct("batch_id", "data")).alias("e"))
    updates = f"{root}/updates"

    def write(batch: DataFrame, epoch: int) -> None:
        batch.select("sequence_number", "e.batch_id", "e.data").write.mode("overwrite").parquet(
            epoch_path(updates, epoch)
        )

    run_available(earliest.writeStream.outputMode("update").foreachBatch(write), f"{root}/_checkpoints/dedup")
    rows = _result(spark, updates, "sequence_number string, batch_id bigint, data string")
    return rows.groupBy("sequence_number").agg(F.min(F.struct("batch_id", "data")).alias("e")).select(
        "sequence_number", "e.batch_id", "e.data"
    )


# --- clicks --------------------------------------------------------------------------------


def _updated_result(spark: SparkSession, agg: DataFrame, root: str, name: str) -> str:
    """Run an update-mode aggregation, writing each micro-batch's changed rows by epoch."""
    out = f"{root}/{name}"

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(epoch_path(out, epoch))

    run_available(agg.writeStream.outputMode("update").foreachBatch(write), f"{root}/_checkpoints/{name}")
    return out


def product_clicks_windowed(spark: SparkSession, clicks: DataFrame, root: str) -> DataFrame:
    """Hourly product click counts over event time; no click is dropped for lateness."""
    pc = C.product_clicks(clicks).select("product_id", click_time("created_at").alias("ts")).where(
        F.col("ts").isNotNull()
    )
    agg = pc.groupBy(F.window("ts", "1 hour").alias("w"), "product_id").agg(F.count(F.lit(1)).alias("clicks"))
    out = _updated_result(spark, agg.select(F.col("w.start").alias("window_start"), "product_id", "clicks"), root, "hourly")
    # Counts only grow, so the latest value of a key is its largest.
    counts = _result(spark, out, "window_start timestamp, product_id string, clicks bigint")
    return counts.groupBy("window_start", "product_id").agg(F.max("clicks").alias("clicks"))


def session_activity(spark: SparkSession, clicks: DataFrame, root: str, gap: str = "30 minutes") -> DataFrame:
    """Activity sessions per session id, split by gaps longer than ``gap``."""
    timed = clicks.select(
        "session_id", "user_id", "event_type", click_time("created_at").alias("ts")
    ).where(F.col("ts").isNotNull())
    agg = timed.groupBy("session_id", F.session_window("ts", gap).alias("sw")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("event_type") == F.lit("product")).alias("product_views"),
        F.collect_set("user_id").alias("user_set"),
    )
    out = f"{root}/sessions"

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    run_available(agg.writeStream.outputMode("complete").foreachBatch(write), f"{root}/_checkpoints/sessions")
    sessions = _result(spark, out, "session_id string, session_start timestamp, session_end timestamp, clicks bigint, "
                                   "product_views bigint, user_set array<string>")
    return sessions.select(
        "session_id", "session_start", "session_end", "clicks", "product_views",
        F.size("user_set").cast("long").alias("users"),
    )


# --- landed order runs ---------------------------------------------------------------------


def announce_run(spark: SparkSession, run_dir: str, manifests: str) -> None:
    """Tell the merge stream that all files of the run in ``run_dir`` are there."""
    spark.createDataFrame([(run_dir,)], RUN_MANIFEST).coalesce(1).write.mode("append").json(manifests)


def merge_landing_stream(spark: SparkSession, manifests: str, lake: DataFrame, root: str) -> DataFrame:
    """Merge landed order runs into the lake table as they are announced, one run per micro-batch.

    The stream follows the manifests written by ``announce_run``, one small
    file per run, and reads the whole run folder that each names.  However
    many files a run has, it is merged in one piece.

    The lake table is kept in key buckets, with the base lake as version 0.
    Micro-batch ``n`` writes the buckets its run touches as version ``n + 1``,
    built from the versions before, so a replayed micro-batch rewrites the
    same result.  Rejected rows go to a quarantine folder per micro-batch.
    """
    table = f"{root}/lake"
    quarantine = f"{root}/quarantine"
    if latest_version(spark, table) is None:
        upsert_buckets(lake.select(*ORDER_COLUMNS), table, LAKE_ORDERS, "order_id", version=0)
    runs = spark.readStream.schema(RUN_MANIFEST).option("maxFilesPerTrigger", "1").json(manifests)

    def write(batch: DataFrame, epoch: int) -> None:
        run_dirs = [r.run_dir for r in batch.collect()]  # one small row per run
        accepted, rejected = accept_run(spark.read.schema(LANDED_ORDERS).json(run_dirs))
        rejected.write.mode("overwrite").parquet(epoch_path(quarantine, epoch))
        accepted.persist()
        try:
            upsert_buckets(accepted, table, LAKE_ORDERS, "order_id", version=epoch + 1)
        finally:
            accepted.unpersist()

    run_available(runs.writeStream.foreachBatch(write), f"{root}/_checkpoints/merge")
    return read_buckets(spark, table, LAKE_ORDERS)


# --- runners over a folder of raw tables -------------------------------------------------


def run_job_flight_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    read_table(spark, tables_dir, "flight_records")  # a missing input raises before anything starts
    root = new_run_dir(spark, "flight_ingest")
    declare_table(spark, "pipewright_feed.flights", FLIGHT_RECORDS, f"{root}/flights")
    return flight_ingest(spark, stream_table(spark, tables_dir, "flight_records"), root)


def run_flight_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_latest_state(spark, stream_table(spark, tables_dir, "flight_records"), new_run_dir(spark, "flight_state"))


def run_stream_consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consume_deliveries(spark, stream_table(spark, tables_dir, "click_deliveries"), new_run_dir(spark, "consume"))


def _offer_job(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    return discount_offers_stream(
        spark, stream_table(spark, tables_dir, "click_deliveries"),
        read_table(spark, tables_dir, "purchase_history"), new_run_dir(spark, "discount_offers"),
    )


def run_job_discount_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _offer_job(spark, tables_dir)
    return spark.read.parquet(paths["offers"]).select("user_id", "product_id", "discount")


def run_stream_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _offer_job(spark, tables_dir)
    return read_messages(spark, paths["messages"])


def run_click_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_deliveries(spark, stream_table(spark, tables_dir, "click_deliveries"), new_run_dir(spark, "dedup"))


def run_product_clicks_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_clicks_windowed(spark, stream_table(spark, tables_dir, "click_events"), new_run_dir(spark, "hourly_clicks"))


def run_session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_activity(spark, stream_table(spark, tables_dir, "click_events"), new_run_dir(spark, "sessions"))
