"""Order sync jobs: extract changed orders, land them, advance the bookmark, merge into the lake.

Effects happen in a fixed order and each step starts only after the previous
one succeeded:

1. read the bookmark for the source table (default when absent);
2. extract rows at or after it, with the filter pushed into the source read;
3. land the batch as JSON in its own run folder (skipped when empty);
4. create the lake table from the batch, or upsert the batch into it, as a
   new version of only those key buckets that the batch touches;
5. advance the bookmark to the maximum found in the *landed* rows.

The bookmark moves last, so a crash anywhere is safe: the rerun reads the old
bookmark, lands the same rows again, and the merge replaces rows whole.
Where extract and merge are separate jobs, the landing folder is the hand-over:
the extract advances the bookmark once its run is landed, and
``merge_landed_runs`` merges every run that it has not merged before, all in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.plans.order_sync import (
    accept_run,
    bookmark_advance,
    incremental_extract,
    landed_orders,
    landing_rows,
    merge_landings,
    order_history,
    replay_stats,
    resolve_bookmark,
    run_conditional_update,
)
from pipewright.operators.mutations import latest_per_key, split_unique_keys, upsert
from pipewright.schemas import EXTRACT_STATE, LAKE_ORDERS, LANDED_ORDERS, ORDER_COLUMNS
from pipewright.session import new_run_dir
from pipewright.sources.files import land_json, read_landing, write_parquet
from pipewright.sources.lake import landed_runs, latest_version, read_buckets, read_version, upsert_buckets, write_version
from pipewright.sources.tables import read_table

MERGED_RUNS = "run_dir string"


@dataclass
class SyncFolders:
    """Where one order sync keeps its state: bookmark versions, landings, merged runs and the lake's key buckets."""

    state: str
    landing: str
    lake: str
    quarantine: str
    merged: str


def folders_under(root: str) -> SyncFolders:
    root = root.rstrip("/")
    return SyncFolders(f"{root}/state", f"{root}/landing", f"{root}/lake", f"{root}/quarantine", f"{root}/merged")


def land_orders(
    spark: SparkSession, source: DataFrame, folders: SyncFolders, run_ts: str,
    table: str = "ecom_orders", run_name: str | None = None,
) -> DataFrame | None:
    """Steps 1-3.  Returns the landed batch read back, or None for an empty batch."""
    state = read_version(spark, folders.state, EXTRACT_STATE)
    column, since = resolve_bookmark(state, table)
    batch = landed_orders(incremental_extract(source, column, since))
    if batch.isEmpty():
        return None
    run_dir = f"{folders.landing}/run={run_name or run_ts.replace(' ', 'T').replace(':', '')}"
    land_json(batch, run_dir)
    return read_landing(spark, run_dir, LANDED_ORDERS)


def advance_bookmark(
    spark: SparkSession, landed: DataFrame, folders: SyncFolders, run_ts: str, table: str = "ecom_orders",
) -> None:
    """Step 5: move the table's bookmark to the newest landed change."""
    state = read_version(spark, folders.state, EXTRACT_STATE)
    column, _ = resolve_bookmark(state, table)
    write_version(bookmark_advance(state, landed, table, column, run_ts), folders.state)


def extract_orders(
    spark: SparkSession, source: DataFrame, folders: SyncFolders, run_ts: str, run_name: str | None = None,
) -> DataFrame | None:
    """Land the changed orders for a later merge job, then advance the bookmark."""
    landed = land_orders(spark, source, folders, run_ts, run_name=run_name)
    if landed is not None:
        advance_bookmark(spark, landed, folders, run_ts)
    return landed


def read_lake(spark: SparkSession, folders: SyncFolders) -> DataFrame:
    """The lake table as it stands."""
    return read_buckets(spark, folders.lake, LAKE_ORDERS)


def merge_landed_runs(spark: SparkSession, folders: SyncFolders) -> DataFrame:
    """Merge all complete runs that were not merged before into the lake table, in one pass.

    Run folders are named by their start time, so their names give the order.
    Of an order in several runs the newest row stays.  The merged runs are
    noted last: after a crash in between they are merged again, which changes
    nothing.
    """
    known = read_version(spark, folders.merged, MERGED_RUNS) if latest_version(spark, folders.merged) else spark.createDataFrame([], MERGED_RUNS)
    found = spark.createDataFrame([(path,) for path in landed_runs(spark, folders.landing)], MERGED_RUNS)
    new = [r.run_dir for r in found.join(known, "run_dir", "left_anti").collect()]  # one short row per new run
    if new:
        run = F.regexp_extract("_metadata.file_path", "/run=([^/]+)/", 1)
        rows = read_landing(spark, new, LANDED_ORDERS).select(run.alias("run"), *ORDER_COLUMNS)
        accepted, rejected = split_unique_keys(rows, "order_id", group="run")
        _upsert(spark, latest_per_key(accepted, "order_id", "run").drop("run"), rejected, folders)
        write_version(found, folders.merged)
    return read_lake(spark, folders)


def _upsert(spark: SparkSession, accepted: DataFrame, rejected: DataFrame, folders: SyncFolders) -> None:
    version = (latest_version(spark, folders.lake) or 0) + 1
    if not rejected.isEmpty():
        write_parquet(rejected, f"{folders.quarantine}/{version - 1:06d}")
    upsert_buckets(accepted, folders.lake, LAKE_ORDERS, "order_id", version)


def create_or_upsert(spark: SparkSession, batch: DataFrame, folders: SyncFolders) -> None:
    """Step 4: the first run creates the lake table, later runs rewrite the buckets of the orders they hold."""
    _upsert(spark, *accept_run(batch.select(*ORDER_COLUMNS)), folders)


def order_sync(spark: SparkSession, source: DataFrame, folders: SyncFolders, run_ts: str) -> DataFrame:
    """One end-to-end sync run.  Returns the lake table's latest version."""
    landed = land_orders(spark, source, folders, run_ts)
    if landed is not None:
        create_or_upsert(spark, landed, folders)
        advance_bookmark(spark, landed, folders, run_ts)
    return read_lake(spark, folders)


def seed_lake(lake: DataFrame, folders: SyncFolders) -> None:
    """Start from an existing copy of the orders."""
    upsert_buckets(lake, folders.lake, LAKE_ORDERS, "order_id", version=1)


def seed(spark: SparkSession, df: DataFrame, root: str) -> None:
    """Write ``df`` as the first version of the versioned table at ``root``."""
    write_version(df, root, version=1)


# --- runners over a folder of raw tables -------------------------------------------------

RUN_TS = "2024-06-30 02:00:00"


def run_job_order_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders = folders_under(new_run_dir(spark, "order_extract"))
    seed(spark, read_table(spark, tables_dir, "extract_state"), folders.state)
    landed = extract_orders(spark, read_table(spark, tables_dir, "ecom_orders"), folders, RUN_TS)
    if landed is None:
        return spark.createDataFrame([], LANDED_ORDERS)
    return landed


def run_job_landed_runs_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract orders twice, with shipped orders completed in between, then merge what both runs landed."""
    folders = folders_under(new_run_dir(spark, "landed_runs_merge"))
    seed(spark, read_table(spark, tables_dir, "extract_state"), folders.state)
    seed_lake(read_table(spark, tables_dir, "lake_orders"), folders)
    extract_orders(spark, read_table(spark, tables_dir, "ecom_orders"), folders, RUN_TS)
    extract_orders(spark, run_conditional_update(spark, tables_dir), folders, "2024-06-30 14:00:00")
    return merge_landed_runs(spark, folders)


def run_job_order_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders = folders_under(new_run_dir(spark, "order_sync"))
    seed(spark, read_table(spark, tables_dir, "extract_state"), folders.state)
    seed_lake(read_table(spark, tables_dir, "lake_orders"), folders)
    return order_sync(spark, read_table(spark, tables_dir, "ecom_orders"), folders, RUN_TS)


def run_bookmark_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advance the stored bookmark over the batch at or after 2024-06-15 and write the new state."""
    state = read_table(spark, tables_dir, "extract_state")
    batch = incremental_extract(read_table(spark, tables_dir, "ecom_orders"), "last_updated_ts", "2024-06-15 00:00:00")
    root = new_run_dir(spark, "extract_state")
    write_version(bookmark_advance(state, batch, "ecom_orders", "last_updated_ts", RUN_TS), root)
    return read_version(spark, root, EXTRACT_STATE)


def run_job_landing_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landed run into the lake copy; rejects go to a quarantine folder."""
    root = new_run_dir(spark, "landing_merge")
    table, rejected = merge_landings(
        read_table(spark, tables_dir, "lake_orders"), read_table(spark, tables_dir, "order_landings")
    )
    write_parquet(rejected, f"{root}/quarantine")
    write_version(table, f"{root}/lake")
    return read_version(spark, f"{root}/lake", LAKE_ORDERS)


def run_job_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of all order states; rejected rows go to a quarantine folder with their reason."""
    root = new_run_dir(spark, "order_history")
    accepted, rejected = landing_rows(read_table(spark, tables_dir, "order_landings"))
    write_parquet(rejected, f"{root}/quarantine")
    write_parquet(order_history(read_table(spark, tables_dir, "lake_orders"), accepted), f"{root}/history")
    return spark.read.parquet(f"{root}/history")


def run_landing_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run replay report; each run's accepted rows are kept as that run's version of the change log."""
    root = new_run_dir(spark, "landing_replay")
    lake = read_table(spark, tables_dir, "lake_orders")
    landings = read_table(spark, tables_dir, "order_landings")
    accepted = landing_rows(landings)[0].select("run_id", *ORDER_COLUMNS)
    write_parquet(accepted, f"{root}/changes", partition_by=["run_id"])
    written = spark.read.schema(accepted.schema).parquet(f"{root}/changes")
    return replay_stats(lake, landings, written)


def run_merge_upsert(spark: SparkSession, tables_dir: str, run_id: int = 15) -> DataFrame:
    root = new_run_dir(spark, "merge_upsert")
    source = read_table(spark, tables_dir, "order_landings").where(F.col("run_id") == run_id)
    accepted, rejected = accept_run(source.select(*ORDER_COLUMNS))
    write_parquet(rejected, f"{root}/quarantine")
    write_version(upsert(read_table(spark, tables_dir, "lake_orders"), accepted, "order_id"), f"{root}/lake")
    return read_version(spark, f"{root}/lake", LAKE_ORDERS)


def run_merge_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "merge_bootstrap")
    folders = folders_under(root)
    landings = read_table(spark, tables_dir, "order_landings")
    for run_id in (1, 2):
        create_or_upsert(spark, landings.where(F.col("run_id") == run_id), folders)
    return read_lake(spark, folders)


def run_json_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pipewright.schemas import ORDER_LINES
    from pyspark.sql.types import StringType, StructField, StructType

    run_dir = new_run_dir(spark, "landing", "order_lines")
    land_json(read_table(spark, tables_dir, "order_lines"), run_dir)
    landed_schema = StructType([
        StructField(f.name, StringType()) if f.name == "created_at" else f for f in ORDER_LINES.fields
    ])
    return read_landing(spark, run_dir, landed_schema)
