"""Tables stored as folders, failures in the middle of a sync, and rejected records."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pipewright.jobs import order_sync as sync
from pipewright.schemas import EXTRACT_STATE, HISTORY_STORE, PURCHASE_HISTORY
from pipewright.sources.catalog import declare_table
from pipewright.sources.files import bulk_load_csv, land_json, write_parquet
from pipewright.sources.lake import read_version
from pipewright.sources.tables import read_table
from pipewright.streaming import jobs as SJ


def rows(df):
    return Counter(tuple(r) for r in df.select(*[F.col(c).cast("string") for c in df.columns]).collect())


@pytest.mark.parametrize("run", [
    SJ.run_job_flight_ingest, SJ.run_flight_latest_state, SJ.run_stream_consume, SJ.run_job_discount_offers,
    SJ.run_stream_offers, SJ.run_click_dedup_stream, SJ.run_product_clicks_windowed, SJ.run_session_activity,
])
def test_streams_read_tables_stored_as_folders(spark, tables_dir, tmp_path_factory, run):
    folder = tmp_path_factory.getbasetemp() / "split-tables"
    if not folder.exists():
        for name in ("flight_records", "click_deliveries", "click_events", "purchase_history"):
            read_table(spark, tables_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    split, whole = rows(run(spark, str(folder))), rows(run(spark, tables_dir))
    assert whole and split == whole


def _seeded(spark, tables_dir, root):
    folders = sync.folders_under(str(root))
    sync.seed(spark, read_table(spark, tables_dir, "extract_state"), folders.state)
    sync.seed_lake(read_table(spark, tables_dir, "lake_orders"), folders)
    return folders


@pytest.mark.parametrize("step", ["create_or_upsert", "advance_bookmark"])
def test_a_failed_sync_loses_no_change(spark, tables_dir, tmp_path, monkeypatch, step):
    source = read_table(spark, tables_dir, "ecom_orders")
    clean = rows(sync.order_sync(spark, source, _seeded(spark, tables_dir, tmp_path / "clean"), sync.RUN_TS))
    folders = _seeded(spark, tables_dir, tmp_path / "failing")
    with monkeypatch.context() as m:
        def fail(*args, **kwargs):
            raise OSError("lost")
        m.setattr(sync, step, fail)
        with pytest.raises(OSError):
            sync.order_sync(spark, source, folders, sync.RUN_TS)
    assert rows(sync.order_sync(spark, source, folders, sync.RUN_TS)) == clean


def test_merging_landed_runs_later_equals_syncing(spark, tables_dir, tmp_path):
    source = read_table(spark, tables_dir, "ecom_orders")
    synced = sync.order_sync(spark, source, _seeded(spark, tables_dir, tmp_path / "sync"), sync.RUN_TS)
    folders = _seeded(spark, tables_dir, tmp_path / "later")
    sync.extract_orders(spark, source, folders, sync.RUN_TS)
    assert rows(sync.merge_landed_runs(spark, folders)) == rows(synced)
    assert rows(sync.merge_landed_runs(spark, folders)) == rows(synced)
    assert read_version(spark, folders.state, EXTRACT_STATE).where("table_name = 'ecom_orders'").count() == 1


def test_a_merge_rewrites_only_touched_buckets_and_each_run_once(spark, tables_dir, tmp_path, monkeypatch):
    folders = _seeded(spark, tables_dir, tmp_path)
    before = rows(sync.read_lake(spark, folders))
    one = read_table(spark, tables_dir, "lake_orders").orderBy("order_id").limit(1)
    old, new = (one.withColumn("status", F.lit(status)) for status in ("Old", "New"))
    for name, run in (("a", old), ("b", new)):
        land_json(run, f"{folders.landing}/run={name}")
    after = rows(sync.merge_landed_runs(spark, folders))
    assert len(set(after) - set(before)) == 1 and len(after) == len(before) and [r for r in after if "New" in r]
    assert len(list((tmp_path / "lake" / "v000002").glob("_bucket=*"))) == 1
    monkeypatch.setattr(sync, "read_landing", None)  # nothing is left to read
    assert rows(sync.merge_landed_runs(spark, folders)) == after


def test_bulk_load_returns_rejects(spark, tmp_path):
    path = tmp_path / "posts.csv"
    path.write_text('user_id,total_orders,total_items_purchased\n"u1","3","4"\n"u2","many","4"\n"u3","5"\n')
    good, bad = bulk_load_csv(spark, str(path), HISTORY_STORE)
    assert [r.user_id for r in good.collect()] == ["u1"]
    assert sorted(r.record for r in bad.collect()) == ['"u2","many","4"', '"u3","5"']


def test_declaring_a_table_replaces_the_old_one(spark, tmp_path):
    declare_table(spark, "trial.things", PURCHASE_HISTORY, str(tmp_path / "old"))
    spark.createDataFrame([("u", 1, 2, 3)], PURCHASE_HISTORY).write.insertInto("trial.things")
    declare_table(spark, "trial.things", HISTORY_STORE, str(tmp_path / "new"))
    assert spark.table("trial.things").columns == HISTORY_STORE.names and spark.table("trial.things").isEmpty()


def test_a_table_is_not_overwritten_by_its_own_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError):
        write_parquet(spark.read.parquet(path), path)
