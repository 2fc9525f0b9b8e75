"""Streaming jobs: restart from a checkpoint without loss or duplication, and equality with batch forms."""

from collections import Counter

from pyspark.sql import functions as F

from pipewright.plans import flights as FL
from pipewright.plans import order_sync as O
from pipewright.schemas import FLIGHT_RECORDS, ORDER_COLUMNS
from pipewright.sources.tables import read_table
from pipewright.streaming import jobs as SJ


def _flight_rows(n, start=0):
    # Made-up flight rows; one repeated exactly.
    rows = [(str(700000 + i), "Air", f"A{i}", "T", "AAA", "BBB", "2024-05-01 10:00:00", "",
             "2024-05-01 12:00:00", "", "", "", f"2024-04-0{1 + i % 9} 00:00:00") for i in range(start, start + n)]
    return rows + rows[:1]


def test_flight_ingest_restart_neither_loses_nor_repeats(spark, tmp_path):
    src = str(tmp_path / "src")
    root = str(tmp_path / "job")
    spark.createDataFrame(_flight_rows(5), FLIGHT_RECORDS).write.parquet(f"{src}/a")
    stream = lambda: spark.readStream.schema(FLIGHT_RECORDS).option("recursiveFileLookup", "true").parquet(src)
    first = SJ.flight_ingest(spark, stream(), root)
    assert first.count() == 6
    again = SJ.flight_ingest(spark, stream(), root)  # restart with nothing new
    assert again.count() == 6
    spark.createDataFrame(_flight_rows(3, start=10), FLIGHT_RECORDS).write.parquet(f"{src}/b")
    final = SJ.flight_ingest(spark, stream(), root)
    expected = Counter(_flight_rows(5) + _flight_rows(3, start=10))
    assert Counter(tuple(r) for r in final.collect()) == expected


def test_latest_flight_state_equals_batch(spark, tables_dir, tmp_path):
    streamed = SJ.flight_latest_state(
        spark, spark.readStream.schema(FLIGHT_RECORDS).option("pathGlobFilter", "flight_records.parquet").parquet(tables_dir),
        str(tmp_path / "state"))
    batch = FL.latest_records(read_table(spark, tables_dir, "flight_records"))
    assert Counter(tuple(r) for r in streamed.collect()) == Counter(tuple(r) for r in batch.collect())


def test_landed_runs_stream_merge_is_idempotent(spark, tables_dir, tmp_path):
    landings = read_table(spark, tables_dir, "order_landings").where(F.col("run_id") <= 4)
    lake = read_table(spark, tables_dir, "lake_orders")
    folder = str(tmp_path / "arrivals")
    landings.repartition(4).write.partitionBy("run_id").json(folder)  # several files a run
    for run_id in range(1, 5):
        SJ.announce_run(spark, f"{folder}/run_id={run_id}", f"{folder}-manifests")
    root = str(tmp_path / "merge")
    out = SJ.merge_landing_stream(spark, f"{folder}-manifests", lake, root)
    expected, _ = O.merge_landings(lake, landings)
    rows = Counter(tuple(r) for r in out.select(*ORDER_COLUMNS).collect())
    assert rows == Counter(tuple(r) for r in expected.collect())
    rerun = SJ.merge_landing_stream(spark, f"{folder}-manifests", lake, root)
    assert Counter(tuple(r) for r in rerun.collect()) == rows


def test_dedup_keeps_the_earliest_batch(spark, tmp_path):
    from pipewright.schemas import CLICK_DELIVERIES

    def rec(seq, data):
        return {"kinesis": {"partition_key": "k", "sequence_number": seq, "data": data}}

    # Made-up delivery batches; batch 3 re-delivers records of batch 1.
    batches = [(3, "s", None, [rec("1", "x1"), rec("3", "c")]), (1, "s", None, [rec("1", "x1"), rec("2", "b")]),
               (2, "s", None, [])]
    src = str(tmp_path / "deliveries")
    spark.createDataFrame(batches, CLICK_DELIVERIES).write.parquet(src)
    out = SJ.dedup_deliveries(spark, SJ.stream_folder(spark, src), str(tmp_path / "dedup"))
    assert sorted(tuple(r) for r in out.collect()) == [("1", 1, "x1"), ("2", 1, "b"), ("3", 3, "c")]
