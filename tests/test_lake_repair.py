"""The lake repair against its DuckDB statement, and what it reads and writes when little differs."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir, duckdb_rows, same_rows, spark_rows
from pipewright.jobs import lake_repair
from pipewright.plans.order_sync import sync_reconcile
from pipewright.sources.lake import latest_version, upsert_buckets
from pipewright.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, tables):
    df = lake_repair.run_job_lake_repair(spark, data_dir(tables))
    columns, expected = duckdb_rows(data_dir(tables), lake_repair.JOB_LAKE_REPAIR_SQL)
    assert df.columns == columns and expected
    ok, message = same_rows(spark_rows(df), expected)
    assert ok, message


def test_repair_is_stable_reports_and_reads_only_differing_ranges(spark, tables_dir, tmp_path):
    source = read_table(spark, tables_dir, "ecom_orders")
    upsert_buckets(read_table(spark, tables_dir, "lake_orders").withColumn("deleted", F.lit(False)), f"{tmp_path}/lake",
                   lake_repair.REPAIRED_ORDERS, "order_id", version=1)
    repaired = lake_repair.repair_lake(spark, source, str(tmp_path))
    left = sync_reconcile(source, repaired.where("NOT deleted"))
    assert left.count() == 0
    report = {r.kind: r.orders for r in spark.read.parquet(f"{tmp_path}/report/v000002").collect()}
    assert report["deleted"] == repaired.where("deleted").count() and set(report) == {"inserted", "replaced", "deleted"}
    lake_repair.repair_lake(spark, source, str(tmp_path))
    assert latest_version(spark, f"{tmp_path}/lake") == 2

    gone = source.agg(F.min("order_id")).first()[0]
    changed = source.where(F.col("order_id") != gone).withColumn("shipped_at", F.when(F.col("order_id") != gone + 5000, F.col("shipped_at")))
    ranges = lake_repair.differing_ranges(lake_repair.landed_orders(changed), repaired.where("NOT deleted"), 100)
    assert ranges.count() <= 2
    again = lake_repair.repair_lake(spark, changed, str(tmp_path))
    assert again.where("deleted").count() == report["deleted"] + 1
    assert len(list((tmp_path / "lake" / "v000003").glob("_bucket=*"))) <= 2
    lake_repair.repair_lake(spark, source, str(tmp_path))
    assert sorted(map(str, lake_repair.read_buckets(spark, f"{tmp_path}/lake", lake_repair.REPAIRED_ORDERS).collect())) == sorted(map(str, repaired.collect()))
