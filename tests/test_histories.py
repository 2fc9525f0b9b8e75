"""Order histories, credited offers, abandoned carts and bucketed tables."""

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from compare import data_dir, duckdb_rows, same_rows, spark_rows
from pipewright.jobs import batch, order_sync as sync
from pipewright.plans import attribution
from pipewright.plans import order_sync as O
from pipewright.schemas import CLICK_EVENTS, ECOM_ORDERS, LAKE_ORDERS, ORDER_COLUMNS
from pipewright.sources import lake
from pipewright.sources.tables import read_table
from pipewright.streaming import carts


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", [
    (attribution.run_job_offer_attribution, attribution.JOB_OFFER_ATTRIBUTION_SQL),
    (sync.run_job_order_history, O.JOB_ORDER_HISTORY_SQL),
    (sync.run_landing_replay, O.LANDING_REPLAY_SQL),
    (carts.run_job_abandoned_carts, carts.JOB_ABANDONED_CARTS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, tables, run, sql):
    df = run(spark, data_dir(tables))
    columns, expected = duckdb_rows(data_dir(tables), sql)
    assert df.columns == columns and expected
    ok, message = same_rows(spark_rows(df), expected)
    assert ok, message


def test_history_and_change_log_agree_on_every_run(spark, tables_dir):
    base, landings = read_table(spark, tables_dir, "lake_orders"), read_table(spark, tables_dir, "order_landings")
    accepted = O.landing_rows(landings)[0].persist()
    history = O.order_history(base, accepted).persist()
    for run_id in (0, 1, 14, 29):
        held = history.where((F.coalesce("valid_from", F.lit(0)) <= run_id) & (F.coalesce("valid_to", F.lit(99)) > run_id))
        as_of = O.table_as_of(base, accepted, run_id)
        assert Counter(spark_rows(held.select(*ORDER_COLUMNS))) == Counter(spark_rows(as_of.select(*ORDER_COLUMNS)))


def test_an_upsert_leaves_other_buckets_alone(spark, tables_dir, tmp_path):
    table = str(tmp_path / "orders")
    orders = read_table(spark, tables_dir, "lake_orders").select(*ORDER_COLUMNS)
    lake.upsert_buckets(orders, table, LAKE_ORDERS, "order_id", version=1, buckets=8)
    change = spark.createDataFrame(
        [(*orders.orderBy("order_id").first()[:2], "Returned", None, None, None, None, None)], LAKE_ORDERS)
    for _ in range(2):  # writing the version again changes nothing
        lake.upsert_buckets(change, table, LAKE_ORDERS, "order_id", version=2, buckets=8)
        assert len([d for d in os.listdir(f"{table}/v000002") if d.startswith("_bucket=")]) == 1
        now = lake.read_buckets(spark, table, LAKE_ORDERS, buckets=8)
        assert now.count() == orders.count() and now.where("status = 'Returned' AND created_at IS NULL").count() == 1
    before = lake.read_buckets(spark, table, LAKE_ORDERS, before=2, buckets=8)
    assert Counter(spark_rows(before)) == Counter(spark_rows(orders))


def test_a_failed_report_leaves_the_earlier_one(spark, tables_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "report")
    first = batch.daily_sales_job(spark, tables_dir, out)
    rows = spark_rows(first)
    broken = first.withColumn("total_sales", F.raise_error(F.lit("lost")).cast("double"))
    monkeypatch.setattr(batch.S, "daily_sales", lambda *inputs: broken.select(*first.columns))
    with pytest.raises(Exception, match="lost"):
        batch.daily_sales_job(spark, tables_dir, out)
    assert spark_rows(lake.read_version(spark, out, first.schema)) == rows


def test_late_orders_and_clicks_correct_abandoned_carts(spark, tmp_path):
    # made-up clicks and orders, one file per arrival
    def click(session, user, at, event="cart"):
        return (session, user, at, "1.1.1.1", "c", "s", "/cart", event)

    def arrive(rows, schema, name):
        df = spark.createDataFrame([dict(zip(names[name], r)) for r in rows], schema)
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    names = {"clicks": ["session_id", "user_id", "created_at", "ip_address", "city", "state", "uri", "event_type"],
             "orders": ["order_id", "user_id", "created_at"]}
    stream = lambda name, schema: spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / name))
    ts = datetime.fromisoformat

    def run():
        found = carts.abandoned_carts(spark, stream("clicks", CLICK_EVENTS), stream("orders", ECOM_ORDERS), str(tmp_path / "job"))
        return {(r.session_id, r.user_id): (str(r.last_cart_at), r.cart_clicks) for r in found.collect()}

    noon = "2024-05-01 12:00:00 UTC"
    arrive([click("a", "1", noon), click("a", "1", noon), click("b", "2", noon), click("c", "", noon), click("d", "4", "")], CLICK_EVENTS, "clicks")
    arrive([(1, 2, ts("2024-05-02 12:00:00")), (2, 1, ts("2024-05-01 11:59:59")), (3, 1, ts("2024-05-02 12:00:01"))], ECOM_ORDERS, "orders")
    assert run() == {("a", "1"): ("2024-05-01 12:00:00", 1)}
    arrive([(4, 1, ts("2024-05-01 23:00:00"))], ECOM_ORDERS, "orders")
    arrive([click("b", "2", "2024-05-02 12:00:01 UTC"), click("b", "2", noon)], CLICK_EVENTS, "clicks")
    assert run() == {("b", "2"): ("2024-05-02 12:00:01", 2)}
    assert run() == {("b", "2"): ("2024-05-02 12:00:01", 2)}
