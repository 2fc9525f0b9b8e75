"""Edge rules of the jobs on small invented rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pipewright.operators import mutations as M
from pipewright.plans import clicks as C
from pipewright.plans import order_sync as O
from pipewright.plans import posts as P
from pipewright.schemas import (
    CLICK_EVENTS, ECOM_ORDERS, EXTRACT_STATE, LAKE_ORDERS, PURCHASE_HISTORY,
)
from pipewright.sources import files, lake

T = dt.datetime


def _orders(spark, rows):
    return spark.createDataFrame(rows, ECOM_ORDERS)


def test_prefix_classes(spark):
    posts = spark.createDataFrame(
        [(i, t) for i, t in enumerate(["python", "pythonic", "Python", "java|python", None, " python"])],
        "id bigint, tags string")
    got = [r.post_type for r in P.classify_posts(posts).orderBy("id").collect()]
    assert got == ["python", "python", "others", "others", "others", "others"]


def test_running_views_restart_each_year_without_filling(spark):
    rows = [(1, T(2023, 1, 5), 10), (2, T(2023, 3, 5), 5), (3, T(2024, 1, 5), 7)]
    posts = spark.createDataFrame(
        [(i, "python", c, v) for i, c, v in rows], "id bigint, tags string, creation_date timestamp_ntz, view_count int")
    got = [(r.creation_year, r.creation_month, r.running_total_views)
           for r in P.running_views(P.monthly_views(posts)).orderBy("creation_year", "creation_month").collect()]
    assert got == [(2023, 1, 10), (2023, 3, 15), (2024, 1, 7)]


def test_preview_is_deterministic_under_any_partitioning(spark):
    posts = spark.createDataFrame(
        [(i, ["python", "java"][i % 2], T(2010 + (i // 2) % 4, 1 + i // 8, 1), i) for i in range(24)],
        "id bigint, tags string, creation_date timestamp_ntz, view_count int")
    running = P.running_views(P.monthly_views(posts))
    a = P.views_preview(running).collect()
    b = P.views_preview(running.repartition(7)).collect()
    assert a == b and len(a) == 10


def test_bookmark_is_inclusive_and_truncated(spark):
    t0 = T(2024, 6, 1, 10, 0, 0, 200000)
    orders = _orders(spark, [
        (1, 1, "x", t0, None, None, 1, t0),
        (2, 1, "x", t0, None, None, 1, T(2024, 6, 1, 10, 0, 0, 900000)),
        (3, 1, "x", t0, None, None, 1, None),
    ])
    state = spark.createDataFrame([], EXTRACT_STATE)
    new_state = O.bookmark_advance(state, orders, "ecom_orders", "last_updated_ts", "2024-06-02 00:00:00")
    (row,) = new_state.collect()
    assert row.last_extracted_value == "2024-06-01 10:00:00"
    again = O.incremental_extract(orders, "last_updated_ts", row.last_extracted_value)
    assert sorted(r.order_id for r in again.collect()) == [1, 2]
    empty = O.bookmark_advance(new_state, orders.where("false"), "ecom_orders", "last_updated_ts", "x")
    assert empty.collect() == new_state.collect()


def test_incremental_filter_reaches_the_scan(spark, tables_dir):
    df = O.run_incremental_extract(spark, tables_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(last_updated_ts), GreaterThanOrEqual(last_updated_ts" in plan


def test_upsert_replaces_whole_rows_and_rejects_repeated_keys(spark):
    target = spark.createDataFrame(
        [(1, 1, "old", "a", "b", "c", 1, "2024-06-02 00:00:00"), (2, 1, "keep", None, None, None, 1, None)],
        LAKE_ORDERS)
    source = spark.createDataFrame(
        [(1, 1, None, "a", None, None, 2, "2024-01-01 00:00:00"),  # older and with nulls: still wins
         (3, 2, "new", None, None, None, 1, None), (3, 2, "dup", None, None, None, 1, None),
         (None, 2, "nokey", None, None, None, 1, None)], LAKE_ORDERS)
    accepted, rejected = M.split_unique_keys(source, "order_id")
    table = {r.order_id: r for r in M.upsert(target, accepted, "order_id").collect()}
    assert set(table) == {1, 2}
    assert table[1].status is None and table[1].num_of_item == 2
    assert table[2].status == "keep"
    assert sorted(r.reason for r in rejected.collect()) == ["duplicate_key", "duplicate_key", "null_key"]
    again = {r.order_id: r for r in M.upsert(M.upsert(target, accepted, "order_id"), accepted, "order_id").collect()}
    assert again == table


def test_runs_apply_in_order(spark):
    lake_rows = spark.createDataFrame([(1, 1, "a", None, None, None, 1, None)], LAKE_ORDERS)
    runs = spark.createDataFrame(
        [(2, None, 1, 1, "second", None, None, None, 1, None), (1, None, 1, 1, "first", None, None, None, 1, None),
         (1, None, 5, 1, "only", None, None, None, 1, None)],
        "run_id bigint, landed_at timestamp_ntz, order_id bigint, user_id bigint, status string, created_at string, "
        "shipped_at string, delivered_at string, num_of_item bigint, last_updated_ts string")
    table, _ = O.merge_landings(lake_rows, runs)
    assert {r.order_id: r.status for r in table.collect()} == {1: "second", 5: "only"}
    stats = {r.run_id: (r.inserted, r.replaced, r.table_rows) for r in O.replay_stats(lake_rows, runs, O.landing_rows(runs)[0]).collect()}
    assert stats == {1: (1, 1, 2), 2: (0, 1, 2)}


def test_product_ids(spark):
    clicks = spark.createDataFrame(
        [("s", "5", "t", "1.1.1.1", "c", "st", u, "product") for u in
         ["/a/product/007x/product/9", "/product/none", "", "/product/١٢?x=1"]], CLICK_EVENTS)
    got = [r.product_id for r in C.with_product_id(clicks).collect()]
    assert got == ["007", None, None, "١٢"]


def test_eligibility_thresholds_and_repeat_offers(spark):
    history = spark.createDataFrame(
        [("1", 3, 3, 1), ("2", 3, 2, 2), ("3", 2, 3, 3), ("4", 3, 3, 4), ("4", None, 9, 5)], PURCHASE_HISTORY)
    store = C.history_store(history)
    assert sorted(r.user_id for r in C.eligible_users(store).collect()) == ["1", "4"]
    clicks = spark.createDataFrame(
        [("s", u, "t", "1.1.1.1", "c", "st", "/product/1", "product") for u in ["1", "1", "2", "", "9"]]
        + [("s", "1", "t", "1.1.1.1", "c", "st", "/product/1", "Product")], CLICK_EVENTS)
    offers = C.discount_offers(clicks, store).collect()
    assert [(r.user_id, r.product_id, r.discount) for r in offers] == [("1", "1", "20%")] * 2


def test_conditional_update_tests_the_old_row(spark):
    t = T(2024, 1, 1)
    orders = _orders(spark, [(1, 1, "Shipped", t, t, None, 1, t), (2, 1, "shipped", t, t, None, 1, t),
                             (3, 1, None, t, t, None, 1, t)])
    now = F.lit("2024-06-30 12:00:00").cast("timestamp_ntz")
    out = {r.order_id: r for r in M.conditional_update(
        orders, F.col("status") == "Shipped",
        {"status": F.lit("Complete"), "delivered_at": now, "last_updated_ts": now}).collect()}
    assert out[1].status == "Complete" and out[1].delivered_at == T(2024, 6, 30, 12)
    assert out[2].status == "shipped" and out[2].delivered_at is None
    assert out[3].status is None


def test_constraint_check_keeps_first_row(spark):
    rows = spark.createDataFrame([("a", 1, 1, 2), ("a", 2, 2, 1), ("b", None, 1, 3), (" a", 1, 1, 4)], PURCHASE_HISTORY)
    kept, rejects = M.constraint_check(rows, "user_id", ["total_orders", "total_items_purchased"], "line_no")
    assert sorted((r.user_id, r.line_no) for r in kept.collect()) == [(" a", 4), ("a", 1)]
    assert sorted((r.line_no, r.reason) for r in rejects.collect()) == [(2, "duplicate key"), (3, "null")]


def test_lenient_casts(spark):
    from pipewright.functions.casts import to_int, to_wallclock

    df = spark.createDataFrame([("2024-01-02 03:04:05", 3), ("x", 2**40), ("2024-13-01 00:00:00", None)],
                               "t string, n bigint")
    got = df.select(to_wallclock("t").alias("t"), to_int("n").alias("n")).collect()
    assert [tuple(r) for r in got] == [(T(2024, 1, 2, 3, 4, 5), 3), (None, None), (None, None)]


def test_sinks_refuse_to_overwrite_their_input(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    df = spark.read.parquet(path)
    with pytest.raises(ValueError):
        files.write_parquet(df, path)
    assert spark.read.parquet(path).count() == 3


def test_landing_keeps_nulls_and_whole_seconds(spark, tmp_path):
    df = spark.createDataFrame([(1, T(2024, 1, 1, 12, 0, 0, 900000), None)], "id bigint, t timestamp_ntz, p double")
    path = str(tmp_path / "run=1")
    files.land_json(df, path)
    files.land_json(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"p":null' in text and "2024-01-01 12:00:00" in text and ".9" not in text
    assert files.read_landing(spark, path, "id bigint, t string, p double").count() == 1


def test_versions_ignore_uncommitted_writes(spark, tmp_path):
    root = str(tmp_path / "tbl")
    assert lake.write_version(spark.range(2), root) == 1
    os.makedirs(os.path.join(root, "v000002"))  # a crashed write: no _SUCCESS marker
    assert lake.versions(spark, root) == [1]
    assert lake.write_version(spark.range(5), root) == 2
    assert lake.read_version(spark, root, "id bigint").count() == 5
