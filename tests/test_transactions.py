import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pipewright.plans import transactions as T
from pipewright.sources.tables import read_table
from service_models import run_transactions, unwrap


@pytest.fixture(scope="module")
def requests(spark, tables_dir):
    return read_table(spark, tables_dir, "txn_requests")


@pytest.fixture(scope="module")
def model(requests):
    rows = [(r.request_id, r.route, r.payload) for r in requests.collect()]
    return run_transactions(rows)


def test_every_request_answered_like_the_service(requests, model):
    expected, _ = model
    got = {r.request_id: (r.status_code, r.body) for r in T.answer_requests(requests).collect()}
    assert set(got) == set(expected)
    for rid, (status, body) in expected.items():
        g_status, g_body = got[rid]
        assert g_status == status, rid
        if body is not None:
            assert json.loads(g_body) == body, rid
    codes = {s for s, _ in expected.values()}
    assert {200, 400, 404, 500} <= codes


def test_store_is_last_valid_write_per_key(requests, model):
    _, store = model
    got = {r.transaction_id: r.asDict() for r in T.transactions_table(requests).collect()}
    assert got == store


def test_json_bodies_parse_back_with_float_counts(requests, model):
    _, store = model
    for r in T.json_bodies(T.transactions_table(requests)).collect():
        body = json.loads(r.body)
        assert body == store[r.transaction_id]
        assert set(body) == set(T.TXN_FIELDS)
        if body["num_items"] is not None:
            assert "." in json.dumps(body["num_items"])


def test_odd_requests(spark):
    # Made-up requests covering wrapped, malformed, null and numeric keys.
    rows = [
        (1, "write", json.dumps({"transaction_id": "a", "user_id": None, "creation_date": "d",
                                 "product_id": "p", "num_items": 3, "transaction_status": "Done", "x": 1})),
        (2, "write", json.dumps({"body": json.dumps({"transaction_id": 7, "user_id": "u", "creation_date": "d",
                                                     "product_id": "p", "num_items": "2", "transaction_status": "s"})})),
        (3, "write", json.dumps({"transaction_id": "b", "user_id": "u", "creation_date": "d",
                                 "num_items": 1, "transaction_status": "s"})),
        (4, "write", json.dumps({"body": "{not json"})),
        (5, "read", json.dumps({"transaction_id": 7})),
        (6, "read", json.dumps({"transaction_id": "zz"})),
        (7, "write", json.dumps({"transaction_id": "", "user_id": "u", "creation_date": "d",
                                 "product_id": "p", "num_items": 1, "transaction_status": "s"})),
        (8, "write", json.dumps({"transaction_id": "c", "user_id": "u", "creation_date": "d",
                                 "product_id": "p", "num_items": "many", "transaction_status": "s"})),
        (9, "read", json.dumps({"other": 1})),
        (10, "read", json.dumps({"transaction_id": "a"})),
        (0, "read", json.dumps({"transaction_id": "a"})),
    ]
    df = spark.createDataFrame(
        [(i, route, p) for i, route, p in rows], "request_id bigint, route string, payload string"
    ).withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    got = {r.request_id: (r.status_code, r.body) for r in T.answer_requests(df).collect()}
    expected, _ = run_transactions(rows)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}
    assert json.loads(got[3][1]) == "Missing required input: 'product_id'"
    assert json.loads(got[5][1])["num_items"] == 2.0
    assert json.loads(got[10][1])["user_id"] is None
    assert got[0][0] == 404


def test_as_of_reads_across_request_blocks(requests, model):
    # Small blocks exercise the carry of earlier blocks' last writes.
    expected, _ = model
    got = {r.request_id: r.status_code for r in T.answer_requests(requests, block=7).collect()}
    assert got == {k: v[0] for k, v in expected.items()}


def test_lookups_and_daily_counts_follow_the_store(spark, tables_dir, requests, model):
    _, store = model
    wanted = {}
    for r in requests.where("route = 'read'").collect():
        try:
            payload = json.loads(unwrap(r.payload)[0])
        except ValueError:
            continue
        if isinstance(payload, dict) and "transaction_id" in payload:
            key = payload["transaction_id"]
            key = key if key is None or isinstance(key, str) else json.dumps(key)
            item = store.get(key, {})
            wanted[r.request_id] = (key, key in store, item.get("transaction_status"), item.get("num_items"))
    assert {r.request_id: tuple(r)[1:] for r in T.run_keyed_lookup(spark, tables_dir).collect()} == wanted

    days = Counter((i["creation_date"], i["transaction_status"]) for i in store.values())
    items = Counter()
    for i in store.values():
        items[i["creation_date"], i["transaction_status"]] += i["num_items"]
    got = {(r.creation_date, r.transaction_status): (r.transactions, r["items"]) for r in T.run_daily_transactions_by_status(spark, tables_dir).collect()}
    assert got == {k: (n, items[k]) for k, n in days.items()}


def test_status_changes_across_request_blocks(requests):
    whole, blocks = ({tuple(r)[:3] for r in T.status_changes(requests, block).collect()} for block in (1 << 20, 7))
    assert whole and whole == blocks
