"""Unwrapping and validating API requests, on made-up requests."""

import json

from pipewright.plans.transactions import classify_requests, unwrap_requests, validate_writes
from pipewright.schemas import TXN_FIELDS, TXN_REQUESTS

ITEM = {"transaction_id": "t1", "user_id": "u", "creation_date": "d", "product_id": "p", "num_items": 2, "transaction_status": "new"}


def requests(spark, *payloads):
    return spark.createDataFrame([(i, None, "write", p) for i, p in enumerate(payloads)], TXN_REQUESTS)


def test_only_a_text_body_is_unwrapped(spark):
    plain, wrapped, other = json.dumps(ITEM), json.dumps({"body": json.dumps(ITEM), "x": 1}), json.dumps({"body": ITEM})
    rows = unwrap_requests(requests(spark, plain, wrapped, other, "{broken")).orderBy("request_id").collect()
    assert [r.wrapped for r in rows] == [False, True, False, False]
    assert [r.inner for r in rows] == [plain, plain, other, "{broken"]


def test_the_first_missing_field_is_named(spark):
    without = [json.dumps({k: v for k, v in ITEM.items() if k not in gone}) for gone in ({TXN_FIELDS[2], TXN_FIELDS[4]}, {TXN_FIELDS[0]}, set())]
    rows = validate_writes(unwrap_requests(requests(spark, *without, "[1]"))).orderBy("request_id").collect()
    assert [r.missing_field for r in rows] == [TXN_FIELDS[2], TXN_FIELDS[0], None, None]
    assert [r.valid for r in rows] == [False, False, True, False]


def test_counts_must_be_numbers(spark):
    counts = [3, 2.5, "4", " 1e2 ", "3d", "many", None, True]
    rows = classify_requests(requests(spark, *(json.dumps(ITEM | {"num_items": n}) for n in counts))).orderBy("request_id").collect()
    assert [r.num_items for r in rows] == [3.0, 2.5, 4.0, 100.0, None, None, None, None]
    assert [r.status for r in rows] == [200] * 4 + [500] * 4
