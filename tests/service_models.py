"""Plain-Python models of the services, used as brute-force checks of the Spark jobs.

Each model handles one request or record at a time, the way the services do,
so the Spark results can be compared row by row.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

FIELDS = ["transaction_id", "user_id", "creation_date", "product_id", "num_items", "transaction_status"]


def unwrap(payload: str):
    try:
        outer = json.loads(payload)
    except ValueError:
        return payload, False
    if isinstance(outer, dict) and isinstance(outer.get("body"), str):
        return outer["body"], True
    return payload, False


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return json.dumps(v)


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def run_transactions(requests):
    """requests: iterable of (request_id, route, payload).  Returns ({id: (status, body)}, store)."""
    store = {}
    out = {}
    for rid, route, payload in sorted(requests):
        inner, _ = unwrap(payload)
        try:
            obj = json.loads(inner)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            out[rid] = (400, None)
            continue
        if route == "write":
            missing = next((f for f in FIELDS if f not in obj), None)
            if missing:
                out[rid] = (400, f"Missing required input: '{missing}'")
                continue
            key = _text(obj["transaction_id"])
            n = _number(obj["num_items"])
            if key in (None, "") or n is None:
                out[rid] = (500, None)
                continue
            store[key] = {
                "transaction_id": key, "user_id": _text(obj["user_id"]),
                "creation_date": _text(obj["creation_date"]), "product_id": _text(obj["product_id"]),
                "num_items": n, "transaction_status": _text(obj["transaction_status"]),
            }
            out[rid] = (200, "Transaction added to the database!")
        else:
            if "transaction_id" not in obj:
                out[rid] = (400, None)
                continue
            key = _text(obj["transaction_id"])
            if key in store:
                out[rid] = (200, dict(store[key]))
            else:
                out[rid] = (404, f"Transaction with transaction_id {key} not found")
    return out, store


_B64 = re.compile(r"^[A-Za-z0-9+/]*={0,2}$")
_PRODUCT = re.compile(r"/product/(\d+)")


def decode_record(data):
    """(error, obj) for one delivered record, by the consumer's rules."""
    if data is None or not _B64.match(data) or len(data) % 4:
        return "base64", None
    try:
        raw = base64.b64decode(data, validate=True)
    except (binascii.Error, ValueError):
        return "base64", None
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, obj


def consume(data):
    """(reason, offer_candidate) where the candidate is (user_id text, product_id) or None."""
    error, obj = decode_record(data)
    if error:
        return error, None
    user = obj.get("user_id")
    if user and obj.get("event_type") == "product":
        uri = obj.get("uri", "")
        if uri is None:
            return "null_uri", None
        m = _PRODUCT.search(uri) if isinstance(uri, str) else None
        if m:
            return None, (_text(user), m.group(1))
    return None, None
