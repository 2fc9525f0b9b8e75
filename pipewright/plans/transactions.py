"""The transaction API as a batch job over the request log.

Requests arrive in ``request_id`` order.  A request may wrap its JSON under a
string member ``body``.  A write must carry six members (presence only: null
passes); a valid write replaces the stored item of its key whole.  A read is
answered from the store *as of that request*: the latest accepted write to
the key with a smaller ``request_id``.

Status codes follow the service: 400 for a missing member or malformed
JSON, 500 for an item that cannot be stored (null or empty key, a count that
is not a number), 200 on success and 404 for an unknown key.  Bodies are JSON
text (messages are JSON strings, items JSON objects).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewright.functions.json import computed_once, is_object, json_text, member, parse_json, to_json_keep_nulls
from pipewright.functions.times import hours_between
from pipewright.operators.mutations import keyed_put
from pipewright.schemas import TXN_FIELDS
from pipewright.sources.tables import read_table

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
ADDED = "Transaction added to the database!"


def unwrap_requests(requests: DataFrame) -> DataFrame:
    """Add ``inner`` (the text under a string ``body`` member, else the payload) and ``wrapped``."""
    d = computed_once(requests, _outer=parse_json(F.col("payload")))
    body = member(F.col("_outer"), "body")
    wrapped = F.coalesce(is_object(F.col("_outer")) & (F.schema_of_variant(body) == F.lit("STRING")), F.lit(False))
    d = d.withColumn("wrapped", wrapped)
    return d.withColumn(
        "inner", F.when(F.col("wrapped"), F.try_variant_get(F.col("_outer"), "$.body", "string")).otherwise(F.col("payload"))
    ).drop("_outer")


def _first_missing(keys: Column, fields: list[str]) -> Column:
    return F.coalesce(*[F.when(~F.array_contains(keys, F.lit(f)), F.lit(f)) for f in fields])


def validate_writes(unwrapped: DataFrame) -> DataFrame:
    """Write requests with malformed, missing_field (first absent member) and valid."""
    d = computed_once(unwrapped, body_v=parse_json(F.col("inner")), _keys=F.json_object_keys("inner"))
    d = d.withColumn("malformed", ~is_object(F.col("body_v")))
    d = d.withColumn(
        "missing_field",
        F.when(~F.col("malformed"), _first_missing(F.col("_keys"), TXN_FIELDS)),
    )
    return d.withColumn("valid", ~F.col("malformed") & F.col("missing_field").isNull())


def _num_items(v: Column) -> Column:
    """A JSON number, or text holding a number, as double; anything else null."""
    kind = F.schema_of_variant(v)
    as_number = F.try_variant_get(v, "$", "double")
    text = F.try_variant_get(v, "$", "string")
    as_text = F.when(text.rlike(_NUMBER), text.try_cast("double"))  # a cast alone also takes 3d and 3f
    return F.when(kind == F.lit("STRING"), as_text).when(
        ~F.coalesce(F.is_variant_null(v), F.lit(True)) & ~kind.isin("BOOLEAN") & ~kind.startswith("OBJECT")
        & ~kind.startswith("ARRAY"), as_number
    )


def classify_requests(requests: DataFrame) -> DataFrame:
    """Every request with its outcome and, for writes, the item it stores.

    Columns: request_id, route, status (write: 200/400/500; read: null until
    answered), key, message, item fields.
    """
    d = validate_writes(unwrap_requests(requests))
    v = F.col("body_v")
    d = computed_once(
        d,
        key=F.when(~F.col("malformed"), json_text(member(v, "transaction_id"))),
        _key_present=F.coalesce(F.array_contains(F.col("_keys"), F.lit("transaction_id")), F.lit(False)),
        num_items=F.when(F.col("valid"), _num_items(member(v, "num_items"))),
        **{f: F.when(F.col("valid"), json_text(member(v, f)))
           for f in ("user_id", "creation_date", "product_id", "transaction_status")},
    )
    storable = F.coalesce(F.col("key") != F.lit(""), F.lit(False)) & F.col("num_items").isNotNull()
    write_status = (
        F.when(F.col("malformed") | F.col("missing_field").isNotNull(), F.lit(400))
        .when(~storable, F.lit(500))
        .otherwise(F.lit(200))
    )
    read_status = F.when(F.col("malformed") | ~F.col("_key_present"), F.lit(400))
    return d.withColumn(
        "status", F.when(F.col("route") == F.lit("write"), write_status).otherwise(read_status)
    )


def stored_writes(classified: DataFrame) -> DataFrame:
    """Accepted writes as items: transaction_id, the four text fields, num_items and request_id."""
    return classified.where((F.col("route") == F.lit("write")) & (F.col("status") == F.lit(200))).select(
        F.col("key").alias("transaction_id"), "user_id", "creation_date", "product_id",
        "num_items", "transaction_status", "request_id",
    )


def transactions_table(requests: DataFrame) -> DataFrame:
    """The store after every valid write, the last write to a key winning whole."""
    return keyed_put(stored_writes(classify_requests(requests)), "transaction_id", "request_id").select(*TXN_FIELDS)


def item_json(prefix: str = "") -> Column:
    """The read response body: the six members, num_items as a float, nulls written as null."""
    cols = [F.col(f"{prefix}{f}").alias(f) for f in TXN_FIELDS]
    body = to_json_keep_nulls(F.struct(*cols))
    # Spark writes a whole double as 3.0, the same float form the service returns.
    return body


def keyed_lookup(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Bulk lookup of read requests that name a key against the final store."""
    c = classify_requests(requests)
    reads = c.where((F.col("route") == F.lit("read")) & F.col("status").isNull()).select(
        "request_id", F.col("key").alias("transaction_id")
    )
    s = store.select("transaction_id", "transaction_status", "num_items", F.lit(True).alias("found"))
    return reads.join(s, "transaction_id", "left").select(
        "request_id", "transaction_id", F.coalesce("found", F.lit(False)).alias("found"),
        "transaction_status", "num_items",
    )


def stored_as_of(keyed: DataFrame, block: int) -> DataFrame:
    """For each read, the latest accepted write to its key with a smaller request_id.

    ``keyed`` has key, request_id, route and ``_item`` (the stored item of an
    accepted write, else null).  A single window over the key would put every
    request of a hot key into one task, so the as-of lookup runs in two
    bounded levels: within blocks of ``block`` consecutive request ids, then
    across the blocks of a key, carrying the last item of each earlier block.
    """
    keyed = keyed.withColumn("_block", F.floor(F.col("request_id") / F.lit(block)))
    within = Window.partitionBy("key", "_block").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_in_block", F.last("_item", ignorenulls=True).over(within))
    block_last = keyed.where(F.col("_item").isNotNull()).groupBy("key", "_block").agg(
        F.max_by("_item", "request_id").alias("_block_last")
    )
    read_blocks = keyed.where(F.col("route") == F.lit("read")).select("key", "_block").distinct()
    blocks = read_blocks.join(block_last, ["key", "_block"], "full_outer")
    across = Window.partitionBy("key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.withColumn("_before", F.last("_block_last", ignorenulls=True).over(across)).select(
        "key", "_block", "_before"
    )
    joined = keyed.join(carried, ["key", "_block"], "left")
    stored = F.when(F.col("route") == F.lit("read"), F.coalesce("_in_block", "_before"))
    return joined.withColumn("_stored", stored).drop("_block", "_in_block", "_before")


def answer_requests(requests: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Status and body per request, reads answered from the store as of their arrival."""
    c = classify_requests(requests)
    item = F.when(
        (F.col("route") == F.lit("write")) & (F.col("status") == F.lit(200)),
        F.struct(*[F.col("key").alias("transaction_id"), *[F.col(f) for f in TXN_FIELDS[1:]]]),
    )
    answered = stored_as_of(c.withColumn("_item", item), block)
    message = lambda text: F.to_json(F.array(text)).substr(F.lit(2), F.length(F.to_json(F.array(text))) - 2)
    read_status = F.coalesce(F.col("status"), F.when(F.col("_stored").isNotNull(), F.lit(200)).otherwise(F.lit(404)))
    status = F.when(F.col("route") == F.lit("write"), F.col("status")).otherwise(read_status)
    body = (
        F.when(status == 200, F.when(F.col("route") == F.lit("write"), message(F.lit(ADDED)))
               .otherwise(to_json_keep_nulls(F.col("_stored"))))
        .when((status == 400) & F.col("missing_field").isNotNull(),
              message(F.format_string("Missing required input: '%s'", F.col("missing_field"))))
        .when(status == 400, message(F.lit("Malformed request")))
        .when(status == 404, message(F.format_string("Transaction with transaction_id %s not found", F.col("key"))))
        .when(status == 500, message(F.lit("Error putting item to the store: the item cannot be stored")))
    )
    return answered.select("request_id", status.cast("int").alias("status_code"), body.alias("body"))


def json_bodies(store: DataFrame) -> DataFrame:
    return store.select("transaction_id", item_json().alias("body"))


def daily_transactions_by_status(store: DataFrame) -> DataFrame:
    return store.groupBy("creation_date", "transaction_status").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("num_items").alias("items")
    )


def status_changes(requests: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Steps from each accepted write of a transaction to the next, by status before and after."""
    writes = classify_requests(requests).where("route = 'write' AND status = 200").select(
        "key", "request_id", F.lit("read").alias("route"), "transaction_status", "received_at",  # each write looks up the one before it
        F.struct("transaction_status", "received_at").alias("_item"))
    steps = stored_as_of(writes, block).where("_stored IS NOT NULL").select(
        "key", F.col("_stored.transaction_status").alias("from_status"), F.col("transaction_status").alias("to_status"),
        hours_between("_stored.received_at", "received_at").alias("hours"))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("key").alias("transactions"), F.avg("hours").alias("avg_hours"))


# --- runners over a folder of raw tables -------------------------------------------------


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_requests")


def run_request_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unwrap_requests(_requests(spark, tables_dir)).select("request_id", "route", "inner", "wrapped")


def run_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of write requests; invalid ones are written to a reject folder with the reason."""
    from pipewright.session import new_run_dir
    from pipewright.sources.files import write_parquet

    writes = unwrap_requests(_requests(spark, tables_dir)).where(F.col("route") == F.lit("write"))
    checked = validate_writes(writes).select("request_id", "malformed", "missing_field", "valid")
    write_parquet(checked.where(~F.col("valid")), new_run_dir(spark, "rejects", "txn_writes"))
    return checked


def run_keyed_put(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions_table(_requests(spark, tables_dir))


def run_keyed_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _requests(spark, tables_dir)
    return keyed_lookup(requests, transactions_table(requests))


def run_json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_bodies(transactions_table(_requests(spark, tables_dir)))


def run_daily_transactions_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_transactions_by_status(transactions_table(_requests(spark, tables_dir)))


def run_job_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every request and write the final transactions table, one row per key."""
    from pipewright.session import new_run_dir
    from pipewright.sources.files import write_parquet

    requests = _requests(spark, tables_dir)
    write_parquet(transactions_table(requests).repartition("transaction_id"), new_run_dir(spark, "transactions"))
    return answer_requests(requests)


def run_transaction_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_changes(read_table(spark, tables_dir, "txn_requests"))
