"""Repair the lake's copy of the orders, deleted orders and missed changes included.

The incremental sync only sees orders whose change time moves past the
bookmark.  This job compares everything, but moves little: both sides reduce
ranges of order ids to a checksum, and only ranges whose checksums differ are
joined row by row.  The repair then rewrites the key buckets that hold wrong
orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from pipewright.plans.order_sync import LANDED_SOURCE_SQL, landed_orders
from pipewright.schemas import LAKE_ORDERS, ORDER_COLUMNS
from pipewright.session import new_run_dir
from pipewright.sources.files import write_parquet
from pipewright.sources.lake import latest_version, read_buckets, upsert_buckets, version_path
from pipewright.sources.tables import read_table

REPAIRED_ORDERS = StructType([*LAKE_ORDERS.fields]).add("deleted", BooleanType())
#: Orders whose ids differ by less than this share checksums.
RANGE_SIZE = 1024


def range_sums(orders: DataFrame, size: int = RANGE_SIZE) -> DataFrame:
    """``range, n, low, high``: the rows of each range of order ids and two sums over their hashes."""
    row = F.xxhash64(*ORDER_COLUMNS)  # nulls keep a hash as it is, so they are told apart by their places
    gaps = F.xxhash64(F.concat(*[F.col(c).isNull().cast("string") for c in ORDER_COLUMNS]), row)
    part = lambda h: F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF)))  # halves add up without overflow
    return orders.groupBy(F.floor(F.col("order_id") / size).alias("range")).agg(
        F.count(F.lit(1)).alias("n"), part(gaps).alias("low"), part(F.shiftrightunsigned(gaps, 32)).alias("high"))


def differing_ranges(source: DataFrame, lake: DataFrame, size: int = RANGE_SIZE) -> DataFrame:
    """``range`` for every range whose rows are not the same on both sides."""
    both = range_sums(source, size).withColumn("side", F.lit(1)).union(range_sums(lake, size).withColumn("side", F.lit(-1)))
    return both.groupBy("range").agg(*[F.sum(F.col(c) * F.col("side")).alias(c) for c in ("n", "low", "high")]).where(
        "n != 0 OR low != 0 OR high != 0").select("range")


def repairs(source: DataFrame, lake: DataFrame, size: int = RANGE_SIZE) -> DataFrame:
    """Rows to upsert into the lake, each with its ``kind``: inserted, replaced or deleted.

    Orders that only the lake has keep their values and are marked ``deleted``.
    An order marked before that is back at the source counts as inserted.
    """
    source, lake = landed_orders(source), lake.where("NOT deleted").select(*ORDER_COLUMNS)
    ranges = differing_ranges(source, lake, size)
    theirs, ours = (
        side.join(ranges, F.floor(side["order_id"] / size) == ranges["range"], "left_semi").select("order_id", F.struct(*ORDER_COLUMNS).alias(name))
        for side, name in ((source, "theirs"), (lake, "ours")))
    wrong = theirs.join(ours, "order_id", "full").where("NOT theirs <=> ours")
    kind = F.when(F.col("ours").isNull(), "inserted").when(F.col("theirs").isNull(), "deleted").otherwise("replaced")
    return wrong.select(F.coalesce("theirs", "ours").alias("row"), kind.alias("kind")).select(
        "row.*", (F.col("kind") == "deleted").alias("deleted"), "kind")


def repair_lake(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Repair the bucketed table below ``root`` and return it; ``report`` counts what each version changed.

    The changes are written first and then merged, so a run that fails can
    start again, and a run without differences adds no version.
    """
    version = (latest_version(spark, f"{root}/lake") or 0) + 1
    changes = version_path(f"{root}/changes", version)
    write_parquet(repairs(source, read_buckets(spark, f"{root}/lake", REPAIRED_ORDERS)), changes)
    found = spark.read.parquet(changes)
    write_parquet(found.groupBy("kind").agg(F.count(F.lit(1)).alias("orders")), version_path(f"{root}/report", version))
    upsert_buckets(found.drop("kind"), f"{root}/lake", REPAIRED_ORDERS, "order_id", version)
    return read_buckets(spark, f"{root}/lake", REPAIRED_ORDERS)


def run_job_lake_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "lake_repair")
    lake = read_table(spark, tables_dir, "lake_orders").withColumn("deleted", F.lit(False))
    upsert_buckets(lake, f"{root}/lake", REPAIRED_ORDERS, "order_id", version=1)
    return repair_lake(spark, read_table(spark, tables_dir, "ecom_orders"), root)


JOB_LAKE_REPAIR_SQL = f"""
WITH s AS ({LANDED_SOURCE_SQL})
SELECT *, false AS deleted FROM s
UNION ALL BY NAME
SELECT *, true AS deleted FROM lake_orders WHERE order_id NOT IN (SELECT order_id FROM s)
"""
