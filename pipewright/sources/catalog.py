"""Typed tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pipewright.schemas import ECOM_ORDERS, FLIGHT_RECORDS, FORUM_POSTS
from pipewright.session import new_run_dir
from pipewright.sources.tables import read_table


def declare_table(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Declare ``namespace.table`` empty at the new folder ``path``, replacing any table of that name."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rpartition('.')[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def column_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column: its place, type, the table's row count and how many values are not null."""
    counts = table.agg(F.count(F.lit(1)).alias("row_count"), *[
        F.count(F.col(f.name)).alias(f"filled_{i}") for i, f in enumerate(table.schema)])
    columns = [
        F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col("row_count"), F.col(f"filled_{i}").alias("filled"))
        for i, f in enumerate(table.schema)
    ]
    return counts.select(F.inline(F.array(*columns)))


def run_declare_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare and load the typed orders, posts and flights tables and report what each column holds."""
    reports = []
    for name, source, schema in (
        ("orders", "ecom_orders", ECOM_ORDERS), ("posts", "forum_posts", FORUM_POSTS), ("flights", "flight_records", FLIGHT_RECORDS),
    ):
        table = f"pipewright_typed.{name}"
        declare_table(spark, table, schema, new_run_dir(spark, "typed", name))
        read_table(spark, tables_dir, source).write.insertInto(table)
        reports.append(column_report(spark.table(table), name))
    return reports[0].union(reports[1]).union(reports[2])
