"""Extracts from a relational source over JDBC.

A full extract reads every row and column, split into ``num_partitions``
range reads on a numeric column.  An incremental extract is the same read
plus a comparison with a literal, which Spark sends to the database as part
of the query's WHERE clause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipewright.plans.order_sync import incremental_extract


def full_extract(
    spark: SparkSession, url: str, table: str, properties: dict[str, str],
    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table; with a partition column, as parallel range reads."""
    reader = spark.read.option("preferTimestampNTZ", "true")
    if partition_column:
        return reader.jdbc(
            url, table, column=partition_column, lowerBound=lower, upperBound=upper,
            numPartitions=num_partitions, properties=properties,
        )
    return reader.jdbc(url, table, properties=properties)


def changed_rows(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], column: str, since: str, **split,
) -> DataFrame:
    """Rows whose ``column`` is at or after ``since``; the predicate runs in the database."""
    return incremental_extract(full_extract(spark, url, table, properties, **split), column, since)
