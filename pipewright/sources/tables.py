"""Reading the raw tables from a folder of ``<name>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipewright.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    A missing path raises here, at plan time, so a job fails before it writes
    anything.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one raw table, a single file or a folder of part files, as a file stream.

    A file stream wants a folder or a pattern; a pattern that only matches the
    table's own path serves both layouts.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(tables_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
