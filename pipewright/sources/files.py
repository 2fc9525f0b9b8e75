"""File sources and sinks: Parquet results, CSV in and out, JSON landings.

Every sink replaces its output (``overwrite``) and refuses to write into a
folder that the plan being written reads from: Spark would delete the input
before reading it and leave an empty folder behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

from pipewright.functions.times import SECONDS_FORMAT
from pipewright.session import new_run_dir


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def _scanned_roots(df: DataFrame) -> list[str]:
    """The paths that the plan's file scans were given, however many files lie below them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = [leaves.apply(i) for i in range(leaves.size())]
    roots = []
    for leaf in relations:
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(i).toString() for i in range(paths.size())]
    return roots


def refuse_self_overwrite(df: DataFrame, path: str) -> None:
    """Raise if ``path`` is, contains or lies inside a folder the plan reads."""
    spark = df.sparkSession
    target = _qualified(spark, path)
    for src in _scanned_roots(df):
        src = _qualified(spark, src)
        if src == target or src.startswith(target + "/") or target.startswith(src + "/"):
            raise ValueError(f"refusing to overwrite {path}: the plan reads {src}")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result as Parquet, replacing any earlier output at ``path``."""
    refuse_self_overwrite(df, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write CSV (no header by default), replacing earlier output; null is an empty field."""
    refuse_self_overwrite(df, path)
    (
        df.write.mode("overwrite").option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_positional(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headerless CSV by column position with declared types; empty fields are null."""
    return spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV keeping every field as text; an empty field is '' and never null.

    RFC 4180 quoting: double quotes, doubled inner quotes, line breaks inside
    quoted fields.
    """
    df = (
        spark.read.option("header", "true").option("inferSchema", "false")
        .option("multiLine", "true").option("quote", '"').option("escape", '"')
        .option("encoding", "UTF-8").csv(path)
    )
    return df.na.fill("")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV and infer column types (costs one extra pass over the files)."""
    return (
        spark.read.option("header", "true").option("inferSchema", "true")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path)
    )


def bulk_load_csv(
    spark: SparkSession, path: str, schema: StructType, null_value: str = "\\N",
    escape: str = '"', timestamp_format: str = SECONDS_FORMAT,
) -> tuple[DataFrame, DataFrame]:
    """Load a quoted CSV export by column position into a declared schema.

    Header skipped; comma separator; double quotes with doubled inner quotes
    (``escape``); line breaks inside quoted fields kept; ``null_value`` marks
    a null.  Returns (rows, rejects): a record that does not fit the schema is
    returned in ``rejects`` with its raw text instead of being silently
    nulled.  The file is parsed once, into a table that both parts read.
    """
    corrupt = "_corrupt_record"
    with_corrupt = StructType(schema.fields + [StructField(corrupt, StringType())])
    df = (
        spark.read.schema(with_corrupt)
        .option("header", "true").option("multiLine", "true")
        .option("quote", '"').option("escape", escape).option("nullValue", null_value)
        .option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt)
        .csv(path)
    )
    parsed = new_run_dir(spark, "bulk_load")
    df.write.parquet(parsed)
    df = spark.read.schema(with_corrupt).parquet(parsed)
    rows = df.where(F.col(corrupt).isNull()).drop(corrupt)
    rejects = df.where(F.col(corrupt).isNotNull()).select(F.col(corrupt).alias("record"))
    return rows, rejects


def times_as_text(df: DataFrame, fmt: str = SECONDS_FORMAT) -> DataFrame:
    """Replace every timestamp column by its text in ``fmt`` (whole seconds by default)."""
    from pipewright.functions.times import seconds_text

    return df.withColumns({
        f.name: seconds_text(f.name) if fmt == SECONDS_FORMAT else F.date_format(f.name, fmt)
        for f in df.schema.fields
        if isinstance(f.dataType, (TimestampType, TimestampNTZType))
    })


def land_json(df: DataFrame, path: str, fmt: str = SECONDS_FORMAT) -> None:
    """Land a table as JSON Lines files at ``path`` (one folder per run).

    Times become whole-second text; null members are written explicitly;
    writing the same run again replaces it.
    """
    refuse_self_overwrite(df, path)
    (
        times_as_text(df, fmt).write.mode("overwrite")
        .option("ignoreNullFields", "false").json(path)
    )


def read_landing(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Read landed JSON (files or folders) with a declared schema.

    Both JSON Lines and a one-line JSON array of objects give one row per
    object; a file holding ``[]`` adds no rows and does not change the schema.
    """
    return spark.read.schema(schema).json(path)
