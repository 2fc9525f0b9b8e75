"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import string
from pathlib import Path

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.session import new_run_dir


#: Lets Spark delete a query's shuffle files when the query ends, not when the driver next collects garbage.
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work root and read it back.

    Later steps start from the written table, so they neither repeat the work
    above it nor depend on executors that may be lost.  What was shuffled to
    make it is deleted once it is written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "llm", name)
    before = spark.conf.get(_RELEASE_SHUFFLES, "false")
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else (null: empty)."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver found it.

    That serves local sessions and shared folders; elsewhere the package must
    be installed on the executors or sent with ``--py-files``.
    """
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in known:
        environment["PYTHONPATH"] = os.pathsep.join([*filter(None, known), root])


def prepare_workers(spark: SparkSession) -> None:
    """``share_package``, and texts reach Python workers in small batches unless the session sets its own limit.

    A batch is held several times over, by Spark and by the worker, and workers
    that go on to the next step keep much of that memory.
    """
    share_package(spark)
    if _BATCH_LIMIT not in spark.conf.getAll:
        spark.conf.set(_BATCH_LIMIT, BATCH_BYTES)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table."""
    share_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``labels`` table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def text_mark(text: Column) -> Column:
    """A hash of the text that tells apart rows sharing a ``doc_id`` (or having none)."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def pack(texts: pa.Array) -> pa.Array:
    """UTF-8 bytes of each text, compressed: texts that move between executors take a third less room."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    return pa.array((squeeze(t.as_py().encode()) for t in texts), pa.binary())


def unpack(packed: pa.Scalar) -> bytes:
    """The UTF-8 bytes behind one value made by ``pack``."""
    return zstandard.ZstdDecompressor().decompress(packed.as_py())
