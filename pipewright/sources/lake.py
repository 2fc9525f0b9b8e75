"""Versioned table folders.

Parquet has no row-level update, so a mutation writes its whole result as a
new version folder ``v000001``, ``v000002``, ... under the table root and
never touches the version it read.  A version counts only once Spark's
``_SUCCESS`` marker is present, so a crashed write is invisible and the next
attempt simply writes the same version again.

Large tables that take many small upserts are kept in key buckets: a version
then holds only the buckets it changed, and the table is the newest copy of
each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pipewright.operators.mutations import upsert

_PREFIX = "v"
_BUCKET = "_bucket"
#: Key buckets of a bucketed table; a table keeps the number it was created with.
BUCKETS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:06d}"


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions of the table at ``root``, ascending."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[1:]))
    return sorted(found)


def landed_runs(spark: SparkSession, landing: str) -> list[str]:
    """Complete run folders below ``landing``, in name order."""
    fs, root = _fs(spark, landing)
    if not fs.exists(root):
        return []
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    runs = [s.getPath() for s in fs.listStatus(root) if s.isDirectory()]
    return sorted(str(p) for p in runs if fs.exists(marker(p, "_SUCCESS")))


def latest_version(spark: SparkSession, root: str) -> int | None:
    found = versions(spark, root)
    return found[-1] if found else None


def read_version(spark: SparkSession, root: str, schema: StructType | str, version: int | None = None) -> DataFrame:
    """Read a version (the latest by default) with the declared schema."""
    if version is None:
        version = latest_version(spark, root)
        if version is None:
            raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.schema(schema).parquet(version_path(root, version))


def write_version(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as a version of the table at ``root`` and return its number.

    Without ``version`` the next number after the latest committed one is
    used.  Rewriting an existing version number replaces it, which makes a
    replayed step idempotent.
    """
    spark = df.sparkSession
    if version is None:
        current = latest_version(spark, root)
        version = 1 if current is None else current + 1
    target = version_path(root, version)
    from pipewright.sources.files import refuse_self_overwrite

    refuse_self_overwrite(df, target)
    df.write.mode("overwrite").parquet(target)
    return version


def next_version_path(spark: SparkSession, root: str) -> str:
    """Where the version after the latest complete one belongs."""
    return version_path(root, (latest_version(spark, root) or 0) + 1)


def _newest_buckets(spark: SparkSession, root: str, before: int | None, wanted: set[int]) -> dict[int, str]:
    """Folder of the newest copy of each wanted bucket, among versions below ``before``."""
    found: dict[int, str] = {}
    for version in reversed(versions(spark, root)):
        if wanted <= found.keys():
            break
        if before is None or version < before:
            fs, folder = _fs(spark, version_path(root, version))
            for status in fs.listStatus(folder):
                name = status.getPath().getName()
                if name.startswith(f"{_BUCKET}="):
                    found.setdefault(int(name.partition("=")[2]), status.getPath().toString())
    return found


def read_buckets(
    spark: SparkSession, root: str, schema: StructType | str, before: int | None = None, only: list[int] | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """A bucketed table (or only some of its buckets), as it stood before a version if one is given."""
    wanted = set(range(buckets) if only is None else only)
    found = _newest_buckets(spark, root, before, wanted)
    paths = [path for bucket, path in sorted(found.items()) if bucket in wanted]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    """The bucket that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def touched_buckets(rows: DataFrame, key: str, buckets: int = BUCKETS) -> list[int]:
    """The buckets that hold the keys of ``rows``, at most ``buckets`` numbers."""
    return [r[0] for r in rows.select(bucket_of(key, buckets)).distinct().collect()]


def write_buckets(rows: DataFrame, root: str, bucket: Column, version: int) -> None:
    """Write whole buckets as a version; buckets without rows keep their older copy."""
    placed = rows.withColumn(_BUCKET, bucket)
    placed.hint("rebalance", F.col(_BUCKET)).write.mode("overwrite").partitionBy(_BUCKET).parquet(version_path(root, version))


def upsert_buckets(
    changes: DataFrame, root: str, schema: StructType | str, key: str, version: int, buckets: int = BUCKETS,
) -> None:
    """Upsert rows, unique on ``key``, into a bucketed table; only buckets that hold such keys are rewritten.

    The result is built from the versions below ``version``, so writing the
    same version again gives the same table.  ``changes`` is read twice.
    """
    touched = touched_buckets(changes, key, buckets)
    if touched:
        current = read_buckets(changes.sparkSession, root, schema, before=version, only=touched)
        write_buckets(upsert(current, changes, key), root, bucket_of(key, buckets), version)
