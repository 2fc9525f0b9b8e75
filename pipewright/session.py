"""Session construction and the shared work folder.

Jobs that land files, keep table versions or run streams need a folder that
every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never guessed.  Only
a local-mode session without that setting gets a private temporary folder, so
tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "pipewright",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    UTC session time zone, adaptive query execution with partition coalescing
    and skew-join splitting, Arrow transfer for the few pandas steps, and no
    web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for landings, table versions and stream checkpoints.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  A local-mode session without one gets a fresh temporary folder,
    which is then recorded as the session's checkpoint folder.  A cluster
    session without one is an error: a machine-local folder would not be
    visible to the executors.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="pipewright-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder path under the work root for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return "/".join([work_root(spark), *parts, f"{stamp}-{uuid.uuid4().hex[:10]}"])
