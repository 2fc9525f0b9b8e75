"""Running Structured Streaming queries to completion over the data available now.

Every query writes a checkpoint, so a stopped run resumes where it left off:
file sinks commit through their metadata log (exactly once), and
``foreachBatch`` outputs are written per micro-batch id with overwrite, so a
replayed micro-batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` with an ``availableNow`` trigger and wait until the input is consumed."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def epoch_path(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch:09d}"
