"""Sinks: append-only streamed tables, replaced batch tables and the metrics file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seatrack.session import discard, fresh_folder


def append_table(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Start an append-only stream into ``path`` with its own checkpoint.

    By default it processes what is available and stops (``availableNow``); a rerun
    resumes from the checkpoint and writes nothing twice. Give ``processing_time``
    (e.g. ``"1 minute"``) for an always-on query instead, and ``partition_by`` to lay
    the table out in folders by those columns.
    """
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a table's data and schema with ``df``; rerunning gives the same table.

    The rows are first written below the checkpoint folder, so the old table stays as it
    is while they are computed and if that fails. That copy is deleted at the end.
    """
    copy = fresh_folder(df.sparkSession, "table")
    rows = materialize(df, copy)
    rows.write.format(fmt).mode("overwrite").option("overwriteSchema", "true").save(path)
    discard(df.sparkSession, copy)


def write_metrics(document: DataFrame, path: str) -> None:
    """Write the one-row metrics document as JSON, keeping NULL fields as nulls."""
    (
        document.coalesce(1)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def drain(queries: list[StreamingQuery], timeout_s: float | None = None) -> list[dict]:
    """Wait for each query (started with an ``availableNow`` trigger) to finish.

    Returns the last progress report of each query. If one fails, or is not done after
    ``timeout_s`` seconds, the queries still running are stopped and an error is raised;
    a rerun resumes from their checkpoints.
    """
    try:
        for q in queries:
            if timeout_s is None:
                q.awaitTermination()
            elif not q.awaitTermination(timeout_s):
                raise TimeoutError(f"stream {q.name or q.id} did not finish within {timeout_s} seconds")
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return [q.lastProgress or {} for q in queries]


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as a Parquet table at ``path`` and read it back.

    For results that several parts of one job reuse: each is computed once, and
    readers start from the written table, so the loss of an executor never
    replays the work behind it. ``path`` should lie in the cluster's shared
    checkpoint folder.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
