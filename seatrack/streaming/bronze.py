"""Bronze landing as a restartable stream: every log record lands once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seatrack.functions.clock import utc_date
from seatrack.operators.bronze import to_bronze
from seatrack.sources.sinks import append_table


def land_bronze_stream(
    log_stream: DataFrame,
    bronze_path: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every log record to bronze as raw text with its log coordinates.

    The checkpoint records which offsets (or files) were landed, so a restart
    resumes after them and no offset lands twice. Frames published twice have two
    offsets and land twice; silver removes those copies.
    """
    landed = to_bronze(log_stream).withColumn("log_date", utc_date("kafka_timestamp"))
    return append_table(
        landed,
        bronze_path,
        checkpoint,
        fmt=fmt,
        available_now=available_now,
        processing_time=processing_time,
        partition_by=["log_date"],
    )
