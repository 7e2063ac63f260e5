"""The frame log as a stream: a Kafka-compatible topic, or files laid out in its schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatrack.schemas import LOG_SCHEMA


def read_frames(
    spark: SparkSession,
    source: str = "kafka",
    *,
    path: str | None = None,
    file_glob: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream of log records ``(key, value, topic, partition, offset, timestamp, headers)``.

    ``source="kafka"`` reads one topic from its earliest retained offset with headers
    and tolerates offsets that expired from the log (``failOnDataLoss=false``).
    ``options`` carries the broker address, topic and any SASL settings, e.g.
    ``{"kafka.bootstrap.servers": ..., "subscribe": "ais-frames"}``.

    ``source="files"`` reads records already written in the log schema from the
    file or folder ``path`` (optionally only files matching ``file_glob``), which is how a
    log exported to storage, or a test, replays frames.
    """
    options = dict(options or {})
    if source == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
            .option("includeHeaders", "true")
        )
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    if source == "files":
        if not path:
            raise ValueError("a file log needs a path")
        reader = spark.readStream.schema(LOG_SCHEMA).format(fmt)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        for k, v in options.items():
            reader = reader.option(k, v)
        path = path.rstrip("/")
        return reader.load(f"{path[:-1]}[{path[-1]}]")  # Spark streams a single file only from a pattern
    raise ValueError(f"unknown log source {source!r}")


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Rows appended to a stored table since the consuming query's last checkpoint."""
    reader = spark.readStream.schema(schema).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)
