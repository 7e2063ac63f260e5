"""Landing and keying frames: feed -> keyed log records -> bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.functions.frames import frame_key, header_value, parse_frame
from seatrack.functions.geo import DEFAULT_SUBSCRIPTION, in_any_box, parse_boxes
from seatrack.schemas import FRAME_BOX_SCHEMA

DEFAULT_MESSAGE_TYPES = ("PositionReport", "ShipStaticData")
INGEST_HEADER = "ingest_ts"


def subscribe(
    frames: DataFrame,
    boxes: str | tuple = DEFAULT_SUBSCRIPTION,
    message_types=DEFAULT_MESSAGE_TYPES,
    raw_col: str = "raw_frame",
) -> DataFrame:
    """Keep feed frames of the listed message types whose reported position
    (``MetaData.latitude`` / ``longitude``) lies inside any box, edges inclusive.

    ``boxes`` is parsed and validated first, so a bad list fails before any row is
    read. Kept rows are returned unchanged, exact repeats included.
    """
    parsed_boxes = parse_boxes(boxes) if isinstance(boxes, str) else tuple(boxes)
    types = list(message_types)
    if not types:
        raise ValueError("at least one message type is needed")
    f = parse_frame(F.col(raw_col), FRAME_BOX_SCHEMA)
    lat = f["MetaData"]["latitude"]
    lon = f["MetaData"]["longitude"]
    keep = F.coalesce(f["MessageType"].isin(*types), F.lit(False)) & in_any_box(lat, lon, parsed_boxes)
    return frames.where(keep)


def keyed_frames(frames: DataFrame, raw_col: str = "raw_frame", received_col: str = "received_at") -> DataFrame:
    """Turn received frames into log records ``(key, value, headers)``.

    The body is kept byte for byte; the key is the frame's MMSI text (NULL when it
    has none), so a keyed log sends each vessel's frames to one partition in order;
    the receive time travels in an ``ingest_ts`` header. No frame is dropped.
    """
    raw = F.col(raw_col)
    return frames.select(
        frame_key(raw).cast("binary").alias("key"),
        raw.cast("binary").alias("value"),
        F.array(
            F.struct(
                F.lit(INGEST_HEADER).alias("key"),
                F.col(received_col).cast("binary").alias("value"),
            )
        ).alias("headers"),
    )


def write_frame_log(
    records: DataFrame,
    target: str = "kafka",
    *,
    path: str | None = None,
    topic: str | None = None,
    options: dict[str, str] | None = None,
    partitions: int | None = None,
) -> None:
    """Publish keyed records to the frame log.

    ``target="kafka"`` writes to ``topic``; the broker partitions by key. For
    ``target="files"`` records are hash-partitioned by key before writing, so each
    vessel's frames land together, as a keyed topic would hold them.
    """
    if target == "kafka":
        writer = records.write.format("kafka")
        if topic:
            writer = writer.option("topic", topic)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if target == "files":
        if not path:
            raise ValueError("a file log needs a path")
        by_key = records.repartition(partitions, "key") if partitions else records.repartition("key")
        by_key.write.mode("append").parquet(path)
        return
    raise ValueError(f"unknown log target {target!r}")


def to_bronze(log: DataFrame, landed_at=None) -> DataFrame:
    """Bronze rows from log records: the body as text, unchanged, with its log
    coordinates, the edge receive time from the ``ingest_ts`` header and the
    landing time. Works on a batch or a streaming log."""
    landed = F.current_timestamp() if landed_at is None else F.lit(landed_at).cast("timestamp")
    return log.select(
        F.col("value").cast("string").alias("raw_payload"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        header_value("headers", INGEST_HEADER).alias("edge_ingest_ts"),
        landed.alias("bronze_ingest_ts"),
    )
