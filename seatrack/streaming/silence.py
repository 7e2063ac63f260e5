"""Vessels that are silent now, followed on the frame log as it grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatrack.functions.clock import seconds_between
from seatrack.functions.geo import DEFAULT_REGIONS, region_of
from seatrack.operators.bronze import to_bronze
from seatrack.operators.conform import parse_frames, position_reports, split_quarantine, with_reason_code
from seatrack.operators.tracks import DEFAULT_THRESHOLD_S


def last_reports(log: DataFrame) -> DataFrame:
    """Each vessel's latest valid position report, whatever the order in which reports came.

    Reports dated after they reached the log are set aside. Of several at the same time, the
    one with the highest partition, offset and topic counts. On a stream, the state is one
    row a vessel.
    """
    place = F.struct("kafka_partition", "kafka_offset", "topic")
    frames = to_bronze(log).withColumn("kafka_partition", place)
    valid, _ = split_quarantine(with_reason_code(position_reports(parse_frames(frames))))
    heard = valid.where(F.col("event_time") <= F.col("kafka_timestamp"))
    last = F.max(F.struct("event_time", F.col("kafka_partition").alias("place"), "latitude", "longitude", "sog"))
    return heard.groupBy("mmsi").agg(last.alias("last"))


def silent(last: DataFrame, threshold_s: int = DEFAULT_THRESHOLD_S, regions=DEFAULT_REGIONS) -> DataFrame:
    """The vessels not heard for more than ``threshold_s`` seconds before the latest report of all.

    So an outage of the whole feed raises no alert.
    """
    now = last.agg(F.max("last.event_time").alias("now"))
    since = seconds_between("last.event_time", "now")
    return last.join(F.broadcast(now), since > threshold_s).select(
        "mmsi",
        F.col("last.event_time").alias("last_seen"),
        F.col("last.latitude").alias("last_latitude"),
        F.col("last.longitude").alias("last_longitude"),
        F.col("last.sog").alias("last_sog"),
        region_of("last.latitude", "last.longitude", regions).alias("region"),
        since.alias("silent_seconds"),
    )


def watch_silence(log_stream: DataFrame, path: str, checkpoint: str, threshold_s: int = DEFAULT_THRESHOLD_S) -> StreamingQuery:
    """Keep the alerts after each batch of the log in ``path``, in a folder ``batch=<number>``.

    ``new`` marks the alerts that the batch raised. An alert that is gone was withdrawn, as
    its vessel was heard again. A batch that runs again after a failure replaces its own
    folder, so that no alert is lost or repeated. One row without a vessel ends each batch.
    """

    def alert(last: DataFrame, batch: int) -> None:
        spark = last.sparkSession
        last.persist()
        alerts = silent(last, threshold_s).withColumn("_seen", F.lit(None).cast("timestamp"))
        if batch:
            before = spark.read.parquet(f"{path}/batch={batch - 1}").select("mmsi", F.col("last_seen").alias("_seen"))
            alerts = alerts.drop("_seen").join(before, "mmsi", "left")
        alerts = alerts.withColumn("new", ~F.col("_seen").eqNullSafe(F.col("last_seen"))).drop("_seen")
        end = spark.range(1).select(F.lit(None).cast("long").alias("mmsi"))
        alerts.unionByName(end, allowMissingColumns=True).write.mode("overwrite").parquet(f"{path}/batch={batch}")
        last.unpersist()

    writer = last_reports(log_stream).writeStream.outputMode("complete").foreachBatch(alert)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def alerts_in_force(spark: SparkSession, path: str) -> DataFrame:
    """The alerts after the latest batch that :func:`watch_silence` finished."""
    every = spark.read.parquet(path)
    latest = every.agg(F.max("batch").alias("batch"))
    return every.join(F.broadcast(latest), "batch").where("mmsi is not null").drop("batch")
