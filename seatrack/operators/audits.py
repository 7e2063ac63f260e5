"""Audits of the frame log and the silver tables: keys, skew and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.functions.clock import hour_bucket, seconds_between
from seatrack.functions.frames import frame_key
from seatrack.functions.ids import mmsi_mid
from seatrack.operators.conform import UNKNOWN_FLAG, parse_frames, position_reports, with_flag

#: Delay from which the positions stream, with its usual watermark, may drop a report.
LATE_S = 7200


def duplicate_groups(df: DataFrame, keys: list[str], count_name: str = "copies") -> DataFrame:
    """Keys held by more than one row, with the number of rows holding each.
    An empty result is the expected answer for a table keyed on ``keys``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("long").alias(count_name))
        .where(F.col(count_name) > 1)
    )


def key_groups(frames: DataFrame, raw_col: str = "raw_frame") -> DataFrame:
    """Frames per log key they would get (the NULL key is one group), repeats
    included -- how a producer batches frames per vessel."""
    return (
        frames.select(frame_key(F.col(raw_col)).alias("key_text"))
        .groupBy("key_text")
        .agg(F.count(F.lit(1)).cast("long").alias("frames"))
    )


def log_key_load(log: DataFrame) -> DataFrame:
    """Records per log key and each key's share of the log, to size partitions and
    spot hot vessels. Counting combines map-side, so a hot key costs one row per
    task; the total is a scalar subquery over the same per-key counts."""
    per_key = (
        log.select(F.col("key").cast("string").alias("key_text"))
        .groupBy("key_text")
        .agg(F.count(F.lit(1)).cast("long").alias("frames"))
    )
    total = per_key.agg(F.sum("frames")).scalar()
    return per_key.select("key_text", "frames", (F.col("frames") / total).alias("share"))


def log_key_mismatches(log: DataFrame) -> DataFrame:
    """Records whose key differs from the MMSI text in their own body; two NULLs
    agree. Empty when the producer keyed every record correctly."""
    checked = log.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("key_text"),
        frame_key(F.col("value").cast("string")).alias("expected_key"),
    )
    return checked.where(~F.col("key_text").eqNullSafe(F.col("expected_key")))


def vessel_flags(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Every distinct non-NULL log key with its MID and flag; ids that are not valid
    ship MMSIs get a NULL MID and 'Unknown'."""
    keys = (
        log.where(F.col("key").isNotNull())
        .select(F.col("key").cast("string").alias("mmsi_text"))
        .distinct()
        .withColumn("mid", mmsi_mid("mmsi_text"))
    )
    flagged = with_flag(keys, registry)
    return flagged.select(
        "mmsi_text", "mid", F.coalesce(F.col("flag_country"), F.lit(UNKNOWN_FLAG)).alias("flag_country")
    )



def feed_delays(bronze: DataFrame, late_s: int = LATE_S) -> DataFrame:
    """How many seconds position reports took to reach the log, per UTC hour of arrival.

    The median is exact. ``late_frames`` counts delays of ``late_s`` or more, and
    ``future_frames`` reports dated after their arrival, a sign of a wrong clock. Reports
    without a readable time are left out; the quality gate plays no part.
    """
    reports = position_reports(parse_frames(bronze)).where(F.col("event_time").isNotNull())
    delays = reports.select(
        hour_bucket("kafka_timestamp").alias("hour"), seconds_between("event_time", "kafka_timestamp").alias("delay")
    )
    return delays.groupBy("hour").agg(
        F.count("*").alias("frames"),
        F.median("delay").alias("median_delay"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") >= late_s).alias("late_frames"),
        F.count_if(F.col("delay") < 0).alias("future_frames"),
    )
