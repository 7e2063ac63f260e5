"""How many vessels a region sees: over any period, and in unusual hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrack.functions.clock import hour_bucket
from seatrack.functions.geo import DEFAULT_REGIONS, OPEN_WATER, region_of

WEEK_H = 168


def hourly_vessels(positions: DataFrame, regions=DEFAULT_REGIONS) -> DataFrame:
    """One part per region and hour: a sketch of the vessels seen there.

    Sketches can be merged, so distinct vessels over any longer period come from the parts
    alone. A part takes a few kilobytes at most, however many reports it stands for.
    """
    region = region_of("latitude", "longitude", regions).alias("region")
    return positions.groupBy(region, hour_bucket("event_time").alias("hour")).agg(F.hll_sketch_agg("mmsi").alias("vessels"))


def period_traffic(parts: DataFrame) -> DataFrame:
    """Distinct vessels per region and UTC day, week and month, from hourly parts.

    The standard error is below 2%; small counts are almost always exact.
    """
    starts = [F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour").alias("period_start")) for p in ("day", "week", "month")]
    periods = parts.select("region", "vessels", F.inline(F.array(*starts))).groupBy("period", "period_start", "region")
    return periods.agg(F.hll_sketch_estimate(F.hll_union_agg("vessels")).cast("double").alias("vessels"))


def unusual_traffic_hours(positions: DataFrame, start: dt.datetime, weeks: int = 4, regions=DEFAULT_REGIONS) -> DataFrame:
    """Vessels per region and hour, against the same hour of the week in the other weeks.

    Covers every hour of ``weeks`` (an even number) from ``start`` (UTC). ``expected`` is the
    median of the other weeks. An hour is unusual if it is more than three standard
    deviations of a random count away.
    """
    begin = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    hours = positions.sparkSession.range(weeks * WEEK_H).select(
        F.timestamp_seconds(F.col("id") * 3600 + begin).alias("hour"),
        (F.col("id") % WEEK_H).alias("of_week"),
        F.floor(F.col("id") / WEEK_H).alias("week"),
        F.explode(F.array(*[F.lit(r.name) for r in regions])).alias("region"),
    )
    inside = F.unix_seconds("event_time").between(begin, begin + weeks * WEEK_H * 3600 - 1)
    placed = positions.where(inside).select(
        "mmsi", hour_bucket("event_time").alias("hour"), region_of("latitude", "longitude", regions).alias("region")
    )
    seen = placed.where(F.col("region") != OPEN_WATER).groupBy("hour", "region").agg(F.count_distinct("mmsi").alias("vessels"))
    counts = hours.join(seen, ["hour", "region"], "left").fillna(0, subset=["vessels"])
    every = F.collect_list(F.struct("week", "vessels")).over(Window.partitionBy("region", "of_week"))
    others = F.transform(F.filter(every, lambda x: x["week"] != F.col("week")), lambda x: x["vessels"])
    expected = F.array_sort(others)[(weeks - 1) // 2]
    off = F.col("vessels") - F.col("expected")
    return counts.withColumn("expected", expected).select(
        "hour", "region", "vessels", "expected", (off * off > 9 * F.greatest("expected", F.lit(1))).alias("unusual")
    )
