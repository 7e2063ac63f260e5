"""Spells within a track: over-speed episodes, stays, and voyages between regions.

A spell is a run of consecutive reports that belong together. One vessel may hold a
large share of all reports, so :func:`runs` finds runs within (vessel, day) windows
first. Only those that touch the start or end of a day then meet in one window a vessel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatrack.functions.clock import seconds_between, time_bucket
from seatrack.functions.geo import DEFAULT_REGIONS, OPEN_WATER, bbox_diagonal_nm, region_of
from seatrack.operators.fleet import OVERSPEED_HIGH, OVERSPEED_LOW
from seatrack.operators.tankers import (
    DEFAULT_MAX_AVG_SOG,
    DEFAULT_MIN_POINTS,
    DEFAULT_MIN_SPAN_S,
    DEFAULT_RADIUS_NM,
    label_tankers,
)
from seatrack.operators.tracks import DEFAULT_BUCKET_S, DEFAULT_THRESHOLD_S, with_previous

MOORED, AT_ANCHOR = 5, 1
NOT_AVAILABLE_SOG = 102.3


def runs(
    reports: DataFrame,
    member: Column,
    linked: Callable[[Column, Column], Column],
    fields: list[str],
    sums: dict[str, Column],
    maxima: dict[str, Column],
    bucket_seconds: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Longest series of consecutive ``member`` reports of a vessel, one row each.

    ``linked(before, after)`` says whether two neighbouring members belong to the same
    run; both are structs of ``event_time`` and ``fields``. Returns ``mmsi``, the structs
    ``first`` and ``last``, and a total or maximum over the run for each entry of
    ``sums`` and ``maxima``. (mmsi, event_time) must not repeat.
    """
    day = Window.partitionBy("mmsi", "day").orderBy("report")
    rows = reports.where("mmsi is not null and event_time is not null").select(
        "mmsi",
        time_bucket("event_time", bucket_seconds).alias("day"),
        F.struct("event_time", *fields).alias("report"),
        F.coalesce(member, F.lit(False)).alias("member"),
        *[value.alias(name) for name, value in {**sums, **maxima}.items()],
    )
    rows = rows.withColumns({
        "before": F.lag("report").over(day),
        "was_member": F.lag("member").over(day),
        "edge": F.lag("member").over(day).isNull() | F.lead("member").over(day).isNull(),
    })
    # Reports that are no members form pieces too: they keep the members around them apart.
    same = (F.col("was_member") == F.col("member")) & (~F.col("member") | linked(F.col("before"), F.col("report")))
    rows = rows.withColumn("new", F.when(same, 0).otherwise(1)).withColumn("piece", F.sum("new").over(day))
    totals = [F.sum(name).alias(name) for name in sums] + [F.max(name).alias(name) for name in maxima]
    pieces = (
        rows.groupBy("mmsi", "day", "piece", "member")
        .agg(F.min("report").alias("first"), F.max("report").alias("last"), F.bool_or("edge").alias("edge"), *totals)
        .where("member or edge")
        .withColumn("inner_day", F.when(~F.col("edge"), F.col("day")))
    )
    track = Window.partitionBy("mmsi", "inner_day").orderBy("first")
    pieces = pieces.withColumns({
        "before": F.lag("last").over(track),
        "was_member": F.lag("member").over(track),
        "other_day": F.lag("day").over(track) != F.col("day"),
    })
    goes_on = F.col("other_day") & F.col("was_member") & F.col("member") & linked(F.col("before"), F.col("first"))
    pieces = pieces.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("new").over(track))
    return (
        pieces.where("member")
        .groupBy("mmsi", "inner_day", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *totals)
        .drop("inner_day", "run")
    )


def overspeed_episodes(
    positions: DataFrame,
    low: float = OVERSPEED_LOW,
    high: float = OVERSPEED_HIGH,
    silence_s: int = DEFAULT_THRESHOLD_S,
    bucket_seconds: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Spells in which a vessel kept reporting a speed above ``low`` and at most ``high``.

    Any other report ends the spell, and so does a silence of more than ``silence_s``
    seconds. ``unavailable`` counts the reports whose speed is the code for "not available".
    """
    sog = F.col("sog")
    spells = runs(
        positions,
        (sog > low) & (sog <= high),
        lambda before, after: seconds_between(before["event_time"], after["event_time"]) <= silence_s,
        [],
        {"reports": F.lit(1), "unavailable": F.when(sog == NOT_AVAILABLE_SOG, 1).otherwise(0)},
        {"peak_sog": sog},
        bucket_seconds,
    )
    return spells.select(
        "mmsi",
        F.col("first.event_time").alias("episode_start"),
        F.col("last.event_time").alias("episode_end"),
        "reports",
        "peak_sog",
        "unavailable",
    )


def vessel_stays(
    positions: DataFrame,
    static: DataFrame,
    max_sog: float = DEFAULT_MAX_AVG_SOG,
    max_step_nm: float = DEFAULT_RADIUS_NM,
    min_span_s: int = DEFAULT_MIN_SPAN_S,
    min_reports: int = DEFAULT_MIN_POINTS,
    regions=DEFAULT_REGIONS,
    bucket_seconds: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Spells in which a vessel lay still: port calls, waits at anchor, and loitering.

    Reports without a speed are passed over, and silences do not end a stay. A stay is a
    port call if the vessel ever said it was moored, else a wait if it said it was at anchor.
    """

    def near(before: Column, after: Column) -> Column:
        sides = [f(before[c], after[c]) for c in ("latitude", "longitude") for f in (F.least, F.greatest)]
        return bbox_diagonal_nm(*sides) <= max_step_nm

    status = lambda code: F.coalesce(F.col("nav_status") == code, F.lit(False))
    stays = runs(
        positions.where(F.col("sog").isNotNull() & ~F.isnan("sog")),
        F.col("sog") <= max_sog,
        near,
        ["latitude", "longitude"],
        {"reports": F.lit(1)},
        {"moored": status(MOORED), "anchored": status(AT_ANCHOR)},
        bucket_seconds,
    )
    long_enough = seconds_between("first.event_time", "last.event_time") >= min_span_s
    stays = stays.where(long_enough & (F.col("reports") >= min_reports)).select(
        "mmsi",
        F.col("first.event_time").alias("stay_start"),
        F.col("last.event_time").alias("stay_end"),
        "reports",
        "first.latitude",
        "first.longitude",
        F.when(F.col("moored"), "port call").when(F.col("anchored"), "anchored").otherwise("loitering").alias("kind"),
        region_of("first.latitude", "first.longitude", regions).alias("region"),
    )
    return label_tankers(stays, static)


def region_voyages(
    positions: DataFrame,
    static: DataFrame,
    regions=DEFAULT_REGIONS,
    bucket_seconds: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Voyages from one watched region to another, from the last report in the one to the
    first in the other. Reports in open water are passed over, so a vessel that leaves a
    region and returns to it made no voyage."""
    placed = positions.select("mmsi", "event_time", region_of("latitude", "longitude", regions).alias("region"))
    steps = with_previous(placed.where(F.col("region") != OPEN_WATER), carry=("region",), bucket_seconds=bucket_seconds)
    voyages = steps.where(F.col("region") != F.col("prev_region")).select(
        "mmsi",
        F.col("prev_region").alias("from_region"),
        F.col("region").alias("to_region"),
        F.col("prev_time").alias("departed"),
        F.col("event_time").alias("arrived"),
        seconds_between("prev_time", "event_time").alias("travel_seconds"),
    )
    return label_tankers(voyages, static)
