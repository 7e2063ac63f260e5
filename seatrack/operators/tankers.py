"""Tankers: the tanker set, hourly traffic and floating-storage candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.functions.clock import hour_bucket, seconds_between
from seatrack.functions.geo import DEFAULT_REGIONS, bbox_diagonal_nm, region_of
from seatrack.functions.numbers import as_decimal, ratio_half_up, round_half_up
from seatrack.functions.vessels import is_tanker
from seatrack.schemas import FLOATING_STORAGE_COLUMNS
from seatrack.sources.dimensions import broadcast_if_small

# Floating-storage limits: idle within this box diagonal, for at least this long,
# at or below this mean speed, over at least this many reports.
DEFAULT_RADIUS_NM = 2.0
DEFAULT_MIN_SPAN_S = 3600
DEFAULT_MAX_AVG_SOG = 1.0
DEFAULT_MIN_POINTS = 5
# Tanker sets up to this many vessels are broadcast (8 bytes of id per vessel).
TANKER_BROADCAST_ROWS = 2_000_000


def tanker_set(static: DataFrame) -> DataFrame:
    """``(mmsi, ship_type)``: vessels that ever reported a tanker type (80-89), with
    the highest such code. A later non-tanker report does not remove a vessel. Ids
    are taken as given; NULL ids form one row of their own."""
    return static.where(is_tanker("ship_type")).groupBy("mmsi").agg(F.max("ship_type").alias("ship_type"))


def tanker_ids(static: DataFrame) -> DataFrame:
    """Non-NULL ids of the tanker set, one row each."""
    return tanker_set(static).where(F.col("mmsi").isNotNull()).select("mmsi")


def tanker_lookup(static: DataFrame) -> DataFrame:
    """``(mmsi, _tanker)`` for joining onto large tables: broadcast after a row-count
    check (the set is one row per tanker, bounded by the fleet), so the large side
    is never shuffled for it; a larger set falls back to a shuffle join."""
    return broadcast_if_small(tanker_ids(static).withColumn("_tanker", F.lit(True)), TANKER_BROADCAST_ROWS)


def label_tankers(positions: DataFrame, static: DataFrame) -> DataFrame:
    """Add a never-NULL ``is_tanker`` to every position row (repeats kept).

    The tanker set is broadcast after a size check, so positions keep their
    partitioning and a chatty vessel is not funnelled into one task.
    """
    return positions.join(tanker_lookup(static), "mmsi", "left").withColumn(
        "is_tanker", F.coalesce(F.col("_tanker"), F.lit(False))
    ).drop("_tanker")


def _flow(vessel_hours: DataFrame, static: DataFrame, group: list[str]) -> DataFrame:
    labelled = vessel_hours.join(tanker_lookup(static), "mmsi", "left")
    counts = labelled.groupBy(*group).agg(
        F.count("mmsi").alias("vessels"),
        F.count_if(F.col("_tanker") & F.col("mmsi").isNotNull()).alias("tankers"),
    )
    return counts.select(
        *group,
        F.col("vessels").cast("long"),
        F.col("tankers").cast("long"),
        ratio_half_up(F.col("tankers"), F.greatest(F.col("vessels"), F.lit(1)), 3).alias("tanker_share"),
    )


def hourly_flow(positions: DataFrame, static: DataFrame) -> DataFrame:
    """Per event-time UTC hour: distinct vessels, distinct tankers and the tanker
    share (3 places). Hours without reports are absent.

    Reports are first reduced to distinct (hour, vessel) pairs -- combined map-side,
    so a chatty vessel weighs one row per hour -- and only those are labelled and
    counted, instead of two distinct counts over every report.
    """
    vessel_hours = positions.select("mmsi", hour_bucket("event_time").alias("hour")).distinct()
    return _flow(vessel_hours, static, ["hour"]).select("hour", "vessels", "tankers", "tanker_share")


def regional_hourly_flow(positions: DataFrame, static: DataFrame, regions=DEFAULT_REGIONS) -> DataFrame:
    """Hourly flow per region of each report's own (unrounded) position; open water
    is a region too. One row per (region, hour) with at least one report."""
    vessel_hours = positions.select(
        "mmsi",
        region_of("latitude", "longitude", regions).alias("region"),
        hour_bucket("event_time").alias("hour"),
    ).distinct()
    return _flow(vessel_hours, static, ["region", "hour"]).select(
        "region", "hour", "vessels", "tankers", "tanker_share"
    )


def track_aggregates(positions: DataFrame) -> DataFrame:
    """Unrounded per-(mmsi, flag_country) aggregates of a whole track, one pass."""
    return positions.groupBy("mmsi", "flag_country").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_points"),
        F.min("latitude").alias("_min_lat"),
        F.max("latitude").alias("_max_lat"),
        F.min("longitude").alias("_min_lon"),
        F.max("longitude").alias("_max_lon"),
        F.sum(as_decimal("sog")).alias("_sog_sum"),
        F.count("sog").alias("_sog_n"),
    )


def track_summary(positions: DataFrame) -> DataFrame:
    """Every vessel's whole track: first and last time, points, span in hours
    (2 places), mean speed of known values (2 places, NULL if none), centre
    latitude and box-diagonal spread in nm (3 places). Keeps the unrounded span,
    spread and mean in ``_span_s``, ``_spread`` and ``_avg`` for classification."""
    agg = track_aggregates(positions)
    span_s = seconds_between(F.col("first_seen"), F.col("last_seen"))
    spread = bbox_diagonal_nm(F.col("_min_lat"), F.col("_max_lat"), F.col("_min_lon"), F.col("_max_lon"))
    avg = F.when(F.col("_sog_n") > 0, F.try_divide(as_decimal(F.col("_sog_sum")), as_decimal(F.col("_sog_n"))))
    return agg.select(
        "mmsi",
        "flag_country",
        "first_seen",
        "last_seen",
        ratio_half_up(span_s, F.lit(3600), 2).alias("span_hours"),
        ((F.col("_min_lat") + F.col("_max_lat")) / 2.0).alias("center_lat"),
        round_half_up(spread, 3).alias("spread_nm"),
        F.round(avg, 2).cast("double").alias("avg_sog"),
        F.col("n_points").cast("long"),
        span_s.alias("_span_s"),
        spread.alias("_spread"),
        avg.alias("_avg"),
    )


def classify_floating_storage(
    summary: DataFrame,
    radius_nm: float = DEFAULT_RADIUS_NM,
    min_span_s: int = DEFAULT_MIN_SPAN_S,
    max_avg_sog: float = DEFAULT_MAX_AVG_SOG,
    min_points: int = DEFAULT_MIN_POINTS,
) -> DataFrame:
    """Flag idle tracks: unrounded spread within the radius, span at least the
    minimum, known mean speed at most the maximum, and enough points. Rows are
    flagged, not removed."""
    cond = (
        (F.col("_spread") <= radius_nm)
        & (F.col("_span_s") >= min_span_s)
        & F.col("_avg").isNotNull()
        & (F.col("_avg") <= as_decimal(F.lit(max_avg_sog)))
        & (F.col("n_points") >= min_points)
    )
    return summary.withColumn("is_floating_storage", F.coalesce(cond, F.lit(False)))


def storage_from_summary(
    summary: DataFrame,
    static: DataFrame,
    *,
    radius_nm: float = DEFAULT_RADIUS_NM,
    min_span_s: int = DEFAULT_MIN_SPAN_S,
    max_avg_sog: float = DEFAULT_MAX_AVG_SOG,
    min_points: int = DEFAULT_MIN_POINTS,
    computed_at=None,
) -> DataFrame:
    """Floating-storage rows from an already computed :func:`track_summary`: the
    tankers among its vessels, each flagged when it idled in one place."""
    classified = classify_floating_storage(summary, radius_nm, min_span_s, max_avg_sog, min_points)
    stamp = F.current_timestamp() if computed_at is None else F.lit(computed_at).cast("timestamp")
    return (
        classified.join(tanker_ids(static), "mmsi", "left_semi")
        .withColumn("gold_computed_ts", stamp)
        .select(*FLOATING_STORAGE_COLUMNS)
    )


def floating_storage(
    positions: DataFrame,
    static: DataFrame,
    *,
    radius_nm: float = DEFAULT_RADIUS_NM,
    min_span_s: int = DEFAULT_MIN_SPAN_S,
    max_avg_sog: float = DEFAULT_MAX_AVG_SOG,
    min_points: int = DEFAULT_MIN_POINTS,
    computed_at=None,
) -> DataFrame:
    """One row for every tanker with positions, flagged when it idled in one place.

    Tracks are summarised for all vessels first (partial aggregation shrinks the
    data to one row per vessel per task) and only then restricted to tankers, so
    the large positions table is never joined.
    """
    return storage_from_summary(
        track_summary(positions),
        static,
        radius_nm=radius_nm,
        min_span_s=min_span_s,
        max_avg_sog=max_avg_sog,
        min_points=min_points,
        computed_at=computed_at,
    )
