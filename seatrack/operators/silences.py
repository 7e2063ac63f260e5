"""What vessels may have done while silent: regions in reach, and silences side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.functions.clock import seconds_between, time_bucket
from seatrack.functions.geo import DEFAULT_REGIONS, great_circle_nm, nearest_in_box
from seatrack.operators.encounters import neighbours, with_tankers
from seatrack.operators.fleet import OVERSPEED_LOW
from seatrack.operators.tankers import DEFAULT_RADIUS_NM
from seatrack.operators.tracks import DEFAULT_THRESHOLD_S, report_steps


def silences(positions: DataFrame, threshold_s: int = DEFAULT_THRESHOLD_S) -> DataFrame:
    """Gaps of more than ``threshold_s`` seconds between a vessel's reports, with the
    positions ``last_*`` before and ``next_*`` after each."""
    steps = report_steps(positions, carry=("latitude", "longitude")).where(F.col("gap_seconds") > threshold_s)
    return steps.select(
        "mmsi",
        F.col("prev_time").alias("dark_start"),
        F.col("event_time").alias("dark_end"),
        F.col("prev_latitude").alias("last_latitude"),
        F.col("prev_longitude").alias("last_longitude"),
        F.col("latitude").alias("next_latitude"),
        F.col("longitude").alias("next_longitude"),
    )


def region_reach(
    positions: DataFrame,
    max_knots: float = OVERSPEED_LOW,
    threshold_s: int = DEFAULT_THRESHOLD_S,
    regions=DEFAULT_REGIONS,
) -> DataFrame:
    """The regions that a vessel could have visited during each silence at ``max_knots`` or less.

    ``detour_nm`` leads from the last position to the region and from there to the next
    position, each the shortest way to the region's nearest point.
    """

    def detour(region):
        legs = [(F.col(f"{side}_latitude"), F.col(f"{side}_longitude")) for side in ("last", "next")]
        return sum((great_circle_nm(*at, *nearest_in_box(region.box, *at)) for at in legs), F.lit(0.0))

    ways = F.array(*[F.struct(F.lit(r.name).alias("region"), detour(r).alias("detour_nm")) for r in regions])
    reached = silences(positions, threshold_s).select("mmsi", "dark_start", "dark_end", F.inline(ways))
    knots = F.col("detour_nm") / (seconds_between("dark_start", "dark_end") / 3600)
    return reached.withColumn("needed_knots", knots).where(F.col("needed_knots") <= max_knots)


def vanishing_pairs(
    positions: DataFrame,
    static: DataFrame,
    max_nm: float = DEFAULT_RADIUS_NM,
    within_s: int = DEFAULT_THRESHOLD_S,
    threshold_s: int = DEFAULT_THRESHOLD_S,
) -> DataFrame:
    """Pairs of vessels that fell silent up to ``max_nm`` and ``within_s`` seconds apart.

    ``both_dark_seconds`` is how long both were silent, negative if one was back before the
    other fell silent. Silences are compared only in neighbouring slots of ``within_s``.
    """
    began = silences(positions, threshold_s).select(
        "mmsi",
        "dark_start",
        "dark_end",
        F.col("last_latitude").alias("latitude"),
        F.col("last_longitude").alias("longitude"),
        time_bucket("dark_start", within_s).alias("slot"),
    )
    slot = F.col("slot")
    pairs = neighbours(began, began.withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1))), max_nm, ["slot"])
    pairs = pairs.where(F.abs(F.unix_micros("dark_start") - F.unix_micros("other_dark_start")) <= within_s * 1_000_000)
    pairs = pairs.withColumnsRenamed({"mmsi": "mmsi_a", "other_mmsi": "mmsi_b"})
    both = seconds_between(F.greatest("dark_start", "other_dark_start"), F.least("dark_end", "other_dark_end"))
    return with_tankers(pairs, static).select(
        "mmsi_a",
        "mmsi_b",
        F.col("dark_start").alias("dark_start_a"),
        F.col("other_dark_start").alias("dark_start_b"),
        "distance_nm",
        both.alias("both_dark_seconds"),
        "tankers",
    )
