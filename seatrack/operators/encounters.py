"""Vessels near each other: meetings side by side, and who was heard near a silence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatrack.functions.clock import hour_bucket
from seatrack.functions.geo import bbox_diagonal_nm
from seatrack.operators.tankers import DEFAULT_MAX_AVG_SOG, label_tankers
from seatrack.operators.tracks import DEFAULT_THRESHOLD_S, dark_events

MEETING_NM = 0.5


def neighbours(places: DataFrame, others: DataFrame, max_nm: float, same: list[str]) -> DataFrame:
    """Pairs of vessels up to ``max_nm`` apart that agree in the columns ``same``.

    Both sides have ``mmsi``, ``latitude`` and ``longitude``. A pair has the columns of
    ``places``, those of ``others`` as ``other_<name>``, and ``distance_nm``; the vessel of
    ``places`` has the smaller id. Places are laid on a grid and meet only in grid cells
    within reach, so the work follows how many vessels lie close together, not how many
    there are.
    """
    # Rows of the grid are max_nm high. A degree of longitude shrinks towards the poles, so
    # cells of a row are as wide in degrees as max_nm is at the row's edge nearer the pole.
    height = max_nm / 60.0

    def reach(latitude: Column) -> Column:
        return height / F.greatest(F.cos(F.radians(F.least(latitude, F.lit(90.0)))), F.lit(height / 360.0))

    def column(longitude: Column, row: Column) -> Column:
        return F.floor(longitude / reach(F.greatest(F.abs(row), F.abs(row + 1)) * height))

    lat, lon, row = F.col("latitude"), F.col("longitude"), F.floor(F.col("latitude") / height)
    cells = places.withColumn("row", row).withColumn("column", column(lon, F.col("row")))
    span = reach(F.abs(lat) + height)
    near = others.withColumn("row", F.explode(F.array(row - 1, row, row + 1)))
    near = near.withColumn(
        "column", F.explode(F.sequence(column(lon - span, F.col("row")), column(lon + span, F.col("row"))))
    )
    near = near.select(*same, "row", "column", *[F.col(c).alias(f"other_{c}") for c in others.columns if c not in same])
    apart = bbox_diagonal_nm(*[f(c, f"other_{c}") for c in ("latitude", "longitude") for f in (F.least, F.greatest)])
    pairs = cells.join(near, [*same, "row", "column"]).withColumn("distance_nm", apart)
    return pairs.where((F.col("mmsi") < F.col("other_mmsi")) & (F.col("distance_nm") <= max_nm)).drop("row", "column")


def with_tankers(pairs: DataFrame, static: DataFrame) -> DataFrame:
    """Add ``tankers``: how many of the vessels ``mmsi_a`` and ``mmsi_b`` are tankers."""
    for side in ("a", "b"):
        labelled = label_tankers(pairs.withColumnRenamed(f"mmsi_{side}", "mmsi"), static)
        pairs = labelled.withColumnsRenamed({"mmsi": f"mmsi_{side}", "is_tanker": f"tanker_{side}"})
    tankers = F.col("tanker_a").cast("int") + F.col("tanker_b").cast("int")
    return pairs.withColumn("tankers", tankers).drop("tanker_a", "tanker_b")


def ship_meetings(
    positions: DataFrame,
    static: DataFrame,
    max_nm: float = MEETING_NM,
    max_sog: float = DEFAULT_MAX_AVG_SOG,
    min_hours: int = 2,
) -> DataFrame:
    """Pairs of vessels that lay within ``max_nm`` of each other for consecutive hours.

    A vessel's place in an hour is its latest slow report.
    """
    place = F.max_by(F.struct("latitude", "longitude"), "event_time")
    slow = positions.where(F.col("sog") <= max_sog).groupBy("mmsi", hour_bucket("event_time").alias("hour"))
    places = slow.agg(place.alias("at")).select("mmsi", "hour", "at.*")
    together = neighbours(places, places, max_nm, ["hour"])
    together = together.select(F.col("mmsi").alias("mmsi_a"), F.col("other_mmsi").alias("mmsi_b"), "hour")

    # Hours in a row keep the same distance from their number in order.
    order = F.row_number().over(Window.partitionBy("mmsi_a", "mmsi_b").orderBy("hour"))
    meetings = (
        together.withColumn("run", F.unix_seconds("hour") / 3600 - order)
        .groupBy("mmsi_a", "mmsi_b", "run")
        .agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.count("*").alias("hours"))
        .where(F.col("hours") >= min_hours)
    )
    return with_tankers(meetings, static).select("mmsi_a", "mmsi_b", "first_hour", "last_hour", "hours", "tankers")


def dark_event_reception(positions: DataFrame, threshold_s: int = DEFAULT_THRESHOLD_S) -> DataFrame:
    """Dark periods with the number of other vessels heard near the last position.

    ``witnesses`` are the vessels with a report in the same one-degree cell within
    ``threshold_s`` seconds after the silence began. With none, missing coverage may
    explain the silence. (mmsi, event_time) must not repeat in ``positions``.

    Time is cut into slots of ``threshold_s``. Those seconds end in the slot after the one
    in which the silence began, so a vessel's last report in the one and first in the next
    tell whether it is a witness. Vessels and silences are then counted in order of time
    instead of being paired. The silent vessel never counts: its next report comes later.
    """
    width = threshold_s * 1_000_000
    at, slot = F.unix_micros("event_time"), F.floor(F.unix_micros("event_time") / width)
    cell = lambda lat, lon: [F.floor(lat).alias("row"), F.floor(lon).alias("column")]
    heard = positions.groupBy(*cell("latitude", "longitude"), slot.alias("slot"), "mmsi")
    heard = heard.agg(F.min(at).alias("first"), F.max(at).alias("last"))
    # A vessel is a witness to silences that begin before `until` or from `since` on.
    entry = lambda slot, until, since: F.struct(slot.alias("slot"), until.alias("until"), since.alias("since"))
    none = F.lit(None).cast("long")
    sides = F.array(entry(F.col("slot"), F.col("last"), none), entry(F.col("slot") - 1, none, F.col("first") - width))
    spans = heard.select("row", "column", "mmsi", F.inline(sides)).groupBy("row", "column", "slot", "mmsi")
    spans = spans.agg(F.max("until").alias("until"), F.min("since").alias("since"))
    until, since = F.col("until"), F.col("since")
    gap = F.coalesce(since > until, F.lit(True))
    change = lambda when, at, n: F.when(when & at.isNotNull(), F.struct(at.alias("at"), F.lit(n).alias("n")))
    changes = F.array(
        change(until.isNotNull(), F.col("slot") * width, 1), change(gap, until, -1), change(gap, since, 1)
    )
    changes = spans.select("row", "column", "slot", F.inline(F.array_compact(changes)))

    events = dark_events(positions, threshold_s)
    columns = ["mmsi", "dark_start", "dark_end", "gap_minutes", "last_latitude", "last_longitude", "confidence"]
    began = F.unix_micros("dark_start")
    events = events.select(
        *cell("last_latitude", "last_longitude"),
        F.floor(began / width).alias("slot"),
        began.alias("at"),
        F.lit(0).alias("n"),
        F.struct(*columns).alias("event"),
    )
    so_far = Window.partitionBy("row", "column", "slot").orderBy("at")  # rows of the same time included
    counted = events.unionByName(changes, allowMissingColumns=True).withColumn("witnesses", F.sum("n").over(so_far))
    return counted.where("event is not null").select("event.*", "witnesses", (F.col("witnesses") > 0).alias("was_receiving"))
