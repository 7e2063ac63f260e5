"""Anchorages and waiting areas, found from where vessels lie still."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.operators.graphs import connected_components
from seatrack.operators.spells import MOORED
from seatrack.operators.tankers import DEFAULT_MAX_AVG_SOG

CELLS_PER_DEGREE = 20
_ROW = 100_000  # more than there are cells in a row


def anchorages(
    positions: DataFrame,
    max_sog: float = DEFAULT_MAX_AVG_SOG,
    min_vessels: int = 2,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Areas of touching grid cells in which different vessels lay still, but not moored.

    Reports shrink to one row a cell and vessel at once. Only the cells where at least
    ``min_vessels`` lay are linked, and their number is bounded by the globe. An area is
    named by its southernmost cell, the westernmost of several.
    """
    still = positions.where((F.col("sog") <= max_sog) & ~F.col("nav_status").eqNullSafe(MOORED))
    lat, lon = (F.floor(F.col(c) * cells_per_degree) for c in ("latitude", "longitude"))
    visits = still.groupBy((lat * _ROW + lon + 180 * cells_per_degree).alias("cell"), "mmsi").agg(
        F.count("*").alias("reports"), F.sum("latitude").alias("latitudes"), F.sum("longitude").alias("longitudes")
    )
    busy = visits.groupBy("cell").agg(F.count("mmsi").alias("n")).where(F.col("n") >= min_vessels).select("cell")
    steps = F.array(*[F.col("cell") + s for s in (1, _ROW - 1, _ROW, _ROW + 1)])
    beside = busy.select(F.col("cell").alias("from"), F.explode(steps).alias("cell"))
    areas = connected_components(beside.join(busy, "cell")).withColumnsRenamed({"node": "cell", "component": "area"})
    placed = busy.join(areas, "cell", "left").withColumn("area", F.coalesce("area", "cell"))
    found = visits.join(placed, "cell").groupBy("area").agg(
        F.count_distinct("cell").alias("cells"),
        F.count_distinct("mmsi").alias("vessels"),
        F.sum("reports").alias("reports"),
        F.sum("latitudes").alias("latitude"),
        F.sum("longitudes").alias("longitude"),
    )
    return found.select(
        F.floor(F.col("area") / _ROW).cast("int").alias("lat_cell"),
        (F.pmod("area", F.lit(_ROW)) - 180 * cells_per_degree).cast("int").alias("lon_cell"),
        "cells",
        "vessels",
        "reports",
        (F.col("latitude") / F.col("reports")).alias("latitude"),
        (F.col("longitude") / F.col("reports")).alias("longitude"),
    )
