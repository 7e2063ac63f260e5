"""Tracks as lines: thinned out for maps, and told apart where vessels share an id."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.functions.clock import seconds_between
from seatrack.functions.geo import great_circle_nm
from seatrack.operators.conform import MAX_SOG
from seatrack.operators.tankers import DEFAULT_RADIUS_NM
from seatrack.operators.tracks import DEFAULT_THRESHOLD_S, last_known, with_previous
from seatrack.session import pin

#: Longer stretches are first cut at their farthest reports, across tasks.
TOGETHER = 50_000


def trips(positions: DataFrame, silence_s: int = DEFAULT_THRESHOLD_S) -> DataFrame:
    """Add ``first``, the time and place at which each report's trip began.

    A trip goes on until a silence of more than ``silence_s`` seconds. (mmsi, event_time)
    must not repeat.
    """
    steps = with_previous(positions.select("mmsi", "event_time", "latitude", "longitude"))
    goes_on = seconds_between("prev_time", "event_time") <= silence_s
    begins = F.when(F.coalesce(~goes_on, F.lit(True)), F.struct("event_time", "latitude", "longitude"))
    marked = last_known(steps.withColumn("begins", begins), ["mmsi"], ["event_time"], "begins", "began")
    return marked.withColumn("first", F.coalesce("begins", "began")).drop("prev_time", "begins", "began")


def _off_line(p: Column, a: Column, b: Column) -> Column:
    """Distance of a point from the straight line between two others."""
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    length = dx * dx + dy * dy
    along = F.when(length > 0, ((p["x"] - a["x"]) * dx + (p["y"] - a["y"]) * dy) / length).otherwise(0.0)
    along = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    return F.hypot(p["x"] - a["x"] - along * dx, p["y"] - a["y"] - along * dy)


def _thin(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Which points of a line to keep, so that no other is farther than ``tolerance`` from it."""
    kept, waiting = np.zeros(len(x), bool), [(0, len(x) - 1)]
    while waiting:
        a, b = waiting.pop()
        kept[[a, b]] = True
        if b - a < 2:
            continue
        dx, dy, px, py = x[b] - x[a], y[b] - y[a], x[a + 1 : b] - x[a], y[a + 1 : b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length > 0 else 0
        off = np.hypot(px - along * dx, py - along * dy)
        far = int(off.argmax())
        if off[far] > tolerance:
            waiting += [(a, a + 1 + far), (a + 1 + far, b)]
    return kept


def map_tracks(
    positions: DataFrame,
    tolerance_nm: float = 0.1,
    silence_s: int = DEFAULT_THRESHOLD_S,
    together: int = TOGETHER,
) -> DataFrame:
    """The reports needed to draw each trip within ``tolerance_nm`` of all its reports.

    Between two kept reports, the one farthest from the line that joins them is kept too if
    it is more than ``tolerance_nm`` away, and so on. Stretches of more than ``together``
    reports are cut that way by Spark, all at once in each round; only shorter ones are
    thinned within a task.
    """
    north, first = (F.col("latitude") - F.col("first.latitude")) * 60, F.col("first")
    east = (F.col("longitude") - first["longitude"]) * 60 * F.cos(F.radians(first["latitude"]))
    point = F.struct("event_time", east.alias("x"), north.alias("y"), "latitude", "longitude")
    points = trips(positions, silence_s).select("mmsi", F.col("first.event_time").alias("trip_start"), point.alias("p"))
    points = pin(points)
    ends = points.groupBy("mmsi", "trip_start").agg(F.min("p").alias("a"), F.max("p").alias("b"))
    kept = [ends.select("mmsi", "trip_start", F.explode(F.array_distinct(F.array("a", "b"))).alias("p"))]
    stretch, inside = ["mmsi", "trip_start", "a", "b"], (F.col("p") > F.col("a")) & (F.col("p") < F.col("b"))
    open_, short = points.join(ends, ["mmsi", "trip_start"]).where(inside), []
    while True:
        off = _off_line(F.col("p"), F.col("a"), F.col("b"))
        far = F.max(F.struct(off.alias("off"), (-F.unix_micros("p.event_time")).alias("early"), "p")).alias("far")
        seen = pin(open_.groupBy(*stretch).agg(F.count("*").alias("n"), far).where(F.col("far.off") > tolerance_nm))
        short.append(open_.join(seen.where(F.col("n") <= together).select(*stretch), stretch))
        long = seen.where(F.col("n") > together)
        if long.isEmpty():
            break
        kept.append(long.select("mmsi", "trip_start", "far.p"))
        halves = open_.join(long.select(*stretch, F.col("far.p").alias("m")), stretch)
        before = F.col("p") < F.col("m")
        halves = halves.where(F.col("p") != F.col("m")).withColumns(
            {"a": F.when(before, F.col("a")).otherwise(F.col("m")), "b": F.when(before, F.col("m")).otherwise(F.col("b"))}
        )
        open_ = pin(halves.drop("m"))

    def thin(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("event_time", ignore_index=True)
        edge = part.iloc[0]
        x, y = (np.concatenate([[edge[f"a{c}"]], part[c], [edge[f"b{c}"]]]) for c in "xy")
        return part.loc[_thin(x, y, tolerance_nm)[1:-1], ["mmsi", "trip_start", "event_time", "latitude", "longitude"]]

    flat = reduce(DataFrame.union, short).select(
        "mmsi", "trip_start", "p.*", *[F.col(f"{end}.{c}").alias(f"{end}{c}") for end in "ab" for c in "xy"], F.col("a.event_time").alias("since")
    )
    inner = flat.groupBy("mmsi", "trip_start", "since").applyInPandas(
        thin, "mmsi long, trip_start timestamp, event_time timestamp, latitude double, longitude double"
    )
    return reduce(DataFrame.union, kept).select("mmsi", "trip_start", "p.event_time", "p.latitude", "p.longitude").union(inner)


class _Vessels:
    """The vessels met so far under one id: where and when each was last heard."""

    def __init__(self, near_nm: float, max_knots: float):
        self.near_nm, self.max_knots = near_nm, max_knots
        self.last = np.zeros((0, 3))  # latitude, longitude, seconds

    def number(self, latitude: float, longitude: float, seconds: float) -> int:
        lat, lon, then = self.last.T
        half = lambda a, b: np.sin(np.radians(b - a) / 2) ** 2
        chord = half(lat, latitude) + np.cos(np.radians(lat)) * np.cos(np.radians(latitude)) * half(lon, longitude)
        nm = np.degrees(2 * np.arcsin(np.sqrt(np.minimum(chord, 1)))) * 60
        nm[(nm > self.near_nm) & (nm > self.max_knots * (seconds - then) / 3600)] = np.inf
        at = int(nm.argmin()) if len(nm) else 0
        if not len(nm) or np.isinf(nm[at]):
            at, self.last = len(nm), np.vstack([self.last, np.zeros(3)])
        self.last[at] = latitude, longitude, seconds
        return at + 1


def with_vessel_no(positions: DataFrame, near_nm: float = DEFAULT_RADIUS_NM, max_knots: float = MAX_SOG) -> DataFrame:
    """Number the vessels that report under one id from 1, and every report with its vessel's.

    A report goes on with the nearest vessel that can have come there: one last heard within
    ``near_nm``, or no farther away than ``max_knots`` allows. Else it starts a new vessel.
    (mmsi, event_time) must not repeat.

    Where each report can follow the one before it, there is only one vessel; that is found
    in parallel for all days. Only the reports of other ids are read one after the other, as
    a sorted stream of which a task holds no more than a batch.
    """
    places = positions.select("mmsi", "event_time", "latitude", "longitude")
    steps = with_previous(places, carry=("latitude", "longitude"))
    nm = great_circle_nm(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    micros = F.unix_micros("event_time") - F.unix_micros("prev_time")
    # A little less than the limits, so that rounding never hides a step that needs a look.
    jumps = steps.where((nm > near_nm * 0.999) & (nm > max_knots * 0.999 * micros / 3_600_000_000))
    shared = pin(jumps.select("mmsi").distinct())

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, vessels = None, None
        for batch in batches:
            found = []
            seconds = batch["micros"] / 1e6
            for mmsi, *place in zip(batch["mmsi"], batch["latitude"], batch["longitude"], seconds):
                if mmsi != current:
                    current, vessels = mmsi, _Vessels(near_nm, max_knots)
                found.append(vessels.number(*place))
            yield batch.drop(columns="micros").assign(vessel_no=found)

    mixed = places.join(shared, "mmsi").withColumn("micros", F.unix_micros("event_time"))
    mixed = mixed.repartition("mmsi").sortWithinPartitions("mmsi", "event_time")
    numbered = mixed.mapInPandas(number, "mmsi long, event_time timestamp, latitude double, longitude double, vessel_no int")
    return places.join(shared, "mmsi", "left_anti").withColumn("vessel_no", F.lit(1)).unionByName(numbered)


def shared_ids(numbered: DataFrame) -> DataFrame:
    """One row for each vessel of each id, from reports with their ``vessel_no``."""
    vessels = numbered.groupBy("mmsi", "vessel_no").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count("*").alias("reports"),
        F.max_by(F.struct(F.col("latitude").alias("last_latitude"), F.col("longitude").alias("last_longitude")), "event_time").alias("last"),
    )
    many = numbered.groupBy("mmsi").agg(F.max("vessel_no").alias("vessels"))
    return vessels.join(many, "mmsi").select("mmsi", "vessel_no", "first_seen", "last_seen", "reports", "last.*", "vessels")
