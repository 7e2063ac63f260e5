"""Geometry: bounding boxes, watched regions, track spread and map projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_WATER = "Open water / transit"


@dataclass(frozen=True)
class Box:
    """An inclusive latitude/longitude box. Named fields, so the two orders in use
    (subscription text is min lat, min lon, max lat, max lon) cannot be mixed up."""

    min_lat: float
    min_lon: float
    max_lat: float
    max_lon: float

    def __post_init__(self) -> None:
        sides = {"latitudes": (self.min_lat, self.max_lat, 90), "longitudes": (self.min_lon, self.max_lon, 180)}
        for name, (low, high, limit) in sides.items():
            if not -limit <= low < high <= limit:  # NaN fails too
                raise ValueError(f"{name} of a box must rise within {limit} degrees, not {low} to {high}")

    def contains(self, lat: Column, lon: Column) -> Column:
        """Inclusive edges; NULL coordinates do not match."""
        return F.coalesce(
            lat.between(self.min_lat, self.max_lat) & lon.between(self.min_lon, self.max_lon),
            F.lit(False),
        )


@dataclass(frozen=True)
class Region:
    name: str
    box: Box


# Watched regions in declared order; a point takes the first region that holds it.
DEFAULT_REGIONS = (
    Region("Singapore & Malacca", Box(0.4, 102.8, 2.0, 105.4)),
    Region("Rotterdam & North Sea", Box(50.6, 2.0, 52.8, 5.2)),
    Region("Houston & US Gulf", Box(26.8, -96.2, 30.4, -92.6)),
    Region("Strait of Hormuz", Box(24.2, 53.6, 27.8, 58.2)),
)

# Subscription box used when none is given: the Singapore Strait.
DEFAULT_SUBSCRIPTION = "1.05,103.5,1.45,104.1"


def parse_boxes(text: str) -> tuple[Box, ...]:
    """Parse 'minLat,minLon,maxLat,maxLon' boxes joined by ';' (spaces allowed).

    Raises ValueError unless every box has four numbers in range with each minimum
    strictly below its maximum, so a bad list fails before any data is read.
    """
    rows = [row.split(",") for row in text.split(";") if row.strip()]
    if not rows or any(len(row) != 4 for row in rows):
        raise ValueError(f"boxes are four numbers each, not {text!r}")
    return tuple(Box(*map(float, row)) for row in rows)


def in_any_box(lat: Column, lon: Column, boxes) -> Column:
    cond = F.lit(False)
    for box in boxes:
        cond = cond | box.contains(lat, lon)
    return cond


def region_of(lat: Column | str, lon: Column | str, regions=DEFAULT_REGIONS) -> Column:
    """Name of the first region holding the point, else 'Open water / transit'."""
    at = [F.col(c) if isinstance(c, str) else c for c in (lat, lon)]
    return F.coalesce(*[F.when(r.box.contains(*at), r.name) for r in regions], F.lit(OPEN_WATER))


def region_order(region: Column | str, regions=DEFAULT_REGIONS) -> Column:
    """1-based position of a region in the declared list; NULL for open water."""
    names = F.array(*[F.lit(r.name) for r in regions])
    return F.nullif(F.array_position(names, F.col(region) if isinstance(region, str) else region).cast("int"), F.lit(0))


def short_region_name(region: Column | str) -> Column:
    """Card title: text before ' & ' without 'Strait of '; open water is 'In transit'."""
    c = F.col(region) if isinstance(region, str) else region
    head = F.substring_index(c, " & ", 1)
    return F.when(c == OPEN_WATER, F.lit("In transit")).otherwise(F.replace(head, F.lit("Strait of "), F.lit("")))


def bbox_diagonal_nm(min_lat: Column, max_lat: Column, min_lon: Column, max_lon: Column) -> Column:
    """Diagonal of a track's bounding box in nautical miles, flat-earth.

    One degree of latitude is 60 nm; longitude degrees shrink by the cosine of the
    box's centre latitude. Zero for a single point. A track crossing longitude 180
    looks as wide as the globe.
    """
    centre = (min_lat + max_lat) / 2.0
    dlat = (max_lat - min_lat) * 60.0
    dlon = (max_lon - min_lon) * 60.0 * F.cos(F.radians(centre))
    return F.sqrt(dlat * dlat + dlon * dlon)


def great_circle_nm(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Shortest distance over the globe, at 60 nautical miles to a degree of arc."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2)
    chord = half(lat_a, lat_b) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b) ** 2
    return F.degrees(2 * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))) * 60


def nearest_in_box(box: Box, lat: Column, lon: Column) -> tuple[Column, Column]:
    """The latitude and the longitude of a box that are closest to a point's, each by itself;
    longitude the shorter way round."""
    turn = lambda edge: F.abs(F.pmod(lon - edge + 180, F.lit(360.0)) - 180)
    edge = F.when(turn(box.min_lon) <= turn(box.max_lon), box.min_lon).otherwise(box.max_lon)
    inside = lon.between(box.min_lon, box.max_lon)
    return F.least(F.greatest(lat, F.lit(box.min_lat)), F.lit(box.max_lat)), F.when(inside, lon).otherwise(edge)


def map_xy(lon: Column | str, lat: Column | str, width: float = 1000.0, height: float = 500.0):
    """Equirectangular projection onto a width x height map: (x, y) columns."""
    lo = F.col(lon) if isinstance(lon, str) else lon
    la = F.col(lat) if isinstance(lat, str) else lat
    x = (lo + 180.0) / 360.0 * width
    y = (90.0 - la) / 180.0 * height
    return x, y
