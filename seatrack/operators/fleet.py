"""The current fleet: latest rows per vessel, the snapshot and its rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrack.functions.geo import DEFAULT_REGIONS, OPEN_WATER, region_of, region_order
from seatrack.functions.numbers import mean_half_up, round_half_up
from seatrack.functions.vessels import UNKNOWN_CATEGORY, UNSPECIFIED_PRODUCT, product_class, vessel_category

IDLE_SOG = 0.5  # knots; below is idle, at or above is moving
OVERSPEED_LOW = 30.0
OVERSPEED_HIGH = 102.3


def latest_row(df: DataFrame, key: str, order: list) -> DataFrame:
    """The first row of each ``key`` group under ``order``.

    Plans as a partial top-1 before the shuffle and a final one after, so a vessel
    with a huge history sends one row per task, not its whole history.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_static(static: DataFrame) -> DataFrame:
    """Each vessel's latest static record with its vessel class and cargo class.

    Latest by event time (NULLs last), then processing time, then log position;
    all NULL-id rows form one group.
    """
    latest = latest_row(
        static,
        "mmsi",
        [
            F.col("event_time").desc_nulls_last(),
            F.col("silver_processed_ts").desc_nulls_last(),
            F.col("kafka_partition").desc_nulls_last(),
            F.col("kafka_offset").desc_nulls_last(),
        ],
    )
    return latest.select(
        "mmsi",
        "ship_name",
        "ship_type",
        "destination",
        "event_time",
        vessel_category("ship_type").alias("category"),
        product_class("ship_type").alias("product"),
    )


def newest_reports(positions: DataFrame) -> DataFrame:
    """The newest report of each vessel and flag, with the latest landing and processing
    times of all its reports. Whatever depends on the newest reports, on which flags a vessel
    had or on how current the table is can be read from this small table instead."""
    order = F.struct("event_time", "silver_processed_ts", "kafka_partition", "kafka_offset")
    return positions.groupBy("mmsi", "flag_country").agg(
        F.max_by(F.struct(*positions.columns), order).alias("report"),
        F.max("bronze_ingest_ts").alias("bronze_ingest_ts"),
        F.max("silver_processed_ts").alias("silver_processed_ts"),
    )


def latest_position(positions: DataFrame) -> DataFrame:
    """Each vessel's newest position, rounded for display and regional rollups:
    lat/lon to 4 places, speed to 1, course to a whole degree."""
    latest = latest_row(
        positions,
        "mmsi",
        [
            F.col("event_time").desc_nulls_last(),
            F.col("silver_processed_ts").desc_nulls_last(),
            F.col("kafka_partition").desc_nulls_last(),
            F.col("kafka_offset").desc_nulls_last(),
        ],
    )
    return latest.select(
        "mmsi",
        "flag_country",
        "event_time",
        round_half_up("latitude", 4).alias("lat"),
        round_half_up("longitude", 4).alias("lon"),
        round_half_up("sog", 1).alias("sog"),
        round_half_up("cog", 0).cast("int").alias("cog"),
        "nav_status",
    )


def fleet_snapshot(positions: DataFrame, static: DataFrame) -> DataFrame:
    """Every vessel's latest position with its latest static record. Vessels with
    no static record get class 'Unknown / other' and cargo 'Unspecified cargo';
    vessels with only static records are absent."""
    ls = latest_static(static).where(F.col("mmsi").isNotNull()).select(
        "mmsi", "ship_name", "destination", "category", "product"
    )
    return latest_position(positions).join(ls, "mmsi", "left").select(
        "mmsi",
        "flag_country",
        "event_time",
        "lat",
        "lon",
        "sog",
        "cog",
        "nav_status",
        "ship_name",
        "destination",
        F.coalesce(F.col("category"), F.lit(UNKNOWN_CATEGORY)).alias("category"),
        F.coalesce(F.col("product"), F.lit(UNSPECIFIED_PRODUCT)).alias("product"),
    )


def with_region(df: DataFrame, lat: str = "lat", lon: str = "lon", regions=DEFAULT_REGIONS) -> DataFrame:
    """Add ``region``: first watched region holding the point, else open water."""
    return df.withColumn("region", region_of(lat, lon, regions))


def vessel_regions(positions: DataFrame, regions=DEFAULT_REGIONS) -> DataFrame:
    """Every vessel's latest (rounded) position placed in a region or open water."""
    return with_region(latest_position(positions), regions=regions).select("mmsi", "lat", "lon", "region")


def region_activity(snapshot: DataFrame, regions=DEFAULT_REGIONS) -> DataFrame:
    """Per watched region holding vessels now: vessels, mean speed (1 place, 0.0 when
    none known), idle (< 0.5 kn) and moving (>= 0.5 kn); NULL speed is in neither.
    Open water is left out; ``region_order`` keeps the declared order."""
    placed = with_region(snapshot, regions=regions).where(F.col("region") != OPEN_WATER)
    agg = placed.groupBy("region").agg(
        F.count_distinct("mmsi").alias("vessels"),
        mean_half_up("sog", 1).alias("_avg"),
        F.count_if(F.col("sog") < IDLE_SOG).alias("idle"),
        F.count_if(F.col("sog") >= IDLE_SOG).alias("moving"),
    )
    return agg.select(
        region_order("region", regions).alias("region_order"),
        "region",
        F.col("vessels").cast("long"),
        F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_sog"),
        F.col("idle").cast("long"),
        F.col("moving").cast("long"),
    )


def product_locations(snapshot: DataFrame, regions=DEFAULT_REGIONS) -> DataFrame:
    """Product-by-region matrix of distinct vessels, open water included, zero
    filled, with a row total; ranked by total, then product. The region columns
    are fixed, so the pivot needs no extra pass to discover them."""
    names = [r.name for r in regions] + [OPEN_WATER]
    cols = [_column_name(n) for n in names]
    placed = with_region(snapshot, regions=regions)
    wide = placed.groupBy("product").pivot("region", names).agg(F.count_distinct("mmsi")).fillna(0, subset=names)
    renamed = wide.select("product", *[F.col(f"`{n}`").cast("long").alias(c) for n, c in zip(names, cols)])
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    with_total = renamed.withColumn("total", total)
    return rank_rows(with_total, [F.col("total").desc(), F.col("product").asc()]).select(
        "rank", "product", *cols, "total"
    )


def _column_name(region: str) -> str:
    if region == OPEN_WATER:
        return "open_water"
    return "_".join(w for w in "".join(ch if ch.isalnum() else " " for ch in region.lower()).split())


def count_by(latest: DataFrame, column: str, k: int = 12) -> DataFrame:
    """Distinct non-NULL vessels per value of ``column``; top ``k``, ranked."""
    counts = latest.groupBy(column).agg(F.count_distinct("mmsi").cast("long").alias("vessels"))
    return top_k(counts, [F.col("vessels").desc(), F.col(column).asc()], k).select("rank", column, "vessels")


def overspeed_vessels(snapshot: DataFrame, low: float = OVERSPEED_LOW, high: float = OVERSPEED_HIGH) -> DataFrame:
    """Vessels whose latest (rounded) speed is above ``low`` and at most ``high``,
    so the 102.3 "not available" code counts as over-speed."""
    return snapshot.where((F.col("sog") > low) & (F.col("sog") <= high)).select(
        "mmsi",
        "flag_country",
        "category",
        "sog",
        F.coalesce(F.col("ship_name"), F.lit("")).alias("name"),
    )


def rank_rows(df: DataFrame, order: list) -> DataFrame:
    """Number a small, bounded result from 1 in ``order`` (one partition)."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows under ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps ``k`` rows),
    so only ``k`` rows per task ever move; the final numbering sees at most ``k``.
    """
    return rank_rows(df.orderBy(*order).limit(k), order)
