"""Fleet jobs over a data folder: the current snapshot and its rollups, lists and
cards for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatrack.operators import fleet, report, tankers
from seatrack.plans.common import folder, gold_dark_events, quarantine_from_log
from seatrack.session import fresh_folder
from seatrack.sources.sinks import materialize
from seatrack.sources.tables import DataFolder


def _snapshot(f: DataFolder) -> DataFrame:
    return fleet.fleet_snapshot(f.vessel_positions, f.ship_static)


def latest_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vessel's latest static record with vessel and cargo class."""
    return fleet.latest_static(folder(spark, data_dir).ship_static)


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vessel's newest position, rounded for display."""
    return fleet.latest_position(folder(spark, data_dir).vessel_positions)


def fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest position joined with latest static record, per vessel."""
    return _snapshot(folder(spark, data_dir))


def vessel_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vessel's latest position placed in a watched region or open water."""
    return fleet.vessel_regions(folder(spark, data_dir).vessel_positions)


def region_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels, mean speed, idle and moving counts per watched region."""
    return fleet.region_activity(_snapshot(folder(spark, data_dir)))


def region_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region cards with moving and idle shares and a congestion band."""
    return report.region_congestion(fleet.region_activity(_snapshot(folder(spark, data_dir))))


def product_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vessels per inferred cargo class and region."""
    return fleet.product_locations(_snapshot(folder(spark, data_dir)))


def vessel_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vessels per vessel class of the latest static record."""
    return fleet.count_by(fleet.latest_static(folder(spark, data_dir).ship_static), "category", 12)


def cargo_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vessels per inferred cargo class of the latest static record."""
    return fleet.count_by(fleet.latest_static(folder(spark, data_dir).ship_static), "product", 12)


def overspeed_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels whose latest speed is implausibly high, 102.3 included."""
    return fleet.overspeed_vessels(_snapshot(folder(spark, data_dir)))


def top_overspeed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight fastest over-speed vessels."""
    return report.top_overspeed(fleet.overspeed_vessels(_snapshot(folder(spark, data_dir))))


def live_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 320 most recently seen vessels for the live map."""
    return report.live_positions(_snapshot(folder(spark, data_dir)))


def live_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live vessels projected onto a flat world map."""
    return report.live_map_points(report.live_positions(_snapshot(folder(spark, data_dir))))


def top_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag states with the most distinct vessels."""
    return report.top_flags(folder(spark, data_dir).vessel_positions)


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations named by the most distinct vessels."""
    return report.top_destinations(folder(spark, data_dir).ship_static)


def flag_share_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top flag counts as percentages of the largest."""
    return report.percent_of_max(report.top_flags(folder(spark, data_dir).vessel_positions)).select(
        "rank", "flag_country", "vessels", "pct_of_max"
    )


def anomaly_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four triage cards counting candidate anomalies by severity."""
    f = folder(spark, data_dir)
    storage = tankers.floating_storage(f.vessel_positions, f.ship_static)
    overspeed = fleet.overspeed_vessels(_snapshot(f))
    quarantine = quarantine_from_log(f)
    return report.anomaly_triage(gold_dark_events(f), storage, overspeed, quarantine)


def operational_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row operational summary of the fleet."""
    f = folder(spark, data_dir)
    # The snapshot feeds three sections; it is written once and read back.
    snapshot = materialize(_snapshot(f), f"{fresh_folder(spark, 'brief')}/fleet_snapshot")
    latest = fleet.latest_static(f.ship_static)
    return report.operational_brief(
        snapshot,
        fleet.region_activity(snapshot),
        fleet.count_by(latest, "category", 12),
        report.top_destinations(f.ship_static),
        gold_dark_events(f),
        tankers.floating_storage(f.vessel_positions, f.ship_static),
        fleet.overspeed_vessels(snapshot),
    )


def vessel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per tracked vessel."""
    f = folder(spark, data_dir)
    # One per-vessel track summary feeds both the track extent and floating storage.
    summary = materialize(tankers.track_summary(f.vessel_positions), f"{fresh_folder(spark, 'profile')}/tracks")
    return report.vessel_profile(
        _snapshot(f),
        summary,
        gold_dark_events(f),
        tankers.tanker_ids(f.ship_static),
        tankers.storage_from_summary(summary, f.ship_static),
    )


# ---- DuckDB SQL over the same tables, used by the tests ------------------

_CATEGORY_CASE = """CASE
        WHEN ship_type BETWEEN 80 AND 89 THEN 'Tanker (oil · gas · chemical)'
        WHEN ship_type BETWEEN 70 AND 79 THEN 'Cargo (container · bulk)'
        WHEN ship_type BETWEEN 60 AND 69 THEN 'Passenger'
        WHEN ship_type BETWEEN 40 AND 49 THEN 'High-speed craft'
        WHEN ship_type = 30 THEN 'Fishing'
        WHEN ship_type IN (31, 32, 52) THEN 'Tug & tow'
        WHEN ship_type BETWEEN 33 AND 35 OR ship_type IN (50, 51) OR ship_type BETWEEN 53 AND 58
            THEN 'Service / port craft'
        WHEN ship_type IN (36, 37) THEN 'Pleasure / sailing'
        ELSE 'Unknown / other' END"""

_PRODUCT_CASE = """CASE
        WHEN ship_type IS NULL OR ship_type = 0 THEN 'Unspecified cargo'
        WHEN ship_type = 80 OR ship_type BETWEEN 85 AND 89 THEN 'Crude oil & petroleum products'
        WHEN ship_type BETWEEN 81 AND 84 THEN 'Chemicals & hazardous liquids'
        WHEN ship_type = 70 OR ship_type BETWEEN 75 AND 79 THEN 'Containers & general cargo'
        WHEN ship_type BETWEEN 71 AND 74 THEN 'Hazardous dry cargo'
        WHEN ship_type BETWEEN 60 AND 69 THEN 'Passengers (no freight)'
        ELSE 'Non-cargo (service · fishing · other)' END"""

_REGION_CASE = """CASE
        WHEN lat BETWEEN 0.4 AND 2.0 AND lon BETWEEN 102.8 AND 105.4 THEN 'Singapore & Malacca'
        WHEN lat BETWEEN 50.6 AND 52.8 AND lon BETWEEN 2.0 AND 5.2 THEN 'Rotterdam & North Sea'
        WHEN lat BETWEEN 26.8 AND 30.4 AND lon BETWEEN -96.2 AND -92.6 THEN 'Houston & US Gulf'
        WHEN lat BETWEEN 24.2 AND 27.8 AND lon BETWEEN 53.6 AND 58.2 THEN 'Strait of Hormuz'
        ELSE 'Open water / transit' END"""

LATEST_STATIC_SQL = f"""
SELECT mmsi, ship_name, ship_type, destination, event_time,
       {_CATEGORY_CASE} AS category, {_PRODUCT_CASE} AS product
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY mmsi
        ORDER BY event_time DESC NULLS LAST, silver_processed_ts DESC NULLS LAST,
                 kafka_partition DESC NULLS LAST, kafka_offset DESC NULLS LAST) AS rn
    FROM ship_static) WHERE rn = 1
"""

LATEST_POSITION_SQL = """
SELECT mmsi, flag_country, event_time,
       round(latitude::DECIMAL(38, 10), 4)::DOUBLE AS lat,
       round(longitude::DECIMAL(38, 10), 4)::DOUBLE AS lon,
       round(sog::DECIMAL(38, 10), 1)::DOUBLE AS sog,
       round(cog::DECIMAL(38, 10), 0)::INTEGER AS cog,
       nav_status
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY mmsi
        ORDER BY event_time DESC NULLS LAST, silver_processed_ts DESC NULLS LAST,
                 kafka_partition DESC NULLS LAST, kafka_offset DESC NULLS LAST) AS rn
    FROM vessel_positions) WHERE rn = 1
"""

FLEET_SNAPSHOT_SQL = f"""
WITH lp AS ({LATEST_POSITION_SQL}), ls AS ({LATEST_STATIC_SQL})
SELECT lp.mmsi, lp.flag_country, lp.event_time, lat, lon, sog, cog, nav_status,
       ls.ship_name, ls.destination,
       coalesce(ls.category, 'Unknown / other') AS category,
       coalesce(ls.product, 'Unspecified cargo') AS product
FROM lp LEFT JOIN ls ON lp.mmsi = ls.mmsi
"""

VESSEL_REGIONS_SQL = f"""
WITH lp AS ({LATEST_POSITION_SQL})
SELECT mmsi, lat, lon, {_REGION_CASE} AS region FROM lp
"""

REGION_ACTIVITY_SQL = f"""
WITH fs AS ({FLEET_SNAPSHOT_SQL}),
placed AS (SELECT *, {_REGION_CASE} AS region FROM fs),
agg AS (
    SELECT region, count(DISTINCT mmsi) AS vessels,
           sum(round(sog * 10))::HUGEINT AS s10, count(sog) AS ns,
           count(*) FILTER (WHERE sog < 0.5) AS idle, count(*) FILTER (WHERE sog >= 0.5) AS moving
    FROM placed WHERE region <> 'Open water / transit' GROUP BY region
)
SELECT CASE region WHEN 'Singapore & Malacca' THEN 1 WHEN 'Rotterdam & North Sea' THEN 2
                   WHEN 'Houston & US Gulf' THEN 3 WHEN 'Strait of Hormuz' THEN 4 END AS region_order,
       region, vessels,
       coalesce(CASE WHEN ns > 0 THEN ((2 * s10 + ns) // (2 * ns)) / 10 END, 0.0)::DOUBLE AS avg_sog,
       idle, moving
FROM agg
"""

REGION_CONGESTION_SQL = f"""
WITH ra AS ({REGION_ACTIVITY_SQL})
SELECT region,
       replace(split_part(region, ' & ', 1), 'Strait of ', '') AS short_name,
       vessels, avg_sog,
       ((2000 * moving + greatest(vessels, 1)) // (2 * greatest(vessels, 1))) / 10 AS moving_pct,
       ((2000 * idle + greatest(vessels, 1)) // (2 * greatest(vessels, 1))) / 10 AS idle_pct,
       CASE WHEN avg_sog < 3 THEN 'Congested / anchorage' WHEN avg_sog < 8 THEN 'Mixed transit'
            ELSE 'Free-flowing' END AS congestion
FROM ra
"""

PRODUCT_LOCATIONS_SQL = f"""
WITH fs AS ({FLEET_SNAPSHOT_SQL}),
placed AS (SELECT *, {_REGION_CASE} AS region FROM fs),
m AS (
    SELECT product,
           count(DISTINCT mmsi) FILTER (WHERE region = 'Singapore & Malacca') AS singapore_malacca,
           count(DISTINCT mmsi) FILTER (WHERE region = 'Rotterdam & North Sea') AS rotterdam_north_sea,
           count(DISTINCT mmsi) FILTER (WHERE region = 'Houston & US Gulf') AS houston_us_gulf,
           count(DISTINCT mmsi) FILTER (WHERE region = 'Strait of Hormuz') AS strait_of_hormuz,
           count(DISTINCT mmsi) FILTER (WHERE region = 'Open water / transit') AS open_water
    FROM placed GROUP BY product
), t AS (
    SELECT *, singapore_malacca + rotterdam_north_sea + houston_us_gulf + strait_of_hormuz + open_water AS total
    FROM m
)
SELECT row_number() OVER (ORDER BY total DESC, product)::INTEGER AS rank, * FROM t
"""


def _count_by_sql(column: str) -> str:
    return f"""
WITH ls AS ({LATEST_STATIC_SQL}),
c AS (SELECT {column}, count(DISTINCT mmsi) AS vessels FROM ls GROUP BY {column})
SELECT row_number() OVER (ORDER BY vessels DESC, {column})::INTEGER AS rank, {column}, vessels
FROM c ORDER BY rank LIMIT 12
"""


VESSEL_CATEGORIES_SQL = _count_by_sql("category")
CARGO_PRODUCTS_SQL = _count_by_sql("product")

OVERSPEED_VESSELS_SQL = f"""
WITH fs AS ({FLEET_SNAPSHOT_SQL})
SELECT mmsi, flag_country, category, sog, coalesce(ship_name, '') AS name
FROM fs WHERE sog > 30 AND sog <= 102.3
"""

TOP_OVERSPEED_SQL = f"""
WITH o AS ({OVERSPEED_VESSELS_SQL})
SELECT row_number() OVER (ORDER BY sog DESC, mmsi)::INTEGER AS rank, * FROM o ORDER BY rank LIMIT 8
"""

LIVE_POSITIONS_SQL = f"""
WITH fs AS ({FLEET_SNAPSHOT_SQL})
SELECT row_number() OVER (ORDER BY event_time DESC, mmsi)::INTEGER AS rank, mmsi, lat, lon,
       coalesce(sog, 0.0) AS sog, coalesce(cog, 0) AS cog, flag_country, category, product,
       coalesce(ship_name, '') AS name, coalesce(destination, '') AS destination
FROM fs ORDER BY rank LIMIT 320
"""

LIVE_MAP_POINTS_SQL = f"""
WITH lv AS ({LIVE_POSITIONS_SQL})
SELECT rank, mmsi, (lon + 180) / 360 * 1000 AS x, (90 - lat) / 180 * 500 AS y FROM lv
"""

TOP_FLAGS_SQL = """
WITH c AS (SELECT flag_country, count(DISTINCT mmsi) AS vessels FROM vessel_positions GROUP BY flag_country)
SELECT row_number() OVER (ORDER BY vessels DESC, flag_country)::INTEGER AS rank, flag_country, vessels
FROM c ORDER BY rank LIMIT 10
"""

FLAG_SHARE_BARS_SQL = f"""
WITH t AS ({TOP_FLAGS_SQL}), m AS (SELECT max(vessels) AS m FROM t)
SELECT rank, flag_country, vessels,
       ((2000 * vessels + CASE WHEN m = 0 THEN 1 ELSE m END) // (2 * CASE WHEN m = 0 THEN 1 ELSE m END)) / 10
           AS pct_of_max
FROM t, m
"""

TOP_DESTINATIONS_SQL = """
WITH c AS (
    SELECT destination, count(DISTINCT mmsi) AS vessels FROM ship_static
    WHERE destination IS NOT NULL GROUP BY destination
)
SELECT row_number() OVER (ORDER BY vessels DESC, destination)::INTEGER AS rank, destination, vessels
FROM c ORDER BY rank LIMIT 10
"""


def _composite_sql():
    # Imported here: the gold and silver SQL live beside their own jobs.
    from seatrack.plans.gold import DARK_EVENTS_SQL, FLOATING_STORAGE_SQL, TANKER_SET_SQL
    from seatrack.plans.silver import SILVER_QUARANTINE_SQL

    triage = f"""
WITH de AS ({DARK_EVENTS_SQL}), fs AS ({FLOATING_STORAGE_SQL}), o AS ({OVERSPEED_VESSELS_SQL}),
q AS ({SILVER_QUARANTINE_SQL})
SELECT * FROM (
    SELECT 'HIGH' AS severity, 'Dark-vessel events' AS signal, (SELECT count(*) FROM de) AS count UNION ALL
    SELECT 'WATCH', 'Idle tankers (floating storage)', (SELECT count(*) FROM fs WHERE is_floating_storage) UNION ALL
    SELECT 'WATCH', 'Over-speed outliers', (SELECT count(*) FROM o) UNION ALL
    SELECT 'INFO', 'Quarantined bad records', (SELECT count(*) FROM q))
"""
    brief = f"""
WITH fs AS ({FLEET_SNAPSHOT_SQL}), ra AS ({REGION_ACTIVITY_SQL}), vc AS ({VESSEL_CATEGORIES_SQL}),
td AS ({TOP_DESTINATIONS_SQL}), de AS ({DARK_EVENTS_SQL}), st AS ({FLOATING_STORAGE_SQL}),
o AS ({OVERSPEED_VESSELS_SQL}),
b AS (SELECT region, vessels, avg_sog FROM ra ORDER BY vessels DESC, region_order LIMIT 1)
SELECT (SELECT count(*) FROM fs) AS vessels_tracked,
       (SELECT region FROM b) AS busiest_region,
       (SELECT vessels FROM b) AS busiest_vessels,
       (SELECT avg_sog FROM b) AS busiest_avg_sog,
       (SELECT CASE WHEN avg_sog < 3 THEN 'heavy queuing / anchorage activity'
                    WHEN avg_sog < 8 THEN 'a mix of transit and waiting'
                    ELSE 'free-flowing transit' END FROM b) AS reading,
       (SELECT category FROM vc WHERE rank = 1) AS leading_category,
       (SELECT vessels FROM vc WHERE rank = 1) AS leading_category_vessels,
       coalesce((SELECT vessels FROM vc WHERE category = 'Tanker (oil · gas · chemical)'), 0) AS tanker_vessels,
       (SELECT destination FROM td WHERE rank = 1) AS top_destination,
       (SELECT vessels FROM td WHERE rank = 1) AS top_destination_vessels,
       (SELECT destination FROM td WHERE rank = 2) AS second_destination,
       (SELECT count(*) FROM de) AS dark_events,
       (SELECT count(*) FROM st WHERE is_floating_storage) AS storage_candidates,
       (SELECT count(*) FROM o) AS overspeed
"""
    profile = f"""
WITH fs AS ({FLEET_SNAPSHOT_SQL}), de AS ({DARK_EVENTS_SQL}), st AS ({FLOATING_STORAGE_SQL}),
ts AS ({TANKER_SET_SQL}),
tr AS (SELECT mmsi, count(*) AS n_points, min(event_time) AS first_seen, max(event_time) AS last_seen
       FROM vessel_positions GROUP BY mmsi),
d AS (SELECT mmsi, count(*) AS n, max(gap_minutes) AS longest FROM de GROUP BY mmsi),
f AS (SELECT mmsi, bool_or(is_floating_storage) AS fs FROM st GROUP BY mmsi)
SELECT fs.mmsi, fs.flag_country, fs.event_time, fs.lat, fs.lon, fs.sog, fs.category, fs.product, fs.destination,
       tr.n_points, tr.first_seen, tr.last_seen, coalesce(d.n, 0) AS dark_events, d.longest AS longest_gap_minutes,
       fs.mmsi IN (SELECT mmsi FROM ts WHERE mmsi IS NOT NULL) AS is_tanker,
       CASE WHEN fs.mmsi IN (SELECT mmsi FROM ts WHERE mmsi IS NOT NULL) THEN coalesce(f.fs, false) END
           AS is_floating_storage
FROM fs LEFT JOIN tr USING (mmsi) LEFT JOIN d USING (mmsi) LEFT JOIN f USING (mmsi)
"""
    return triage, brief, profile


ANOMALY_TRIAGE_SQL, OPERATIONAL_BRIEF_SQL, VESSEL_PROFILE_SQL = _composite_sql()
