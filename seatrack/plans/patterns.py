"""Jobs that look for patterns: silences in context, declared data as of a time, traffic,
anchorages, and tracks as lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from seatrack.operators import anchorages as areas
from seatrack.operators import declared, forecast, lines, silences, spells, traffic
from seatrack.plans.common import folder
from seatrack.plans.gold import _REGION_CASE
from seatrack.plans.history import _APART, _TANKERS
from seatrack.plans.silver import _FRAMES_SQL
from seatrack.session import fresh_folder
from seatrack.sources.log import read_frames
from seatrack.sources.sinks import drain, materialize
from seatrack.sources.tables import table_path
from seatrack.streaming.silence import alerts_in_force, watch_silence

#: The weeks that ``position_history`` covers, and where the last of them begins.
HISTORY_START, LAST_WEEK = dt.datetime(2026, 4, 13), dt.datetime(2026, 5, 4)


def silent_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels that are silent now, before they reappear, from the frame log as a stream."""
    folder(spark, data_dir)
    run = fresh_folder(spark, "silence")
    log = read_frames(spark, "files", path=table_path(data_dir, "ais_log"))
    drain([watch_silence(log, f"{run}/alerts", f"{run}/checkpoint")])
    return alerts_in_force(spark, f"{run}/alerts").drop("new")


def dark_region_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watched regions that a vessel could have visited during each dark period."""
    return silences.region_reach(folder(spark, data_dir).position_history)


def vanishing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of vessels that fell silent side by side at about the same time."""
    f = folder(spark, data_dir)
    return silences.vanishing_pairs(f.position_history, f.ship_static)


def identity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of name, IMO number or ship type that a vessel declared."""
    return declared.identity_changes(folder(spark, data_dir).ship_static)


def positions_with_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions with the type, destination and draught declared at that time."""
    f = folder(spark, data_dir)
    return declared.positions_with_static(f.vessel_positions, f.ship_static)


def destination_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misspelt destinations with the port they most likely mean."""
    f = folder(spark, data_dir)
    return declared.destination_matches(f.ship_static, f.port_aliases)


def period_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vessels per region and day, week and month, from stored hourly parts."""
    parts = traffic.hourly_vessels(folder(spark, data_dir).position_history)
    return traffic.period_traffic(materialize(parts, fresh_folder(spark, "hourly-vessels")))


def unusual_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a watched region held unusually many or few vessels."""
    return traffic.unusual_traffic_hours(folder(spark, data_dir).position_history, HISTORY_START)


def anchorages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchorages and waiting areas that vessels really use."""
    return areas.anchorages(folder(spark, data_dir).position_history)


def map_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks thinned out for maps, never more than 0.1 nm off a report."""
    return lines.map_tracks(folder(spark, data_dir).position_history)


def shared_mmsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels that transmit under one MMSI, told apart; their numbered reports are stored first."""
    numbered = lines.with_vessel_no(folder(spark, data_dir).position_history)
    return lines.shared_ids(materialize(numbered, fresh_folder(spark, "vessel-reports")))


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = folder(spark, data_dir)
    voyages = materialize(spells.region_voyages(f.position_history, f.ship_static), fresh_folder(spark, "voyages"))
    return forecast.next_region_forecast(voyages, LAST_WEEK)


def next_region_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the watched region that each vessel reached next, for the last week."""
    return _forecasts(spark, data_dir).drop("simple_region")


def next_region_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of right forecasts of the last week, beside that of the commonest destination."""
    return forecast.forecast_quality(_forecasts(spark, data_dir))


# ---- DuckDB SQL over the same tables, used by the tests ------------------

_GAPS = """
SELECT *, lead(event_time) OVER w AS next_time, lead(latitude) OVER w AS next_latitude, lead(longitude) OVER w AS next_longitude
FROM position_history WINDOW w AS (PARTITION BY mmsi ORDER BY event_time)
"""
_SILENT = f"SELECT * FROM ({_GAPS}) WHERE floor(epoch(next_time)) - floor(epoch(event_time)) > 1800"

SILENT_VESSELS_SQL = f"""
WITH {_FRAMES_SQL},
r AS (
    SELECT mmsi, event_time::TIMESTAMPTZ AS event_time, latitude, longitude, sog, kafka_partition, kafka_offset, topic
    FROM reasons JOIN ais_log ON kafka_partition = "partition" AND kafka_offset = "offset"
    WHERE reason_code IS NULL AND event_time::TIMESTAMPTZ <= "timestamp"
),
l AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY event_time DESC, kafka_partition DESC, kafka_offset DESC, topic DESC) AS n,
           max(event_time) OVER () AS now FROM r
)
SELECT mmsi, event_time AS last_seen, latitude AS last_latitude, longitude AS last_longitude, sog AS last_sog,
       {_REGION_CASE.format(lat="latitude", lon="longitude")} AS region, (epoch(now) - epoch(event_time))::BIGINT AS silent_seconds
FROM l WHERE n = 1 AND epoch(now) - epoch(event_time) > 1800
"""

# The distance from a position to the nearest point of a box, by the law of cosines' half-angle form.
_TO_BOX = """(SELECT degrees(2 * asin(sqrt(least(1, pow(sin(radians(y - {lat}) / 2), 2)
    + cos(radians(y)) * cos(radians({lat})) * pow(sin(radians(x - {lon}) / 2), 2))))) * 60
  FROM (SELECT greatest(south, least(north, {lat})) AS y, CASE WHEN {lon} BETWEEN west AND east THEN {lon}
    WHEN least(abs({lon} - west), 360 - abs({lon} - west)) <= least(abs({lon} - east), 360 - abs({lon} - east)) THEN west ELSE east END AS x))"""

DARK_REGION_REACH_SQL = f"""
WITH b(region, south, west, north, east) AS (VALUES
    ('Singapore & Malacca', 0.4, 102.8, 2.0, 105.4), ('Rotterdam & North Sea', 50.6, 2.0, 52.8, 5.2),
    ('Houston & US Gulf', 26.8, -96.2, 30.4, -92.6), ('Strait of Hormuz', 24.2, 53.6, 27.8, 58.2)),
d AS (
    SELECT mmsi, event_time AS dark_start, next_time AS dark_end, region,
           {_TO_BOX.format(lat="latitude", lon="longitude")} + {_TO_BOX.format(lat="next_latitude", lon="next_longitude")} AS detour_nm
    FROM ({_SILENT}), b
)
SELECT *, detour_nm / ((epoch(dark_end) - epoch(dark_start)) / 3600) AS needed_knots
FROM d WHERE detour_nm / ((epoch(dark_end) - epoch(dark_start)) / 3600) <= 30
"""

VANISHING_PAIRS_SQL = f"""
WITH s AS ({_SILENT})
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.event_time AS dark_start_a, b.event_time AS dark_start_b,
       {_APART.format(a="a", b="b")} AS distance_nm,
       (epoch(least(a.next_time, b.next_time)) - epoch(greatest(a.event_time, b.event_time)))::BIGINT AS both_dark_seconds,
       (a.mmsi IN {_TANKERS})::INTEGER + (b.mmsi IN {_TANKERS})::INTEGER AS tankers
FROM s a JOIN s b ON a.mmsi < b.mmsi AND abs(epoch(a.event_time) - epoch(b.event_time)) <= 1800
WHERE {_APART.format(a="a", b="b")} <= 2
"""

_CHANGED = """
SELECT mmsi, '{name}' AS attribute, event_time AS changed_at,
       lag(v) OVER (PARTITION BY mmsi ORDER BY event_time, silver_processed_ts, kafka_partition, kafka_offset) AS old_value, v AS new_value
FROM (SELECT *, {value} AS v FROM ship_static) WHERE v IS NOT NULL AND event_time IS NOT NULL AND mmsi BETWEEN 200000000 AND 799999999
"""
IDENTITY_CHANGES_SQL = f"""
SELECT * FROM (
    {_CHANGED.format(name="name", value="nullif(trim(upper(ship_name), ' @' || chr(9) || chr(10) || chr(13)), '')")} UNION ALL
    {_CHANGED.format(name="imo", value="nullif(imo, 0)::VARCHAR")} UNION ALL
    {_CHANGED.format(name="ship_type", value="nullif(ship_type, 0)::VARCHAR")})
WHERE old_value <> new_value
"""

POSITIONS_WITH_STATIC_SQL = """
WITH p AS (SELECT *, row_number() OVER () AS id FROM vessel_positions),
m AS (
    SELECT id, s.event_time AS static_time, ship_type, destination, max_draught,
           row_number() OVER (PARTITION BY id ORDER BY s.event_time DESC, s.silver_processed_ts DESC, s.kafka_partition DESC, s.kafka_offset DESC) AS n
    FROM p JOIN ship_static s ON s.mmsi = p.mmsi AND s.event_time <= p.event_time
)
SELECT mmsi, event_time, kafka_partition, kafka_offset, latitude, longitude, sog, static_time, ship_type, destination, max_draught
FROM p LEFT JOIN m ON m.id = p.id AND n = 1
"""

DESTINATION_MATCHES_SQL = """
WITH d AS (
    SELECT destination, count(DISTINCT mmsi) AS vessels FROM ship_static
    WHERE destination NOT IN (SELECT alias FROM port_aliases UNION SELECT port FROM port_aliases) GROUP BY 1
),
m AS (
    SELECT destination, vessels, port, levenshtein(destination, alias) AS e,
           row_number() OVER (PARTITION BY destination ORDER BY levenshtein(destination, alias), alias) AS n FROM d, port_aliases
)
SELECT destination, CASE WHEN e <= 2 AND 3 * e <= length(destination) THEN port END AS port,
       CASE WHEN e <= 2 AND 3 * e <= length(destination) THEN e END AS edits, vessels
FROM m WHERE n = 1
"""

#: Exact counts; the job's are estimates.
PERIOD_TRAFFIC_SQL = f"""
WITH p AS (SELECT *, {_REGION_CASE.format(lat="latitude", lon="longitude")} AS region FROM position_history)
SELECT u.period, date_trunc(u.period, event_time) AS period_start, region, count(DISTINCT mmsi)::DOUBLE AS vessels
FROM p, (VALUES ('day'), ('week'), ('month')) AS u(period) GROUP BY 1, 2, 3
"""

UNUSUAL_TRAFFIC_HOURS_SQL = f"""
WITH p AS (SELECT *, {_REGION_CASE.format(lat="latitude", lon="longitude")} AS region FROM position_history),
h AS (
    SELECT i, r.region, TIMESTAMPTZ '2026-04-13 00:00:00+00' + to_hours(i) AS hour
    FROM range(672) AS t(i), (VALUES ('Singapore & Malacca'), ('Rotterdam & North Sea'), ('Houston & US Gulf'), ('Strait of Hormuz')) AS r(region)
),
c AS (
    SELECT i, h.region, h.hour, count(DISTINCT mmsi) AS vessels
    FROM h LEFT JOIN p ON p.region = h.region AND date_trunc('hour', event_time) = h.hour GROUP BY 1, 2, 3
),
e AS (
    SELECT a.hour, a.region, a.vessels, median(b.vessels)::BIGINT AS expected
    FROM c a JOIN c b ON a.region = b.region AND a.i % 168 = b.i % 168 AND a.i <> b.i GROUP BY 1, 2, 3
)
SELECT *, pow(vessels - expected, 2) > 9 * greatest(expected, 1) AS unusual FROM e
"""

ANCHORAGES_SQL = """
WITH RECURSIVE s AS (
    SELECT *, floor(latitude * 20)::INTEGER AS a, floor(longitude * 20)::INTEGER AS o FROM position_history
    WHERE sog <= 1 AND NOT isnan(sog) AND nav_status IS DISTINCT FROM 5
),
c AS (SELECT a, o FROM s GROUP BY 1, 2 HAVING count(DISTINCT mmsi) >= 2),
g(a, o, a0, o0) AS (
    SELECT a, o, a, o FROM c UNION
    SELECT c.a, c.o, g.a0, g.o0 FROM g JOIN c ON abs(c.a - g.a) <= 1 AND abs(c.o - g.o) <= 1
),
m AS (SELECT a, o, min((a0, o0)) AS first FROM g GROUP BY 1, 2)
SELECT first[1] AS lat_cell, first[2] AS lon_cell, count(DISTINCT (s.a, s.o)) AS cells, count(DISTINCT mmsi) AS vessels,
       count(*) AS reports, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM s JOIN m ON s.a = m.a AND s.o = m.o GROUP BY first
"""
