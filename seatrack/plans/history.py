"""Jobs over weeks of conformed positions (``position_history``): what vessels did, where
they stayed, and whom they met."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatrack.operators import encounters, spells
from seatrack.plans.common import folder
from seatrack.plans.gold import _REGION_CASE, DARK_EVENTS_SQL


def overspeed_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of implausibly high speed, with start, end and peak."""
    return spells.overspeed_episodes(folder(spark, data_dir).position_history)


def vessel_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port calls, waits at anchor and loitering, marking tankers."""
    f = folder(spark, data_dir)
    return spells.vessel_stays(f.position_history, f.ship_static)


def region_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voyages between the watched regions, with travel time."""
    f = folder(spark, data_dir)
    return spells.region_voyages(f.position_history, f.ship_static)


def ship_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of vessels side by side for hours: candidates for transfers from ship to ship."""
    f = folder(spark, data_dir)
    return encounters.ship_meetings(f.position_history, f.ship_static)


def dark_event_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dark periods with the number of other vessels still heard where each began."""
    return encounters.dark_event_reception(folder(spark, data_dir).position_history)


# ---- DuckDB SQL over the same tables, used by the tests ------------------

OVERSPEED_EPISODES_SQL = """
WITH r AS (
    SELECT *, coalesce(sog > 30 AND sog <= 102.3, false) AS fast,
           row_number() OVER w AS n, lag(event_time) OVER w AS before
    FROM position_history WINDOW w AS (PARTITION BY mmsi ORDER BY event_time)
),
f AS (
    SELECT *, sum(CASE WHEN n = last_n + 1 AND epoch(event_time) - epoch(before) <= 1800 THEN 0 ELSE 1 END)
              OVER (PARTITION BY mmsi ORDER BY event_time) AS run
    FROM (SELECT *, lag(n) OVER (PARTITION BY mmsi ORDER BY event_time) AS last_n FROM r WHERE fast)
)
SELECT mmsi, min(event_time) AS episode_start, max(event_time) AS episode_end, count(*) AS reports,
       max(sog) AS peak_sog, count(*) FILTER (sog = 102.3) AS unavailable
FROM f GROUP BY mmsi, run
"""

_APART = """sqrt(pow(({a}.latitude - {b}.latitude) * 60, 2)
     + pow(({a}.longitude - {b}.longitude) * 60 * cos(radians(({a}.latitude + {b}.latitude) / 2)), 2))"""
_TANKERS = "(SELECT mmsi FROM ship_static WHERE ship_type BETWEEN 80 AND 89 AND mmsi IS NOT NULL)"

VESSEL_STAYS_SQL = f"""
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY event_time) AS n
    FROM position_history WHERE sog IS NOT NULL AND NOT isnan(sog)
),
s AS (
    SELECT b.*, sum(CASE WHEN a.sog <= 1 AND {_APART.format(a="a", b="b")} <= 2 THEN 0 ELSE 1 END)
                OVER (PARTITION BY b.mmsi ORDER BY b.event_time) AS run
    FROM r b LEFT JOIN r a ON a.mmsi = b.mmsi AND a.n = b.n - 1 WHERE b.sog <= 1
),
t AS (
    SELECT mmsi, min(event_time) AS stay_start, max(event_time) AS stay_end, count(*) AS reports,
           arg_min(latitude, event_time) AS latitude, arg_min(longitude, event_time) AS longitude,
           CASE WHEN bool_or(coalesce(nav_status = 5, false)) THEN 'port call'
                WHEN bool_or(coalesce(nav_status = 1, false)) THEN 'anchored' ELSE 'loitering' END AS kind
    FROM s GROUP BY mmsi, run
)
SELECT *, {_REGION_CASE.format(lat="latitude", lon="longitude")} AS region, mmsi IN {_TANKERS} AS is_tanker
FROM t WHERE reports >= 5 AND epoch(stay_end) - epoch(stay_start) >= 3600
"""

REGION_VOYAGES_SQL = f"""
WITH p AS (
    SELECT mmsi, event_time, {_REGION_CASE.format(lat="latitude", lon="longitude")} AS region FROM position_history
),
s AS (
    SELECT mmsi, lag(region) OVER w AS from_region, region AS to_region, lag(event_time) OVER w AS departed,
           event_time AS arrived
    FROM p WHERE region <> 'Open water / transit' WINDOW w AS (PARTITION BY mmsi ORDER BY event_time)
)
SELECT *, (epoch(arrived) - epoch(departed))::BIGINT AS travel_seconds, mmsi IN {_TANKERS} AS is_tanker
FROM s WHERE from_region <> to_region
"""

SHIP_MEETINGS_SQL = f"""
WITH p AS (
    SELECT mmsi, date_trunc('hour', event_time) AS hour, arg_max(latitude, event_time) AS latitude,
           arg_max(longitude, event_time) AS longitude
    FROM position_history WHERE sog <= 1 GROUP BY 1, 2
),
t AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.hour,
           epoch(a.hour) / 3600 - row_number() OVER (PARTITION BY a.mmsi, b.mmsi ORDER BY a.hour) AS run
    FROM p a JOIN p b ON a.hour = b.hour AND a.mmsi < b.mmsi WHERE {_APART.format(a="a", b="b")} <= 0.5
)
SELECT mmsi_a, mmsi_b, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours,
       (mmsi_a IN {_TANKERS})::INTEGER + (mmsi_b IN {_TANKERS})::INTEGER AS tankers
FROM t GROUP BY mmsi_a, mmsi_b, run HAVING count(*) >= 2
"""

DARK_EVENT_RECEPTION_SQL = f"""
WITH de AS ({DARK_EVENTS_SQL.replace("vessel_positions", "position_history")}),
w AS (
    SELECT de.mmsi, de.dark_start, count(DISTINCT p.mmsi) AS witnesses
    FROM de JOIN position_history p
      ON floor(p.latitude) = floor(de.last_latitude) AND floor(p.longitude) = floor(de.last_longitude)
     AND p.mmsi <> de.mmsi AND epoch(p.event_time) > epoch(de.dark_start)
     AND epoch(p.event_time) <= epoch(de.dark_start) + 1800
    GROUP BY 1, 2
)
SELECT de.mmsi, de.dark_start, dark_end, gap_minutes, last_latitude, last_longitude, confidence,
       coalesce(witnesses, 0) AS witnesses, coalesce(witnesses, 0) > 0 AS was_receiving
FROM de LEFT JOIN w ON w.mmsi = de.mmsi AND w.dark_start = de.dark_start
"""
