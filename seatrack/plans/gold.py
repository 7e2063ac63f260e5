"""Gold jobs over a data folder: dark periods and tanker indicators from the
conformed ``vessel_positions`` and ``ship_static`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatrack.operators import fleet, report, tankers, tracks
from seatrack.plans.common import folder, gold_dark_events


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report paired with the vessel's previous one, and the gap between."""
    return tracks.report_gaps(folder(spark, data_dir).vessel_positions)


def vessel_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vessel's normal reporting interval, exact median."""
    return tracks.vessel_cadence(folder(spark, data_dir).vessel_positions, exact=True)


def vessel_cadence_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vessel's normal reporting interval as its lower middle gap."""
    return tracks.vessel_cadence(folder(spark, data_dir).vessel_positions, exact=False)


def dark_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting gaps over 30 minutes, scored against each vessel's cadence."""
    return gold_dark_events(folder(spark, data_dir), exact=True)


def dark_events_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dark periods scored against the lower-middle cadence."""
    return gold_dark_events(folder(spark, data_dir), exact=False)


def dark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers for dark periods."""
    return report.dark_summary(gold_dark_events(folder(spark, data_dir)))


def top_dark_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve most suspicious dark periods."""
    return report.top_dark_events(gold_dark_events(folder(spark, data_dir)))


def dark_events_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dark periods and vessels per region of the last known position."""
    return report.dark_events_by_region(gold_dark_events(folder(spark, data_dir)))


def dark_event_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dark periods and vessels per UTC day and watched region of the last position."""
    return report.dark_events_daily(gold_dark_events(folder(spark, data_dir)))


def flag_dark_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flag, vessels tracked, vessels gone dark and dark periods."""
    f = folder(spark, data_dir)
    return report.flag_dark_rates(f.vessel_positions, gold_dark_events(f))


def storage_dark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floating-storage candidates that also went dark."""
    f = folder(spark, data_dir)
    storage = tankers.floating_storage(f.vessel_positions, f.ship_static)
    return report.storage_dark_overlap(storage, gold_dark_events(f))


def tanker_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels that ever reported a tanker type, with the highest such code."""
    return tankers.tanker_set(folder(spark, data_dir).ship_static)


def tanker_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conformed position labelled with whether its vessel is a tanker."""
    f = folder(spark, data_dir)
    labelled = tankers.label_tankers(f.vessel_positions, f.ship_static)
    return labelled.select("mmsi", "event_time", "kafka_partition", "kafka_offset", "silver_processed_ts", "is_tanker")


def tanker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly distinct vessels, distinct tankers and tanker share."""
    f = folder(spark, data_dir)
    return tankers.hourly_flow(f.vessel_positions, f.ship_static)


def regional_tanker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly tanker traffic per region."""
    f = folder(spark, data_dir)
    return tankers.regional_hourly_flow(f.vessel_positions, f.ship_static)


def vessel_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vessel's whole track: extent, points, speed and spread."""
    summary = tankers.track_summary(folder(spark, data_dir).vessel_positions)
    return summary.select(
        "mmsi", "flag_country", "first_seen", "last_seen", "span_hours", "center_lat", "spread_nm", "avg_sog", "n_points"
    )


def floating_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tanker with positions, flagged when it idled in one spot."""
    f = folder(spark, data_dir)
    return tankers.floating_storage(f.vessel_positions, f.ship_static)


def top_floating_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tankers to show for floating storage."""
    f = folder(spark, data_dir)
    return report.top_floating_storage(tankers.floating_storage(f.vessel_positions, f.ship_static))


def tanker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline tanker figures."""
    f = folder(spark, data_dir)
    flow = tankers.hourly_flow(f.vessel_positions, f.ship_static)
    storage = tankers.floating_storage(f.vessel_positions, f.ship_static)
    return report.tanker_summary(tankers.tanker_ids(f.ship_static), flow, storage)


def recent_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve newest hours of tanker flow, labelled for display."""
    f = folder(spark, data_dir)
    return report.recent_flow(tankers.hourly_flow(f.vessel_positions, f.ship_static))


def tanker_class_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tankers by history whose latest static record says otherwise."""
    static = folder(spark, data_dir).ship_static
    return report.tanker_class_conflicts(tankers.tanker_set(static), fleet.latest_static(static))


def tanker_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tankers per destination they ever named."""
    static = folder(spark, data_dir).ship_static
    return report.tanker_destinations(static, tankers.tanker_ids(static))


# ---- DuckDB SQL over the same tables, used by the tests ------------------
# Half-up rounding is done on scaled integers, so both engines round the exact value.

_STEPS_SQL = """
steps AS (
    SELECT mmsi, flag_country, event_time, latitude, longitude, sog,
           lag(event_time) OVER w AS prev_time,
           lag(latitude) OVER w AS prev_lat,
           lag(longitude) OVER w AS prev_lon,
           lag(sog) OVER w AS prev_sog
    FROM vessel_positions
    WHERE mmsi IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY mmsi ORDER BY event_time)
),
gaps AS (
    SELECT *, epoch_us(event_time) // 1000000 - epoch_us(prev_time) // 1000000 AS gap
    FROM steps WHERE prev_time IS NOT NULL
)"""

REPORT_GAPS_SQL = f"""
WITH {_STEPS_SQL}
SELECT mmsi, prev_time, event_time, gap AS gap_seconds FROM gaps
"""

VESSEL_CADENCE_SQL = f"""
WITH {_STEPS_SQL}
SELECT mmsi, count(*) AS gaps_counted, median(gap) AS normal_gap_seconds
FROM gaps WHERE gap <= 1800 GROUP BY mmsi
"""

# Lower middle gap: rank ceil(n / 2) of the sorted gaps.
VESSEL_CADENCE_LOWER_MEDIAN_SQL = f"""
WITH {_STEPS_SQL}
SELECT mmsi, count(*) AS gaps_counted, quantile_disc(gap, 0.5)::DOUBLE AS normal_gap_seconds
FROM gaps WHERE gap <= 1800 GROUP BY mmsi
"""


def _dark_events_sql(median_expr: str) -> str:
    # confidence = gap / (4 * n) with n = max(normal, 1) = h / 2, so gap / (2h).
    return f"""
WITH {_STEPS_SQL},
cad AS (SELECT mmsi, {median_expr} AS normal FROM gaps WHERE gap <= 1800 GROUP BY mmsi),
ev AS (
    SELECT g.*, coalesce(nullif(c.normal, 0), 1800)::DOUBLE AS normal_gap_seconds,
           round(2 * greatest(coalesce(nullif(c.normal, 0), 1800), 1))::HUGEINT AS h
    FROM gaps g LEFT JOIN cad c USING (mmsi) WHERE g.gap > 1800
)
SELECT mmsi, flag_country, prev_time AS dark_start, event_time AS dark_end, gap AS gap_seconds,
       ((gap * 10 + 30) // 60) / 10 AS gap_minutes,
       prev_lat AS last_latitude, prev_lon AS last_longitude, prev_sog AS last_sog,
       normal_gap_seconds,
       CASE WHEN gap >= 2 * h THEN 1.0 ELSE ((gap * 10000 + h) // (2 * h)) / 10000 END::DOUBLE AS confidence
FROM ev
"""


DARK_EVENTS_SQL = _dark_events_sql("median(gap)")
DARK_EVENTS_LOWER_MEDIAN_SQL = _dark_events_sql("quantile_disc(gap, 0.5)")

DARK_SUMMARY_SQL = f"""
WITH de AS ({DARK_EVENTS_SQL}),
s AS (SELECT count(*) AS n, count(DISTINCT mmsi) AS v,
             sum(round(confidence * 10000))::HUGEINT AS c, max(gap_minutes) AS m FROM de)
SELECT n AS events, v AS vessels,
       CASE WHEN n > 0 THEN ((c + 5 * n) // (10 * n)) / 1000 END::DOUBLE AS avg_confidence,
       m AS max_gap_minutes
FROM s
"""

TOP_DARK_EVENTS_SQL = f"""
WITH de AS ({DARK_EVENTS_SQL})
SELECT row_number() OVER (ORDER BY confidence DESC, gap_minutes DESC, mmsi, dark_start)::INTEGER AS rank,
       mmsi, flag_country, strftime(dark_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS dark_start,
       strftime(dark_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS dark_end, gap_minutes, confidence
FROM de ORDER BY confidence DESC, gap_minutes DESC, mmsi, de.dark_start LIMIT 12
"""

_REGION_CASE = """CASE
        WHEN {lat} BETWEEN 0.4 AND 2.0 AND {lon} BETWEEN 102.8 AND 105.4 THEN 'Singapore & Malacca'
        WHEN {lat} BETWEEN 50.6 AND 52.8 AND {lon} BETWEEN 2.0 AND 5.2 THEN 'Rotterdam & North Sea'
        WHEN {lat} BETWEEN 26.8 AND 30.4 AND {lon} BETWEEN -96.2 AND -92.6 THEN 'Houston & US Gulf'
        WHEN {lat} BETWEEN 24.2 AND 27.8 AND {lon} BETWEEN 53.6 AND 58.2 THEN 'Strait of Hormuz'
        ELSE 'Open water / transit' END"""

DARK_EVENTS_BY_REGION_SQL = f"""
WITH de AS ({DARK_EVENTS_SQL})
SELECT {_REGION_CASE.format(lat="last_latitude", lon="last_longitude")} AS region,
       count(*) AS events, count(DISTINCT mmsi) AS vessels
FROM de GROUP BY 1
"""

DARK_EVENT_DAILY_TREND_SQL = f"""
WITH de AS ({DARK_EVENTS_SQL})
SELECT CAST(dark_start AT TIME ZONE 'UTC' AS DATE) AS day,
       {_REGION_CASE.format(lat="last_latitude", lon="last_longitude")} AS region,
       count(*) AS events, count(DISTINCT mmsi) AS vessels, max(gap_minutes) AS longest_gap_minutes
FROM de GROUP BY 1, 2
"""

FLAG_DARK_RATES_SQL = f"""
WITH de AS ({DARK_EVENTS_SQL}),
t AS (SELECT flag_country, count(DISTINCT mmsi) AS vessels FROM vessel_positions GROUP BY 1),
d AS (SELECT flag_country, count(DISTINCT mmsi) AS dv, count(*) AS ev FROM de GROUP BY 1)
SELECT t.flag_country, vessels, coalesce(dv, 0) AS dark_vessels, coalesce(ev, 0) AS events,
       ((2000 * coalesce(dv, 0) + vessels) // (2 * vessels)) / 1000 AS dark_share
FROM t LEFT JOIN d USING (flag_country)
"""

TANKER_SET_SQL = """
SELECT mmsi, max(ship_type) AS ship_type FROM ship_static WHERE ship_type BETWEEN 80 AND 89 GROUP BY mmsi
"""

TANKER_POSITIONS_SQL = f"""
WITH ts AS ({TANKER_SET_SQL})
SELECT p.mmsi, p.event_time, p.kafka_partition, p.kafka_offset, p.silver_processed_ts,
       p.mmsi IN (SELECT mmsi FROM ts WHERE mmsi IS NOT NULL) AND p.mmsi IS NOT NULL AS is_tanker
FROM vessel_positions p
"""


def _flow_sql(group: str, select_group: str) -> str:
    return f"""
WITH ts AS ({TANKER_SET_SQL}),
vh AS (
    SELECT DISTINCT {select_group}, mmsi FROM vessel_positions
),
c AS (
    SELECT {group}, count(mmsi) AS vessels,
           count(mmsi) FILTER (WHERE mmsi IN (SELECT mmsi FROM ts WHERE mmsi IS NOT NULL)) AS tankers
    FROM vh GROUP BY ALL
)
SELECT {group}, vessels, tankers,
       ((2000 * tankers + greatest(vessels, 1)) // (2 * greatest(vessels, 1))) / 1000 AS tanker_share
FROM c
"""


_HOUR = "make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000)"
TANKER_FLOW_SQL = _flow_sql("hour", f"{_HOUR} AS hour")
REGIONAL_TANKER_FLOW_SQL = _flow_sql(
    "region, hour",
    f"{_REGION_CASE.format(lat='latitude', lon='longitude')} AS region, {_HOUR} AS hour",
)

VESSEL_TRACK_SUMMARY_SQL = """
WITH t AS (
    SELECT mmsi, flag_country, min(event_time) AS first_seen, max(event_time) AS last_seen,
           count(*) AS n_points, min(latitude) AS a, max(latitude) AS b,
           min(longitude) AS c, max(longitude) AS d,
           sum(round(sog * 10))::HUGEINT AS s10, count(sog) AS ns
    FROM vessel_positions GROUP BY mmsi, flag_country
), u AS (
    SELECT *, epoch_us(last_seen) // 1000000 - epoch_us(first_seen) // 1000000 AS span,
           sqrt(pow(60 * (b - a), 2) + pow(60 * (d - c) * cos(radians((a + b) / 2)), 2)) AS spread
    FROM t
)
SELECT mmsi, flag_country, first_seen, last_seen,
       ((span * 100 + 1800) // 3600) / 100 AS span_hours,
       (a + b) / 2 AS center_lat,
       round(spread::DECIMAL(38, 10), 3)::DOUBLE AS spread_nm,
       CASE WHEN ns > 0 THEN ((20 * s10 + ns) // (2 * ns)) / 100 END::DOUBLE AS avg_sog,
       n_points,
       spread <= 2.0 AND span >= 3600 AND ns > 0 AND s10 <= 10 * ns AND n_points >= 5 AS is_floating_storage
FROM u
"""

FLOATING_STORAGE_SQL = f"""
WITH s AS ({VESSEL_TRACK_SUMMARY_SQL}), ts AS ({TANKER_SET_SQL})
SELECT * FROM s WHERE mmsi IN (SELECT mmsi FROM ts WHERE mmsi IS NOT NULL)
"""

TOP_FLOATING_STORAGE_SQL = f"""
WITH fs AS ({FLOATING_STORAGE_SQL})
SELECT row_number() OVER (ORDER BY is_floating_storage DESC, spread_nm, mmsi)::INTEGER AS rank,
       mmsi, flag_country, span_hours, spread_nm, avg_sog, n_points, is_floating_storage
FROM fs ORDER BY rank LIMIT 10
"""

STORAGE_DARK_OVERLAP_SQL = f"""
WITH fs AS ({FLOATING_STORAGE_SQL}), de AS ({DARK_EVENTS_SQL})
SELECT fs.mmsi, fs.flag_country, fs.spread_nm, fs.span_hours,
       count(*) AS dark_events, max(de.gap_minutes) AS longest_gap_minutes
FROM fs JOIN de USING (mmsi) WHERE fs.is_floating_storage
GROUP BY fs.mmsi, fs.flag_country, fs.spread_nm, fs.span_hours
"""

TANKER_SUMMARY_SQL = f"""
WITH ts AS ({TANKER_SET_SQL}), tk AS (SELECT mmsi FROM ts WHERE mmsi IS NOT NULL),
fs AS ({FLOATING_STORAGE_SQL}), fl AS ({TANKER_FLOW_SQL})
SELECT (SELECT count(*) FROM tk) AS tankers_known,
       (SELECT count(DISTINCT mmsi) FROM vessel_positions WHERE mmsi IN (SELECT mmsi FROM tk)) AS tankers_with_position,
       (SELECT count(*) FROM vessel_positions WHERE mmsi IN (SELECT mmsi FROM tk)) AS tanker_positions,
       (SELECT count(*) FILTER (WHERE is_floating_storage) FROM fs) AS storage_candidates,
       (SELECT count(*) FROM fl) AS flow_hours,
       (SELECT CASE WHEN count(*) > 0
                    THEN ((2 * sum(round(tanker_share * 1000))::HUGEINT + count(*)) // (2 * count(*))) / 1000
               END::DOUBLE FROM fl) AS mean_tanker_share
"""

RECENT_FLOW_SQL = f"""
WITH fl AS ({TANKER_FLOW_SQL})
SELECT row_number() OVER (ORDER BY hour DESC)::INTEGER AS rank, strftime(hour, '%m-%d %H:00') AS hour_label,
       vessels, tankers, tanker_share
FROM fl ORDER BY hour DESC LIMIT 12
"""

_LATEST_STATIC_ROWS_SQL = """
SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY mmsi
        ORDER BY event_time DESC NULLS LAST, silver_processed_ts DESC NULLS LAST,
                 kafka_partition DESC NULLS LAST, kafka_offset DESC NULLS LAST) AS rn
    FROM ship_static) WHERE rn = 1
"""

TANKER_CLASS_CONFLICTS_SQL = f"""
WITH ts AS ({TANKER_SET_SQL}), ls AS ({_LATEST_STATIC_ROWS_SQL})
SELECT ts.mmsi, ts.ship_type AS tanker_type, ls.ship_type AS latest_ship_type,
       CASE WHEN ls.ship_type BETWEEN 70 AND 79 THEN 'Cargo (container · bulk)'
            WHEN ls.ship_type BETWEEN 60 AND 69 THEN 'Passenger'
            WHEN ls.ship_type BETWEEN 40 AND 49 THEN 'High-speed craft'
            WHEN ls.ship_type = 30 THEN 'Fishing'
            WHEN ls.ship_type IN (31, 32, 52) THEN 'Tug & tow'
            WHEN ls.ship_type BETWEEN 33 AND 35 OR ls.ship_type IN (50, 51)
                 OR ls.ship_type BETWEEN 53 AND 58 THEN 'Service / port craft'
            WHEN ls.ship_type IN (36, 37) THEN 'Pleasure / sailing'
            ELSE 'Unknown / other' END AS category
FROM ts JOIN ls USING (mmsi)
WHERE ts.mmsi IS NOT NULL AND NOT coalesce(ls.ship_type BETWEEN 80 AND 89, false)
"""

TANKER_DESTINATIONS_SQL = f"""
WITH ts AS ({TANKER_SET_SQL})
SELECT destination, count(DISTINCT mmsi) AS tankers FROM ship_static
WHERE destination IS NOT NULL AND mmsi IN (SELECT mmsi FROM ts WHERE mmsi IS NOT NULL)
GROUP BY destination
"""
