"""Silver jobs over a data folder: conformed positions, quarantine and static
records from the frame log, and checks of the conformed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.operators import audits, bronze, conform, report, tracks
from seatrack.plans.common import (
    folder,
    positions_from_log,
    quarantine_from_log,
    static_from_log,
)
from seatrack.schemas import LOG_SCHEMA, POSITION_SCHEMA
from seatrack.session import fresh_folder
from seatrack.sources.log import read_frames
from seatrack.sources.sinks import drain
from seatrack.sources.tables import read_table, table_path
from seatrack.streaming.silver import LateRows, run_positions_stream


def silver_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position reports conformed from the log: parsed, gated, one row per vessel
    and second, with flag state. The batch form keeps late rows."""
    return positions_from_log(folder(spark, data_dir))[0]


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position frames failing the quality gate, tagged with the first rule broken."""
    return quarantine_from_log(folder(spark, data_dir))


def silver_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static and voyage frames conformed from the log, every frame kept."""
    return static_from_log(folder(spark, data_dir))


def frame_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many log records became positions, duplicates, quarantined rows, static
    rows, or reached no silver table."""
    return conform.frame_outcomes(bronze.to_bronze(folder(spark, data_dir).ais_log))


def normalized_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw destination in static frames with its cleaned text and port."""
    f = folder(spark, data_dir)
    static = conform.static_reports(conform.parse_frames(bronze.to_bronze(f.ais_log)))
    return conform.normalized_destinations(static, f.port_aliases)


def quarantine_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of position frames the gate rejects, from one pass over the log."""
    outcomes = conform.frame_outcomes(bronze.to_bronze(folder(spark, data_dir).ais_log))
    return report.quarantine_rate_from_outcomes(outcomes)


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top reasons for rejection."""
    return report.quarantine_reasons(quarantine_from_log(folder(spark, data_dir)))


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in bronze, the three silver tables (counted in one pass over the log)
    and gold dark events. A missing table counts 0."""
    f = folder(spark, data_dir)
    log = read_table(spark, table_path(f.folder, "ais_log"), schema=LOG_SCHEMA, optional=True)
    positions = read_table(spark, table_path(f.folder, "vessel_positions"), schema=POSITION_SCHEMA, optional=True)
    outcomes = conform.frame_outcomes(bronze.to_bronze(log))
    return report.layer_counts_from_outcomes(log, outcomes, tracks.dark_events(positions))


def dedup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed positions reduced to one row per vessel and second."""
    return conform.dedup_positions(folder(spark, data_dir).vessel_positions)


def silver_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel-and-second keys held by more than one conformed position row."""
    return audits.duplicate_groups(folder(spark, data_dir).vessel_positions, ["mmsi", "event_time"])


def newest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recently processed conformed position rows."""
    return report.newest_positions(folder(spark, data_dir).vessel_positions)


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How current each layer is."""
    return report.freshness(folder(spark, data_dir).vessel_positions)


def _positions_stream(spark: SparkSession, data_dir: str) -> str:
    """Run the positions stream over the folder's log; returns the path of its table."""
    f = folder(spark, data_dir)
    out = fresh_folder(spark, "positions-stream")
    log = read_frames(spark, "files", path=table_path(f.folder, "ais_log"))
    drain([run_positions_stream(log, f.flag_registry, f"{out}/positions", f"{out}/_checkpoint")])
    return f"{out}/positions"


def silver_positions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions conformed by the stream: 2-hour watermark, cross-batch deduplication."""
    return spark.read.parquet(_positions_stream(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str, batches: int = 6) -> DataFrame:
    """How many position rows the stream drops behind its watermark, and how many it keeps.

    A stored log is no stream: read at once, nothing in it is late. So it is replayed in the
    order in which its records arrived, cut into ``batches`` of about equal size, and the
    stream goes on from its checkpoint after each.
    """
    f = folder(spark, data_dir)
    out, late = fresh_folder(spark, "late-rows"), LateRows()
    arrived = F.unix_seconds("timestamp")
    shares = [i / batches for i in range(1, batches)]
    cuts = f.ais_log.select(arrived.cast("double").alias("arrived")).approxQuantile("arrived", shares, 0.001)
    dropped, bounds = 0, [-float("inf"), *cuts, float("inf")]
    spark.streams.addListener(late)
    try:
        for low, high in zip(bounds, bounds[1:]):
            f.ais_log.where((arrived > low) & (arrived <= high)).write.mode("append").parquet(f"{out}/log")
            log = read_frames(spark, "files", path=f"{out}/log")
            query = run_positions_stream(log, f.flag_registry, f"{out}/positions", f"{out}/_checkpoint")
            drain([query])
            dropped += late.count(query)
    finally:
        spark.streams.removeListener(late)
    kept = spark.read.parquet(f"{out}/positions").agg(F.count("*").alias("positions"))
    return kept.select(F.lit(dropped).cast("long").alias("late_rows"), "positions", F.lit(batches).cast("long").alias("batches"))


# ---- DuckDB SQL over the same tables, used by the tests ------------------
# Frames are parsed with DuckDB's JSON functions; a value of the wrong JSON type is
# NULL, as in the frame schema.

_NUM = "('DOUBLE', 'BIGINT', 'UBIGINT')"
_INT = "('BIGINT', 'UBIGINT')"

_FRAMES_SQL = f"""
raw AS (
    SELECT decode(value) AS v, "partition" AS kafka_partition, "offset" AS kafka_offset FROM ais_log
),
js AS (SELECT *, CASE WHEN json_valid(v) THEN v::JSON END AS j FROM raw),
frames AS (
    SELECT kafka_partition, kafka_offset,
           CASE WHEN json_type(j, '$.MessageType') = 'VARCHAR'
                THEN json_extract_string(j, '$.MessageType') END AS mtype,
           CASE WHEN json_type(j, '$.MetaData.MMSI') IN {_INT}
                THEN TRY_CAST(json_extract_string(j, '$.MetaData.MMSI') AS BIGINT) END AS mmsi,
           CASE WHEN json_type(j, '$.MetaData.ShipName') = 'VARCHAR'
                THEN json_extract_string(j, '$.MetaData.ShipName') END AS meta_name,
           try_strptime(regexp_extract(json_extract_string(j, '$.MetaData.time_utc'),
                        '^(\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}})', 1),
                        '%Y-%m-%d %H:%M:%S') AS event_time,
           CASE WHEN json_type(j, '$.Message.PositionReport.Latitude') IN {_NUM}
                THEN json_extract_string(j, '$.Message.PositionReport.Latitude')::DOUBLE END AS latitude,
           CASE WHEN json_type(j, '$.Message.PositionReport.Longitude') IN {_NUM}
                THEN json_extract_string(j, '$.Message.PositionReport.Longitude')::DOUBLE END AS longitude,
           CASE WHEN json_type(j, '$.Message.PositionReport.Sog') IN {_NUM}
                THEN json_extract_string(j, '$.Message.PositionReport.Sog')::DOUBLE END AS sog,
           CASE WHEN json_type(j, '$.Message.ShipStaticData.Name') = 'VARCHAR'
                THEN json_extract_string(j, '$.Message.ShipStaticData.Name') END AS body_name,
           CASE WHEN json_type(j, '$.Message.ShipStaticData.Type') IN {_INT}
                THEN TRY_CAST(json_extract_string(j, '$.Message.ShipStaticData.Type') AS INTEGER) END AS ship_type,
           CASE WHEN json_type(j, '$.Message.ShipStaticData.ImoNumber') IN {_INT}
                THEN TRY_CAST(json_extract_string(j, '$.Message.ShipStaticData.ImoNumber') AS BIGINT) END AS imo,
           CASE WHEN json_type(j, '$.Message.ShipStaticData.MaximumStaticDraught') IN {_NUM}
                THEN json_extract_string(j, '$.Message.ShipStaticData.MaximumStaticDraught')::DOUBLE
                END AS max_draught,
           CASE WHEN json_type(j, '$.Message.ShipStaticData.Destination') = 'VARCHAR'
                THEN json_extract_string(j, '$.Message.ShipStaticData.Destination') END AS destination_raw
    FROM js
),
tagged AS (
    SELECT *,
           CASE WHEN regexp_full_match(CAST(mmsi AS VARCHAR), '[2-7][0-9]{{8}}')
                THEN substr(CAST(mmsi AS VARCHAR), 1, 3) END AS mid
    FROM frames
),
reasons AS (
    SELECT *,
           CASE WHEN mid IS NULL THEN 'INVALID_MMSI'
                WHEN event_time IS NULL THEN 'BAD_EVENT_TIME'
                WHEN latitude IS NULL OR isnan(latitude) OR latitude NOT BETWEEN -90 AND 90 THEN 'BAD_LAT'
                WHEN longitude IS NULL OR isnan(longitude) OR longitude NOT BETWEEN -180 AND 180 THEN 'BAD_LON'
                WHEN latitude = 0 AND longitude = 0 THEN 'NULL_ISLAND'
                WHEN sog IS NOT NULL AND (isnan(sog) OR sog < 0 OR sog > 102.3) THEN 'IMPLAUSIBLE_SOG'
           END AS reason_code
    FROM tagged WHERE mtype = 'PositionReport'
)"""

SILVER_QUARANTINE_SQL = f"""
WITH {_FRAMES_SQL}
SELECT mmsi, event_time, latitude, longitude, sog, reason_code, kafka_partition, kafka_offset
FROM reasons WHERE reason_code IS NOT NULL
"""

# Which same-second frame survives is open, so only the key and the columns that
# follow from it are compared.
SILVER_POSITION_KEYS_SQL = f"""
WITH {_FRAMES_SQL}
SELECT DISTINCT r.mmsi, r.event_time, r.mid, coalesce(f.flag_country, 'Unknown') AS flag_country
FROM reasons r LEFT JOIN flag_registry f ON r.mid = f.mid
WHERE reason_code IS NULL
"""

_CLEANED = (
    "trim(regexp_replace(replace(replace(upper(coalesce({raw}, '')), 'ß', 'SS'), 'ẞ', 'SS'), '[^A-Z0-9]+', ' ', 'g'))"
)
_PLACEHOLDERS = "('', 'UNKNOWN', 'NA', 'N A', 'NIL', 'NONE', 'ORDER', 'ORDERS', 'FOR ORDER')"

SILVER_STATIC_SQL = f"""
WITH {_FRAMES_SQL},
st AS (
    SELECT *, {_CLEANED.format(raw="destination_raw")} AS cleaned FROM tagged WHERE mtype = 'ShipStaticData'
)
SELECT st.mid, st.mmsi, coalesce(body_name, meta_name) AS ship_name, imo, ship_type, destination_raw,
       max_draught, event_time,
       CASE WHEN cleaned IN {_PLACEHOLDERS} THEN NULL ELSE coalesce(pa.port, cleaned) END AS destination,
       coalesce(fr.flag_country, 'Unknown') AS flag_country, kafka_partition, kafka_offset
FROM st LEFT JOIN port_aliases pa ON pa.alias = st.cleaned
        LEFT JOIN flag_registry fr ON fr.mid = st.mid
"""

NORMALIZED_DESTINATIONS_SQL = f"""
WITH {_FRAMES_SQL},
d AS (SELECT DISTINCT destination_raw FROM tagged WHERE mtype = 'ShipStaticData'),
c AS (SELECT destination_raw, {_CLEANED.format(raw="destination_raw")} AS cleaned FROM d)
SELECT destination_raw, cleaned,
       CASE WHEN cleaned IN {_PLACEHOLDERS} THEN NULL ELSE coalesce(pa.port, cleaned) END AS destination
FROM c LEFT JOIN port_aliases pa ON pa.alias = c.cleaned
"""

FRAME_OUTCOMES_SQL = f"""
WITH {_FRAMES_SQL},
valid AS (SELECT count(*) AS n, count(DISTINCT (mmsi, event_time)) AS k FROM reasons WHERE reason_code IS NULL),
counts AS (
    SELECT (SELECT k FROM valid) AS position,
           (SELECT n - k FROM valid) AS duplicate_position,
           (SELECT count(*) FROM reasons WHERE reason_code IS NOT NULL) AS quarantined,
           (SELECT count(*) FROM frames WHERE mtype = 'ShipStaticData') AS static,
           (SELECT count(*) FROM frames WHERE mtype IS DISTINCT FROM 'ShipStaticData'
                                           AND mtype IS DISTINCT FROM 'PositionReport') AS unrouted
)
SELECT * FROM (
    SELECT 'position' AS outcome, position AS frames FROM counts UNION ALL
    SELECT 'duplicate_position', duplicate_position FROM counts UNION ALL
    SELECT 'quarantined', quarantined FROM counts UNION ALL
    SELECT 'static', static FROM counts UNION ALL
    SELECT 'unrouted', unrouted FROM counts)
"""

QUARANTINE_RATE_SQL = f"""
WITH {_FRAMES_SQL},
c AS (
    SELECT count(DISTINCT (mmsi, event_time)) FILTER (WHERE reason_code IS NULL) AS positions,
           count(*) FILTER (WHERE reason_code IS NOT NULL) AS quarantined
    FROM reasons
)
SELECT positions, quarantined,
       CASE WHEN positions + quarantined = 0 THEN 0.0
            ELSE ((20000 * quarantined + positions + quarantined) // (2 * (positions + quarantined))) / 10000
       END::DOUBLE AS quarantine_rate
FROM c
"""

QUARANTINE_REASONS_SQL = f"""
WITH {_FRAMES_SQL},
c AS (SELECT reason_code, count(*) AS "rows" FROM reasons WHERE reason_code IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY "rows" DESC, reason_code)::INTEGER AS rank, reason_code, "rows"
FROM c ORDER BY rank LIMIT 10
"""

DEDUP_POSITION_KEYS_SQL = """
SELECT DISTINCT mmsi, event_time FROM vessel_positions
"""

SILVER_DUPLICATE_KEYS_SQL = """
SELECT mmsi, event_time, count(*) AS copies FROM vessel_positions GROUP BY 1, 2 HAVING count(*) > 1
"""

NEWEST_POSITIONS_SQL = """
SELECT row_number() OVER (ORDER BY silver_processed_ts DESC, kafka_partition, kafka_offset)::INTEGER AS rank,
       mmsi, event_time, latitude, longitude, sog, flag_country, kafka_partition, kafka_offset,
       silver_processed_ts
FROM vessel_positions ORDER BY rank LIMIT 10
"""

FRESHNESS_SQL = """
SELECT max(event_time) AS latest_event_time, max(bronze_ingest_ts) AS latest_bronze_ingest,
       max(silver_processed_ts) AS latest_silver_processed
FROM vessel_positions
"""


def _layer_counts_sql() -> str:
    # Imported here: the dark-event DuckDB SQL lives beside the gold jobs.
    from seatrack.plans.gold import DARK_EVENTS_SQL

    return f"""
WITH {_FRAMES_SQL},
de AS ({DARK_EVENTS_SQL})
SELECT * FROM (
    SELECT 'bronze' AS layer, (SELECT count(*) FROM ais_log) AS "rows" UNION ALL
    SELECT 'silver_positions', (SELECT count(DISTINCT (mmsi, event_time)) FROM reasons WHERE reason_code IS NULL)
    UNION ALL
    SELECT 'silver_quarantine', (SELECT count(*) FROM reasons WHERE reason_code IS NOT NULL) UNION ALL
    SELECT 'silver_ship_static', (SELECT count(*) FROM frames WHERE mtype = 'ShipStaticData') UNION ALL
    SELECT 'gold_dark_events', (SELECT count(*) FROM de))
"""


LAYER_COUNTS_SQL = _layer_counts_sql()
