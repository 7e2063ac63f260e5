"""Ingest jobs over a data folder: feed capture -> keyed log -> bronze, and log audits.

Each job takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatrack.functions.geo import DEFAULT_SUBSCRIPTION, parse_boxes
from seatrack.operators import audits, bronze, report
from seatrack.plans.common import folder


def keyed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured feed frames as keyed log records ``(key, value, headers)``; no frame
    is dropped. :func:`seatrack.operators.bronze.write_frame_log` publishes them."""
    return bronze.keyed_frames(folder(spark, data_dir).feed_capture)


def subscribe_frames(
    spark: SparkSession,
    data_dir: str,
    boxes: str = DEFAULT_SUBSCRIPTION,
    message_types=bronze.DEFAULT_MESSAGE_TYPES,
) -> DataFrame:
    """Captured frames of the subscribed types inside any subscribed box. The box
    list is validated before the feed is read."""
    parsed = parse_boxes(boxes)
    return bronze.subscribe(folder(spark, data_dir).feed_capture, parsed, message_types)


def feed_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured frames per log key they would get (NULL key as one group)."""
    return audits.key_groups(folder(spark, data_dir).feed_capture)


def land_bronze(spark: SparkSession, data_dir: str, landed_at=None) -> DataFrame:
    """Bronze rows for every log record: raw text, log coordinates, edge receive time
    and landing time. :func:`seatrack.streaming.bronze.land_bronze_stream` runs the
    same projection as a restartable append-only stream."""
    return bronze.to_bronze(folder(spark, data_dir).ais_log, landed_at)


def newest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest landed log records, to check a landing at a glance."""
    return report.newest_bronze(land_bronze(spark, data_dir))


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late position reports reached the log, hour by hour."""
    return audits.feed_delays(land_bronze(spark, data_dir))


def bronze_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records sharing (topic, partition, offset); empty for a valid log."""
    landed = bronze.to_bronze(folder(spark, data_dir).ais_log)
    return audits.duplicate_groups(landed, ["topic", "kafka_partition", "kafka_offset"])


def log_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and share per log key, to size partitions and spot hot vessels."""
    return audits.log_key_load(folder(spark, data_dir).ais_log)


def log_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records whose key disagrees with the MMSI in their own body."""
    return audits.log_key_mismatches(folder(spark, data_dir).ais_log)


def vessel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct log key with its MID and flag state."""
    f = folder(spark, data_dir)
    return audits.vessel_flags(f.ais_log, f.flag_registry)


# ---- DuckDB SQL over the same tables, used by the tests ------------------

# Text of MetaData.MMSI when the frame is a well-formed JSON object.
_KEY_OF = """CASE WHEN json_valid({raw}) AND json_type({raw}::JSON) = 'OBJECT'
                  THEN json_extract_string({raw}::JSON, '$.MetaData.MMSI') END"""

KEYED_FRAMES_SQL = f"""
SELECT encode({_KEY_OF.format(raw="raw_frame")}) AS key,
       encode(raw_frame) AS value,
       [{{'key': 'ingest_ts', 'value': encode(received_at)}}] AS headers
FROM feed_capture
"""

FEED_KEY_GROUPS_SQL = f"""
SELECT {_KEY_OF.format(raw="raw_frame")} AS key_text, count(*) AS frames FROM feed_capture GROUP BY 1
"""

_NUMBER = "('DOUBLE', 'BIGINT', 'UBIGINT')"

SUBSCRIBE_FRAMES_SQL = f"""
WITH f AS (
    SELECT raw_frame, received_at,
           CASE WHEN json_valid(raw_frame) AND json_type(raw_frame::JSON) = 'OBJECT' THEN raw_frame::JSON END AS j
    FROM feed_capture
), g AS (
    SELECT raw_frame, received_at,
           json_extract_string(j, '$.MessageType') AS mtype,
           json_type(j, '$.MessageType') AS mtype_type,
           CASE WHEN json_type(j, '$.MetaData.latitude') IN {_NUMBER}
                THEN json_extract_string(j, '$.MetaData.latitude')::DOUBLE END AS lat,
           CASE WHEN json_type(j, '$.MetaData.longitude') IN {_NUMBER}
                THEN json_extract_string(j, '$.MetaData.longitude')::DOUBLE END AS lon
    FROM f
)
SELECT raw_frame, received_at FROM g
WHERE mtype_type = 'VARCHAR' AND mtype IN ('PositionReport', 'ShipStaticData')
  AND lat BETWEEN 1.05 AND 1.45 AND lon BETWEEN 103.5 AND 104.1
"""

LAND_BRONZE_SQL = """
SELECT decode(value) AS raw_payload, topic, "partition" AS kafka_partition, "offset" AS kafka_offset,
       "timestamp" AS kafka_timestamp,
       decode(list_filter(headers, lambda h: h.key = 'ingest_ts')[1].value) AS edge_ingest_ts
FROM ais_log
"""

NEWEST_BRONZE_SQL = f"""
SELECT row_number() OVER (ORDER BY kafka_timestamp DESC, topic, kafka_partition, kafka_offset)::INTEGER AS rank, *
FROM ({LAND_BRONZE_SQL}) QUALIFY rank <= 10
"""

FEED_DELAYS_SQL = """
WITH raw AS (SELECT "timestamp" AS t, decode(value) AS v FROM ais_log),
js AS (SELECT t, CASE WHEN json_valid(v) THEN v::JSON END AS j FROM raw),
d AS (
    SELECT date_trunc('hour', t) AS hour,
           (floor(epoch(t)) - epoch(try_strptime(
               regexp_extract(json_extract_string(j, '$.MetaData.time_utc'), '^([0-9-]{10} [0-9:]{8})', 1),
               '%Y-%m-%d %H:%M:%S')))::BIGINT AS delay
    FROM js WHERE json_extract_string(j, '$.MessageType') = 'PositionReport'
)
SELECT hour, count(*) AS frames, median(delay) AS median_delay, max(delay) AS max_delay,
       count(*) FILTER (delay >= 7200) AS late_frames, count(*) FILTER (delay < 0) AS future_frames
FROM d WHERE delay IS NOT NULL GROUP BY hour
"""

BRONZE_OFFSET_AUDIT_SQL = """
SELECT topic, "partition" AS kafka_partition, "offset" AS kafka_offset, count(*) AS copies
FROM ais_log GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

LOG_KEY_LOAD_SQL = """
WITH c AS (SELECT decode(key) AS key_text, count(*) AS frames FROM ais_log GROUP BY 1)
SELECT key_text, frames, frames / (SELECT count(*) FROM ais_log) AS share FROM c
"""

LOG_KEY_MISMATCHES_SQL = f"""
WITH k AS (
    SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, decode(key) AS key_text,
           {_KEY_OF.format(raw="decode(value)")} AS expected_key
    FROM ais_log
)
SELECT * FROM k WHERE key_text IS DISTINCT FROM expected_key
"""

VESSEL_FLAGS_SQL = """
WITH k AS (SELECT DISTINCT decode(key) AS mmsi_text FROM ais_log WHERE key IS NOT NULL),
m AS (
    SELECT mmsi_text, regexp_replace(mmsi_text, '^\\s+|\\s+$', '', 'g') AS t FROM k
)
SELECT mmsi_text, CASE WHEN regexp_full_match(t, '[2-7][0-9]{8}') THEN substr(t, 1, 3) END AS mid,
       coalesce(f.flag_country, 'Unknown') AS flag_country
FROM m LEFT JOIN flag_registry f
  ON f.mid = CASE WHEN regexp_full_match(t, '[2-7][0-9]{8}') THEN substr(t, 1, 3) END
"""
