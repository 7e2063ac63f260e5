"""Fixed schemas: the JSON frame, the frame log and the stored layers.

Schemas are declared, never inferred, so a malformed frame cannot change a table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The frame as JSON text. Field names are case-sensitive. Only the fields the jobs
# use are declared; unknown fields are ignored by the parser.
FRAME_SCHEMA = (
    "struct<"
    "MessageType:string,"
    "MetaData:struct<MMSI:bigint,ShipName:string,latitude:double,longitude:double,time_utc:string>,"
    "Message:struct<"
    "PositionReport:struct<Latitude:double,Longitude:double,Sog:double,Cog:double,"
    "TrueHeading:int,NavigationalStatus:int>,"
    "ShipStaticData:struct<Name:string,Destination:string,Type:int,ImoNumber:bigint,"
    "MaximumStaticDraught:double>"
    ">>"
)

# Same frame, reading MetaData.MMSI as text: a number gives its digits, a string its
# content. Used to derive log keys without validating the id.
FRAME_KEY_SCHEMA = "struct<MetaData:struct<MMSI:string>>"

# Position frames only need the message type and the frame's own coordinates for
# subscription filtering.
FRAME_BOX_SCHEMA = "struct<MessageType:string,MetaData:struct<latitude:double,longitude:double>>"

HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

# A frame log record, as a Kafka-compatible source delivers it.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("headers", HEADER_TYPE),
    ]
)

BRONZE_COLUMNS = [
    "raw_payload",
    "topic",
    "kafka_partition",
    "kafka_offset",
    "kafka_timestamp",
    "edge_ingest_ts",
    "bronze_ingest_ts",
]

POSITION_SCHEMA = (
    "mid string, mmsi bigint, ship_name string, event_time timestamp, latitude double, longitude double, "
    "sog double, cog double, true_heading int, nav_status int, kafka_partition int, kafka_offset bigint, "
    "bronze_ingest_ts timestamp, flag_country string, silver_processed_ts timestamp"
)

POSITION_COLUMNS = [
    "mid",
    "mmsi",
    "ship_name",
    "event_time",
    "latitude",
    "longitude",
    "sog",
    "cog",
    "true_heading",
    "nav_status",
    "kafka_partition",
    "kafka_offset",
    "bronze_ingest_ts",
    "flag_country",
    "silver_processed_ts",
]

QUARANTINE_COLUMNS = [
    "mmsi",
    "event_time",
    "latitude",
    "longitude",
    "sog",
    "reason_code",
    "kafka_partition",
    "kafka_offset",
    "silver_processed_ts",
]

STATIC_COLUMNS = [
    "mid",
    "mmsi",
    "ship_name",
    "imo",
    "ship_type",
    "destination_raw",
    "max_draught",
    "event_time",
    "bronze_ingest_ts",
    "destination",
    "flag_country",
    "silver_processed_ts",
    "kafka_partition",
    "kafka_offset",
]

DARK_EVENT_COLUMNS = [
    "mmsi",
    "flag_country",
    "dark_start",
    "dark_end",
    "gap_seconds",
    "gap_minutes",
    "last_latitude",
    "last_longitude",
    "last_sog",
    "normal_gap_seconds",
    "confidence",
    "gold_computed_ts",
]

FLOATING_STORAGE_COLUMNS = [
    "mmsi",
    "flag_country",
    "first_seen",
    "last_seen",
    "span_hours",
    "center_lat",
    "spread_nm",
    "avg_sog",
    "n_points",
    "is_floating_storage",
    "gold_computed_ts",
]
