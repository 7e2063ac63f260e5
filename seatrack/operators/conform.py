"""Bronze -> silver: parse, flatten, quality-gate, deduplicate and enrich frames.

All functions take and return DataFrames and work unchanged on streams, except
:func:`dedup_positions`, which picks the streaming or batch form itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrack.functions.destinations import clean_destination, null_if_placeholder
from seatrack.functions.frames import event_time, is_json_object
from seatrack.functions.ids import mmsi_mid
from seatrack.schemas import FRAME_SCHEMA, POSITION_COLUMNS, QUARANTINE_COLUMNS, STATIC_COLUMNS
from seatrack.sources.dimensions import alias_dimension, broadcast_if_small, flag_dimension

POSITION_REPORT = "PositionReport"
SHIP_STATIC = "ShipStaticData"
UNKNOWN_FLAG = "Unknown"
MAX_SOG = 102.3  # knots; 102.3 itself is the "not available" code and passes

# Quality rules in order of precedence; a row carries the first it breaks.
REASON_CODES = (
    "INVALID_MMSI",
    "BAD_EVENT_TIME",
    "BAD_LAT",
    "BAD_LON",
    "NULL_ISLAND",
    "IMPLAUSIBLE_SOG",
)


def parse_frames(bronze: DataFrame, payload_col: str = "raw_payload") -> DataFrame:
    """Parse each payload with the fixed frame schema into column ``f``.

    Text that is not a well-formed JSON object gives all-NULL fields; a field of the
    wrong JSON type (a quoted MMSI) nulls only itself. Log coordinates and landing
    time ride along.
    """
    carried = [c for c in ("kafka_partition", "kafka_offset", "kafka_timestamp", "bronze_ingest_ts") if c in bronze.columns]
    raw = F.col(payload_col)
    # Parse once per row. Filters on parsed fields (message type, quality gate)
    # would otherwise be pushed down and inlined with a fresh parse per field;
    # the one-element generator is a boundary they are not pushed across.
    staged = bronze.select(F.from_json(raw, FRAME_SCHEMA).alias("_parsed"), is_json_object(raw).alias("_ok"), *carried)
    frame = F.when(F.col("_ok"), F.col("_parsed"))
    return staged.select(F.inline(F.array(F.struct(frame.alias("f"), *carried))))


def position_reports(parsed: DataFrame) -> DataFrame:
    """Flatten ``PositionReport`` frames. Id, name and time come from ``MetaData``;
    coordinates, speed, course, heading and status from the report body."""
    body = F.col("f.Message.PositionReport")
    meta = F.col("f.MetaData")
    return parsed.where(F.col("f.MessageType") == POSITION_REPORT).select(
        meta["MMSI"].alias("mmsi"),
        meta["ShipName"].alias("ship_name"),
        event_time(meta["time_utc"]).alias("event_time"),
        body["Latitude"].alias("latitude"),
        body["Longitude"].alias("longitude"),
        body["Sog"].alias("sog"),
        body["Cog"].alias("cog"),
        body["TrueHeading"].alias("true_heading"),
        body["NavigationalStatus"].alias("nav_status"),
        mmsi_mid(meta["MMSI"]).alias("mid"),
        *[c for c in parsed.columns if c != "f"],
    )


def reason_code(mid="mid", event_time_col="event_time", lat="latitude", lon="longitude", sog="sog"):
    """First failing quality rule of a position row, or NULL when it passes.

    Range limits are inclusive; a NULL speed and the 102.3 "not available" code
    pass, NaN does not.
    """
    m, t, la, lo, s = (F.col(c) if isinstance(c, str) else c for c in (mid, event_time_col, lat, lon, sog))
    return (
        F.when(m.isNull(), F.lit("INVALID_MMSI"))
        .when(t.isNull(), F.lit("BAD_EVENT_TIME"))
        .when(la.isNull() | F.isnan(la) | ~la.between(-90.0, 90.0), F.lit("BAD_LAT"))
        .when(lo.isNull() | F.isnan(lo) | ~lo.between(-180.0, 180.0), F.lit("BAD_LON"))
        .when((la == 0.0) & (lo == 0.0), F.lit("NULL_ISLAND"))
        .when(s.isNotNull() & (F.isnan(s) | (s < 0.0) | (s > MAX_SOG)), F.lit("IMPLAUSIBLE_SOG"))
    )


def with_reason_code(positions: DataFrame) -> DataFrame:
    """Tag each flattened position row with its first failing rule (or NULL)."""
    return positions.withColumn("reason_code", reason_code())


def split_quarantine(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) by whether ``reason_code`` is NULL. Rejects keep their log
    coordinates and are not deduplicated."""
    valid = tagged.where(F.col("reason_code").isNull()).drop("reason_code")
    rejected = tagged.where(F.col("reason_code").isNotNull())
    return valid, rejected


def with_lateness(stream: DataFrame, delay: str = "2 hours", time_col: str = "event_time", log_col: str = "kafka_timestamp") -> DataFrame:
    """Watermark on ``seen_time``: the event time, or the log's append time if that is
    earlier. Rows more than ``delay`` behind the newest may be dropped by stateful
    operators downstream. A report dated years ahead thus counts as sent when it was
    logged, and cannot make the stream drop what follows."""
    seen = F.least(time_col, log_col) if log_col in stream.columns else F.col(time_col)
    return stream.withColumn("seen_time", seen).withWatermark("seen_time", delay)


def dedup_positions(
    valid: DataFrame,
    keys=("mmsi", "event_time"),
    watermark: str = "2 hours",
    order=("kafka_partition", "kafka_offset"),
) -> DataFrame:
    """One row per vessel per second.

    On a stream: event-time watermark (applied here, after the quality gate, so
    rejected rows cannot advance it) and deduplication across micro-batches and
    restarts; rows behind the watermark are dropped. In batch: the row with the
    lowest log position survives, and late rows are kept. Partial top-1 runs before
    the shuffle, so a vessel flooding one second costs one row per task.
    """
    keys = list(keys)
    if valid.isStreaming:
        return with_lateness(valid, watermark, keys[-1]).dropDuplicatesWithinWatermark(keys).drop("seen_time")
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_flag(df: DataFrame, registry: DataFrame, mid_col: str = "mid") -> DataFrame:
    """Add ``flag_country`` by MID; an invalid or unlisted MID gives 'Unknown'."""
    dim = broadcast_if_small(flag_dimension(registry)).withColumnRenamed("mid", "_dim_mid")
    joined = df.join(dim, F.col(mid_col) == F.col("_dim_mid"), "left").drop("_dim_mid")
    return joined.withColumn("flag_country", F.coalesce(F.col("flag_country"), F.lit(UNKNOWN_FLAG)))


def with_destination(df: DataFrame, aliases: DataFrame, raw_col: str = "destination_raw") -> DataFrame:
    """Add ``destination``: the cleaned text with placeholders as NULL, replaced by
    its port when the cleaned text is exactly a known alias."""
    dim = broadcast_if_small(alias_dimension(aliases))
    keyed = df.withColumn("_dest_key", null_if_placeholder(clean_destination(F.col(raw_col))))
    joined = keyed.join(dim, F.col("_dest_key") == F.col("alias"), "left")
    return joined.withColumn("destination", F.coalesce(F.col("port"), F.col("_dest_key"))).drop(
        "_dest_key", "alias", "port"
    )


def normalized_destinations(static_frames: DataFrame, aliases: DataFrame, raw_col: str = "destination_raw") -> DataFrame:
    """Distinct raw destinations with their cleaned text and normalised port."""
    distinct = static_frames.select(F.col(raw_col).alias("destination_raw")).distinct()
    cleaned = distinct.withColumn("cleaned", clean_destination(F.col("destination_raw")))
    return with_destination(cleaned, aliases).select("destination_raw", "cleaned", "destination")


def static_reports(parsed: DataFrame) -> DataFrame:
    """Flatten ``ShipStaticData`` frames. The name is the body's, falling back to
    ``MetaData.ShipName`` only when NULL, untrimmed. Ids are not validated."""
    body = F.col("f.Message.ShipStaticData")
    meta = F.col("f.MetaData")
    return parsed.where(F.col("f.MessageType") == SHIP_STATIC).select(
        mmsi_mid(meta["MMSI"]).alias("mid"),
        meta["MMSI"].alias("mmsi"),
        F.coalesce(body["Name"], meta["ShipName"]).alias("ship_name"),
        body["ImoNumber"].alias("imo"),
        body["Type"].alias("ship_type"),
        body["Destination"].alias("destination_raw"),
        body["MaximumStaticDraught"].alias("max_draught"),
        event_time(meta["time_utc"]).alias("event_time"),
        "bronze_ingest_ts",
        "kafka_partition",
        "kafka_offset",
    )


def _stamp(processed_at):
    return F.current_timestamp() if processed_at is None else F.lit(processed_at).cast("timestamp")


def conform_positions(
    bronze: DataFrame,
    registry: DataFrame,
    *,
    watermark: str = "2 hours",
    processed_at=None,
) -> tuple[DataFrame, DataFrame]:
    """Bronze rows -> (silver positions, quarantine).

    Parse, flatten, tag with the first failing rule, route rejects aside, then
    deduplicate valid rows per (mmsi, event_time), add the flag state and stamp.
    """
    tagged = with_reason_code(position_reports(parse_frames(bronze)))
    valid, rejected = split_quarantine(tagged)
    stamp = _stamp(processed_at)
    positions = (
        with_flag(dedup_positions(valid, watermark=watermark), registry)
        .withColumn("silver_processed_ts", stamp)
        .select(*POSITION_COLUMNS)
    )
    quarantine = rejected.withColumn("silver_processed_ts", stamp).select(*QUARANTINE_COLUMNS)
    return positions, quarantine


def conform_quarantine(bronze: DataFrame, *, processed_at=None) -> DataFrame:
    """Bronze rows -> quarantine only: position frames failing the gate."""
    rejected = split_quarantine(with_reason_code(position_reports(parse_frames(bronze))))[1]
    return rejected.withColumn("silver_processed_ts", _stamp(processed_at)).select(*QUARANTINE_COLUMNS)


def conform_static(bronze: DataFrame, registry: DataFrame, aliases: DataFrame, *, processed_at=None) -> DataFrame:
    """Bronze rows -> silver static records: flatten, normalise destination, add
    flag, stamp. No quality gate and no deduplication: invalid ids and NULL times
    remain, as every static report is evidence about a vessel."""
    static = static_reports(parse_frames(bronze))
    enriched = with_flag(with_destination(static, aliases), registry)
    return enriched.withColumn("silver_processed_ts", _stamp(processed_at)).select(*STATIC_COLUMNS)


def frame_kind(parsed: DataFrame) -> DataFrame:
    """Route every parsed record: 'static', 'unrouted' (other or missing type, bad
    JSON), 'quarantined', or 'valid' position; keeps the dedup key."""
    meta = F.col("f.MetaData")
    body = F.col("f.Message.PositionReport")
    mtype = F.col("f.MessageType")
    mid = mmsi_mid(meta["MMSI"])
    t = event_time(meta["time_utc"])
    reason = reason_code(mid, t, body["Latitude"], body["Longitude"], body["Sog"])
    kind = (
        F.when(mtype == SHIP_STATIC, F.lit("static"))
        .when(F.coalesce(mtype != POSITION_REPORT, F.lit(True)), F.lit("unrouted"))
        .when(reason.isNotNull(), F.lit("quarantined"))
        .otherwise(F.lit("valid"))
    )
    return parsed.select(kind.alias("kind"), meta["MMSI"].alias("mmsi"), t.alias("event_time"))


def frame_outcomes(bronze: DataFrame) -> DataFrame:
    """Reconcile bronze with silver: every record gets one of five outcomes
    ('position', 'duplicate_position', 'quarantined', 'static', 'unrouted').

    One aggregate pass: the kept positions are the distinct valid keys, duplicates
    the remaining valid frames. All five rows are present, with 0 when empty.
    """
    kinds = frame_kind(parse_frames(bronze))
    valid_key = F.when(F.col("kind") == "valid", F.struct("mmsi", "event_time"))
    totals = kinds.agg(
        F.count_if(F.col("kind") == "valid").alias("valid"),
        F.count_distinct(valid_key).alias("position"),
        F.count_if(F.col("kind") == "quarantined").alias("quarantined"),
        F.count_if(F.col("kind") == "static").alias("static"),
        F.count_if(F.col("kind") == "unrouted").alias("unrouted"),
    )
    return totals.select(
        F.expr(
            "stack(5, 'position', position, 'duplicate_position', valid - position, "
            "'quarantined', quarantined, 'static', static, 'unrouted', unrouted) as (outcome, frames)"
        )
    ).select("outcome", F.col("frames").cast("long"))
