"""The refresh: land bronze, update silver incrementally, then recompute gold and
the metrics document, in one Spark application, stopping at the first failure.

Bronze and silver are append-only streams run to completion (``availableNow``),
each with its own checkpoint in the lake, so a rerun picks up only new log
records. Gold is recomputed from all of silver on every run -- a new report can
change a vessel's cadence behind old dark periods, and a new static record can
relabel old hours -- and each gold table is replaced whole.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrack.operators import audits, conform, report, tankers, tracks
from seatrack.plans.common import folder
from seatrack.plans.export import export_document
from seatrack.schemas import BRONZE_COLUMNS
from seatrack.session import fresh_folder
from seatrack.sources.log import read_frames
from seatrack.sources.sinks import drain, overwrite_table
from seatrack.sources.tables import read_table, table_path
from seatrack.streaming.bronze import land_bronze_stream
from seatrack.streaming.silver import BRONZE_SCHEMA, LateRows, SilverPaths, start_silver


@dataclass(frozen=True)
class Lake:
    """Table locations below one root folder."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/ais_raw"

    @property
    def silver(self) -> SilverPaths:
        return SilverPaths.under(self.root)

    @property
    def dark_events(self) -> str:
        return f"{self.root}/gold/dark_events"

    @property
    def tanker_flow(self) -> str:
        return f"{self.root}/gold/tanker_flow"

    @property
    def floating_storage(self) -> str:
        return f"{self.root}/gold/floating_storage"

    @property
    def metrics(self) -> str:
        return f"{self.root}/report/metrics"

    @property
    def bronze_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/bronze"


@dataclass(frozen=True)
class RefreshParams:
    """Job parameters; the defaults are the production settings."""

    watermark: str = "2 hours"
    dark_threshold_s: int = 1800
    dark_multiplier: float = 4.0
    storage_radius_nm: float = 2.0
    storage_min_span_s: int = 3600
    storage_max_avg_sog: float = 1.0
    storage_min_points: int = 5


def silver_tables(
    spark: SparkSession, lake: Lake, registry: DataFrame, aliases: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Positions, quarantine and static records of a lake. A log without such frames
    leaves a table without files, so the columns are given."""
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    kept, rejected = conform.conform_positions(empty, registry)
    static = conform.conform_static(empty, registry, aliases)
    tables = [(lake.silver.positions, kept), (lake.silver.quarantine, rejected), (lake.silver.static, static)]
    return tuple(read_table(spark, path, schema=like.schema.add("event_date", "date")) for path, like in tables)


def lake_rows(spark: SparkSession, lake: Lake, registry: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rows in bronze and each silver table, and how many of them repeat another row's log
    record (positions: its vessel and second), which a refresh must never add."""
    positions, quarantine, static = silver_tables(spark, lake, registry, aliases)
    bronze = read_table(spark, lake.bronze, schema=BRONZE_SCHEMA)
    record = ["kafka_partition", "kafka_offset"]
    counts = [
        ("bronze", bronze, ["topic", *record]),
        ("silver_positions", positions, ["mmsi", "event_time"]),
        ("silver_quarantine", quarantine, record),
        ("silver_ship_static", static, record),
    ]
    rows = [
        table.groupBy(*key).agg(F.count("*").alias("n")).agg(
            F.lit(layer).alias("layer"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_rows"),
        )
        for layer, table, key in counts
    ]
    return reduce(DataFrame.unionByName, rows)


def changed_days(table: DataFrame, day: str, stamp: str, since: dt.datetime) -> DataFrame:
    """The day folders of a table that got rows since a time, whole; all others are skipped.

    The days are few, so they come to Spark's driver. Copies of a record share its day.
    """
    days = table.where(F.col(stamp) >= F.lit(since)).select(day).distinct().collect()
    chosen = F.col(day).isin([d[0] for d in days if d[0] is not None])
    return table.where(chosen | F.col(day).isNull() if (None,) in map(tuple, days) else chosen)


def run_refresh(
    spark: SparkSession,
    log_stream: DataFrame,
    lake: Lake,
    registry: DataFrame,
    aliases: DataFrame,
    params: RefreshParams = RefreshParams(),
) -> list[tuple[str, str, float, float]]:
    """Run every stage in order; returns ``(stage, detail, value, seconds)`` rows:
    row counts, duplicate audits, the quarantine rate and late rows per stage. Only the days
    that got new rows are audited for duplicates."""
    out: list[tuple[str, str, float, float]] = []
    since = dt.datetime.now(dt.timezone.utc) - dt.timedelta(seconds=1)

    t = time.time()
    drain([land_bronze_stream(log_stream, lake.bronze, lake.bronze_checkpoint)])
    landed = read_table(spark, lake.bronze, schema=BRONZE_SCHEMA)
    bronze = landed.select(*BRONZE_COLUMNS)
    out.append(("bronze", "rows", bronze.count(), time.time() - t))
    new = changed_days(landed, "log_date", "bronze_ingest_ts", since)
    dupes = audits.duplicate_groups(new, ["topic", "kafka_partition", "kafka_offset"]).count()
    out.append(("bronze", "duplicate_offset_groups", dupes, 0.0))

    t = time.time()
    late = LateRows()
    spark.streams.addListener(late)
    try:
        queries = start_silver(spark, lake.bronze, lake.silver, registry, aliases, watermark=params.watermark)
        drain(list(queries.values()))
        late_rows = late.count(queries["positions"])
    finally:
        spark.streams.removeListener(late)
    elapsed = time.time() - t
    positions, quarantine, static = silver_tables(spark, lake, registry, aliases)
    n_positions, n_quarantine = positions.count(), quarantine.count()
    out.append(("silver", "positions", n_positions, elapsed))
    out.append(("silver", "quarantine", n_quarantine, 0.0))
    rate = report.quarantine_rate(positions, quarantine).first()["quarantine_rate"]
    out.append(("silver", "quarantine_rate", rate, 0.0))
    out.append(("silver", "ship_static", static.count(), 0.0))
    out.append(("silver", "late_rows_dropped", late_rows, 0.0))
    new = changed_days(positions, "event_date", "silver_processed_ts", since)
    out.append(("silver", "duplicate_key_groups", audits.duplicate_groups(new, ["mmsi", "event_time"]).count(), 0.0))

    t = time.time()
    overwrite_table(tracks.dark_events(positions, params.dark_threshold_s, params.dark_multiplier), lake.dark_events)
    overwrite_table(tankers.hourly_flow(positions, static), lake.tanker_flow)
    storage = tankers.floating_storage(
        positions,
        static,
        radius_nm=params.storage_radius_nm,
        min_span_s=params.storage_min_span_s,
        max_avg_sog=params.storage_max_avg_sog,
        min_points=params.storage_min_points,
    )
    overwrite_table(storage, lake.floating_storage)
    dark_t = read_table(spark, lake.dark_events)
    flow_t = read_table(spark, lake.tanker_flow)
    storage_t = read_table(spark, lake.floating_storage)
    out.append(("gold", "dark_events", dark_t.count(), time.time() - t))
    out.append(("gold", "tanker_flow_hours", flow_t.count(), 0.0))
    out.append(("gold", "floating_storage", storage_t.count(), 0.0))

    t = time.time()
    export_document(
        fresh_folder(spark, "metrics"),
        positions,
        static,
        quarantine,
        report.layer_counts(bronze, positions, quarantine, static, dark_t),
        report.quarantine_rate(positions, quarantine),
        dark_t,
        flow_t,
        storage_t,
        lake.metrics,
    )
    out.append(("report", "metrics_documents", read_table(spark, lake.metrics, fmt="json").count(), time.time() - t))
    return out


def refresh(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Refresh a lake from the folder's frame log and lookups; returns one row per
    reported figure of each stage. An existing lake at ``lake_root`` takes in only log
    records it has not seen; by default a new one is made below the checkpoint folder."""
    f = folder(spark, data_dir)
    lake = Lake(lake_root or fresh_folder(spark, "refresh"))
    log = read_frames(spark, "files", path=table_path(f.folder, "ais_log"))
    rows = run_refresh(spark, log, lake, f.flag_registry, f.port_aliases)
    rows = [(stage, detail, float(value), seconds) for stage, detail, value, seconds in rows]
    return spark.createDataFrame(rows, "stage string, detail string, value double, seconds double")
