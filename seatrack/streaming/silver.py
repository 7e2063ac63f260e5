"""Silver as three restartable streams over bronze: positions, quarantine, static.

Positions carry an event-time watermark (after the quality gate, so rejected rows
cannot advance it) and are deduplicated per (mmsi, event_time) across
micro-batches and restarts; rows arriving behind the watermark are dropped and
counted. Quarantine and static are stateless appends. Each query has its own
checkpoint, so each recovers on its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from seatrack.functions.clock import utc_date
from seatrack.operators.bronze import to_bronze
from seatrack.operators.conform import conform_positions, conform_static
from seatrack.schemas import BRONZE_COLUMNS
from seatrack.sources.log import stream_table
from seatrack.sources.sinks import append_table

BRONZE_SCHEMA = (
    "raw_payload string, topic string, kafka_partition int, kafka_offset bigint, "
    "kafka_timestamp timestamp, edge_ingest_ts string, bronze_ingest_ts timestamp, log_date date"
)


@dataclass(frozen=True)
class SilverPaths:
    """Output tables and checkpoints of the silver streams."""

    positions: str
    quarantine: str
    static: str
    checkpoints: str

    @classmethod
    def under(cls, lake: str) -> "SilverPaths":
        lake = lake.rstrip("/")
        return cls(
            positions=f"{lake}/silver/positions",
            quarantine=f"{lake}/silver/quarantine",
            static=f"{lake}/silver/ship_static",
            checkpoints=f"{lake}/_checkpoints/silver",
        )


def positions_stream(bronze: DataFrame, registry: DataFrame, watermark: str = "2 hours") -> tuple[DataFrame, DataFrame]:
    """(positions, quarantine) streams from a bronze stream."""
    return conform_positions(bronze, registry, watermark=watermark)


def start_silver(
    spark: SparkSession,
    bronze_path: str,
    paths: SilverPaths,
    registry: DataFrame,
    aliases: DataFrame,
    *,
    watermark: str = "2 hours",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> dict[str, StreamingQuery]:
    """Start the three silver queries over the bronze table; they run concurrently.

    Each reads only bronze rows appended since its last checkpoint. The tables are
    laid out by UTC event date (``event_date``; static records without a time go
    to the default partition), so date-bounded reads prune whole folders.
    """
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}

    def bronze() -> DataFrame:
        return stream_table(spark, bronze_path, BRONZE_SCHEMA, options=opts).select(*BRONZE_COLUMNS)

    positions, _ = conform_positions(bronze(), registry, watermark=watermark)
    _, quarantine = conform_positions(bronze(), registry, watermark=watermark)
    static = conform_static(bronze(), registry, aliases)
    common = dict(available_now=available_now, processing_time=processing_time, partition_by=["event_date"])

    def dated(df: DataFrame) -> DataFrame:
        return df.withColumn("event_date", utc_date("event_time"))

    return {
        "positions": append_table(dated(positions), paths.positions, f"{paths.checkpoints}/positions", **common),
        "quarantine": append_table(dated(quarantine), paths.quarantine, f"{paths.checkpoints}/quarantine", **common),
        "static": append_table(dated(static), paths.static, f"{paths.checkpoints}/static", **common),
    }


class LateRows(StreamingQueryListener):
    """Counts the rows that queries drop for arriving behind their watermark.

    Register it with ``spark.streams.addListener`` before the queries start. It hears of
    every batch, while a query itself keeps only its latest progress reports.
    """

    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()
        self.ended: defaultdict[str, Event] = defaultdict(Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        self.dropped[str(progress.runId)] += sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()

    def count(self, query: StreamingQuery, patience_s: float = 60) -> int:
        """Late rows of a finished query, over all batches of its run."""
        if not self.ended[str(query.runId)].wait(patience_s):
            raise TimeoutError("the query has not ended, or the listener was registered after its start")
        return self.dropped[str(query.runId)]


def run_positions_stream(
    log_stream: DataFrame,
    registry: DataFrame,
    out_path: str,
    checkpoint: str,
    *,
    watermark: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Conform positions straight from a log stream (bronze projection, parse,
    gate, watermark, cross-batch dedup, flag) and append them to ``out_path``."""
    positions, _ = conform_positions(to_bronze(log_stream), registry, watermark=watermark)
    return append_table(positions, out_path, checkpoint, available_now=available_now)
