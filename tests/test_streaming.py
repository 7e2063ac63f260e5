"""Streams across runs against one checkpoint: cross-batch duplicates, late rows
behind the 2-hour watermark, and reruns that add nothing."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from seatrack.operators.bronze import to_bronze
from seatrack.operators.conform import parse_frames, position_reports, split_quarantine, with_reason_code
from seatrack.plans.refresh import refresh
from seatrack.plans.silver import late_rows, layer_counts
from seatrack.sources.log import read_frames
from seatrack.sources.sinks import drain
from seatrack.streaming.bronze import land_bronze_stream
from seatrack.streaming.silver import LateRows, run_positions_stream

LOG = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key:string,value:binary>>"
)
REGISTRY = [("563", "Singapore")]  # made up for the test


def frame(hhmmss: str, day: str = "2026-06-03") -> bytes:
    # A made-up position frame for one vessel.
    body = {
        "MessageType": "PositionReport",
        "MetaData": {"MMSI": 563012345, "ShipName": "TEST", "time_utc": f"{day} {hhmmss}.5 +0000 UTC"},
        "Message": {"PositionReport": {"Latitude": 1.2, "Longitude": 103.8, "Sog": 5.0}},
    }
    return json.dumps(body).encode()


def drop(spark, folder, times, first_offset):
    rows = [
        (b"563012345", frame(*t.split("@")), "ais-frames", 0, first_offset + i, dt.datetime(2026, 6, 3, 12), [("ingest_ts", b"x")])
        for i, t in enumerate(times)
    ]
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(folder)


def run(spark, folder, out):
    log = read_frames(spark, "files", path=folder, options={"maxFilesPerTrigger": "1"})
    registry = spark.createDataFrame(REGISTRY, "mid string, flag_country string")
    q = run_positions_stream(log, registry, f"{out}/positions", f"{out}/ckpt")
    drain([q])
    return q


def test_dedup_and_late_rows_across_runs(spark):
    folder = tempfile.mkdtemp(prefix="log-")
    out = tempfile.mkdtemp(prefix="silver-")
    drop(spark, folder, ["10:00:00", "10:00:00", "01:00:00"], 0)
    run(spark, folder, out)
    drop(spark, folder, ["10:00:00", "07:00:00", "08:00:00", "08:00:01"], 10)
    late = LateRows()
    spark.streams.addListener(late)
    q2 = run(spark, folder, out)
    kept = sorted(r.event_time.strftime("%H:%M:%S") for r in spark.read.parquet(f"{out}/positions").collect())
    assert kept == ["01:00:00", "08:00:01", "10:00:00"]
    assert late.count(q2) == 2
    spark.streams.removeListener(late)
    run(spark, folder, out)
    assert spark.read.parquet(f"{out}/positions").count() == 3


def test_bronze_lands_each_offset_once_across_restarts(spark):
    folder = tempfile.mkdtemp(prefix="log-")
    lake = tempfile.mkdtemp(prefix="bronze-")
    drop(spark, folder, ["10:00:00", "10:00:00"], 0)
    for _ in range(2):
        drain([land_bronze_stream(read_frames(spark, "files", path=folder), f"{lake}/t", f"{lake}/ckpt")])
    drop(spark, folder, ["11:00:00"], 5)
    drain([land_bronze_stream(read_frames(spark, "files", path=folder), f"{lake}/t", f"{lake}/ckpt")])
    bronze = spark.read.parquet(f"{lake}/t")
    assert bronze.count() == 3
    assert bronze.select("topic", "kafka_partition", "kafka_offset").distinct().count() == 3
    assert {r.edge_ingest_ts for r in bronze.collect()} == {"x"}


def test_far_future_report_costs_nothing(spark):
    folder, out = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="silver-")
    drop(spark, folder, ["11:00:00@2031-01-01", "11:30:00"], 0)
    run(spark, folder, out)
    drop(spark, folder, ["11:00:00@2031-01-01", "11:40:00", "11:50:00"], 10)
    run(spark, folder, out)
    kept = [str(r.event_time)[:16] for r in spark.read.parquet(f"{out}/positions").orderBy("event_time").collect()]
    assert kept == ["2026-06-03 11:30", "2026-06-03 11:40", "2026-06-03 11:50", "2031-01-01 11:00"]


def test_late_rows_of_every_batch_count(spark):
    folder, out = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="silver-")
    for i in range(6):
        drop(spark, folder, [f"11:00:0{i}", f"0{i}:00:00"], 10 * i)
    late = LateRows()
    spark.streams.addListener(late)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    query = run(spark, folder, out)
    spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert late.count(query) == 12 - spark.read.parquet(f"{out}/positions").count() >= 4
    spark.streams.removeListener(late)


def test_refresh_of_folder_log_without_rejects(spark, tmp_path):
    drop(spark, f"{tmp_path}/ais_log.parquet", ["10:00:00"], 0)
    spark.createDataFrame(REGISTRY, "mid string, flag_country string").write.parquet(f"{tmp_path}/flag_registry.parquet")
    spark.createDataFrame([("SGSIN", "SINGAPORE")], "alias string, port string").write.parquet(f"{tmp_path}/port_aliases.parquet")
    figures = lambda: {r.detail: r.value for r in refresh(spark, str(tmp_path), f"{tmp_path}/lake").collect()}
    first = figures()
    assert (first["rows"], first["positions"], first["quarantine"], first["ship_static"]) == (1, 1, 0, 0)
    drop(spark, f"{tmp_path}/ais_log.parquet", ["10:00:00", "10:10:00"], 5)
    second = figures()
    assert (second["rows"], second["positions"]) == (3, 2)


def test_missing_layers_count_nothing(spark, tmp_path):
    assert [r[1] for r in layer_counts(spark, str(tmp_path)).collect()] == [0] * 5


def test_late_rows_of_a_replayed_log(spark, sf001):
    """Every batch drops what lies two hours behind the newest report of those before it."""
    reports = split_quarantine(with_reason_code(position_reports(parse_frames(to_bronze(spark.read.parquet(f"{sf001}/ais_log.parquet"))))))[0]
    arrived = F.unix_seconds("kafka_timestamp").cast("double")
    rows = reports.select(arrived.alias("arrived"), F.unix_millis(F.least("event_time", "kafka_timestamp")).alias("seen")).collect()
    log = spark.read.parquet(f"{sf001}/ais_log.parquet").select(F.unix_seconds("timestamp").cast("double").alias("at"))
    cuts = [*log.approxQuantile("at", [i / 6 for i in range(1, 6)], 0.001), float("inf")]
    late = newest = 0
    for low, high in zip([0, *cuts], cuts):
        batch = [r.seen for r in rows if low < r.arrived <= high]
        late += sum(seen <= newest - 7_200_000 for seen in batch)
        newest = max([newest, *batch])
    found = late_rows(spark, sf001).first()
    assert found.late_rows == late > 0
