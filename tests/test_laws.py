"""Laws that hold for any input: totals reconcile, order and partitioning do not matter."""

from __future__ import annotations

from pyspark.sql import functions as F

from seatrack.operators import conform, tracks
from seatrack.plans import fleet, gold, ingest, silver


def test_log_key_shares_sum_to_one(spark, sf001):
    rows = ingest.log_key_load(spark, sf001).collect()
    log_rows = spark.read.parquet(f"{sf001}/ais_log.parquet").count()
    assert sum(r.frames for r in rows) == log_rows
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9


def test_frame_outcomes_reconcile_with_log(spark, sf001):
    got = {r.outcome: r.frames for r in silver.frame_outcomes(spark, sf001).collect()}
    assert set(got) == {"position", "duplicate_position", "quarantined", "static", "unrouted"}
    assert sum(got.values()) == spark.read.parquet(f"{sf001}/ais_log.parquet").count()
    assert got["position"] == silver.silver_positions(spark, sf001).count()
    assert got["quarantined"] == silver.silver_quarantine(spark, sf001).count()
    assert got["static"] == silver.silver_static(spark, sf001).count()


def test_feed_key_groups_cover_the_feed(spark, sf001):
    rows = ingest.feed_key_groups(spark, sf001).collect()
    assert sum(r.frames for r in rows) == spark.read.parquet(f"{sf001}/feed_capture.parquet").count()


def test_gaps_sum_to_track_span(spark, odd_dir):
    gaps = gold.report_gaps(spark, odd_dir).groupBy("mmsi").agg(F.sum("gap_seconds").alias("g"))
    span = spark.read.parquet(f"{odd_dir}/vessel_positions.parquet").groupBy("mmsi").agg(
        (F.unix_seconds(F.max("event_time")) - F.unix_seconds(F.min("event_time"))).alias("s")
    )
    bad = gaps.join(span, "mmsi").where(F.col("g") != F.col("s")).count()
    assert bad == 0


def test_results_ignore_input_partitioning(spark, odd_dir):
    positions = spark.read.parquet(f"{odd_dir}/vessel_positions.parquet")
    shuffled = positions.repartition(7).sortWithinPartitions(F.rand(5))
    cols = ["mmsi", "dark_start", "dark_end", "gap_seconds", "normal_gap_seconds", "confidence"]
    a = sorted(tracks.dark_events(positions).select(cols).collect())
    b = sorted(tracks.dark_events(shuffled).select(cols).collect())
    assert a == b


def test_every_vessel_gets_one_region(spark, odd_dir):
    regions = fleet.vessel_regions(spark, odd_dir)
    assert regions.count() == regions.select("mmsi").distinct().count()
    assert regions.where(F.col("region").isNull()).count() == 0


def test_product_totals_sum_to_snapshot(spark, odd_dir):
    totals = fleet.product_locations(spark, odd_dir).agg(F.sum("total")).first()[0]
    assert totals == fleet.fleet_snapshot(spark, odd_dir).count()


def test_valid_plus_rejected_is_all_position_frames(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ais_log.parquet")
    from seatrack.operators.bronze import to_bronze

    tagged = conform.with_reason_code(conform.position_reports(conform.parse_frames(to_bronze(log))))
    valid, rejected = conform.split_quarantine(tagged)
    assert valid.count() + rejected.count() == tagged.count()


def test_confidence_within_unit_interval(spark, odd_dir):
    dark = gold.dark_events(spark, odd_dir)
    assert dark.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
