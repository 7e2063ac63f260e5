"""Tanker, fleet and report operators on small hand-built tables, and on empty ones."""

from __future__ import annotations

import datetime as dt

import pytest

from seatrack.operators import fleet, report, tankers, tracks

T0 = dt.datetime(2026, 6, 3)
POS = (
    "mid string, mmsi bigint, ship_name string, event_time timestamp, latitude double, longitude double, "
    "sog double, cog double, true_heading int, nav_status int, kafka_partition int, kafka_offset bigint, "
    "bronze_ingest_ts timestamp, flag_country string, silver_processed_ts timestamp"
)
STATIC = (
    "mid string, mmsi bigint, ship_name string, imo bigint, ship_type int, destination_raw string, "
    "max_draught double, event_time timestamp, bronze_ingest_ts timestamp, destination string, "
    "flag_country string, silver_processed_ts timestamp, kafka_partition int, kafka_offset bigint"
)


def positions(spark, mmsi, lats, lons, sogs, span_s):
    n = len(lats)
    step = span_s / max(n - 1, 1)
    rows = [
        ("563", mmsi, "X", T0 + dt.timedelta(seconds=round(i * step)), lats[i], lons[i], sogs[i], 0.0, 0, 0,
         0, i, T0, "Singapore", T0)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, POS)


def static(spark, rows):
    return spark.createDataFrame(
        [("563", m, "X", 1, t, None, 1.0, T0 + dt.timedelta(hours=h), T0, None, "Singapore", T0, 0, h)
         for m, t, h in rows],
        STATIC,
    )


@pytest.mark.parametrize(
    "change,candidate",
    [
        ({}, True),
        ({"reports": 4}, False),
        ({"span": 3599}, False),
        ({"sog": 1.01}, False),
        ({"sog": None}, False),
        ({"degrees": 0.0334}, False),
    ],
    ids=lambda value: str(value),
)
def test_floating_storage_at_its_limits(spark, change, candidate):
    # Just within every limit: five reports over an hour at 1 knot, 1.998 nm along a meridian.
    case = {"reports": 5, "span": 3600, "sog": 1.0, "degrees": 0.0333} | change
    n = case["reports"]
    latitudes = [-12.0 + case["degrees"] * i / (n - 1) for i in range(n)]
    pos = positions(spark, 1, latitudes, [44.5] * n, [case["sog"]] * n, case["span"])
    row = tankers.floating_storage(pos, static(spark, [(1, 89, 0)])).first()
    assert row.is_floating_storage is candidate
    assert row.avg_sog == (case["sog"] and round(case["sog"], 2))


def test_tanker_label_outlives_later_type_but_class_follows_latest(spark):
    st = static(spark, [(1, 80, 0), (1, 70, 5)])
    assert [r.mmsi for r in tankers.tanker_set(st).collect()] == [1]
    assert fleet.latest_static(st).first().category == "Cargo (container · bulk)"
    conflicts = report.tanker_class_conflicts(tankers.tanker_set(st), fleet.latest_static(st)).collect()
    assert [(r.mmsi, r.tanker_type, r.latest_ship_type) for r in conflicts] == [(1, 80, 70)]


def test_vessel_without_static_record(spark):
    pos = positions(spark, 7, [1.0], [103.0], [5.0], 0)
    snap = fleet.fleet_snapshot(pos, static(spark, [(8, 70, 0)])).first()
    assert (snap.category, snap.product, snap.ship_name) == ("Unknown / other", "Unspecified cargo", None)


def test_region_activity_edges_and_speed_bands(spark):
    rows = [(1, 0.4, 102.8, 0.46), (2, 1.0, 103.0, None), (3, 1.0, 103.0, 0.44), (4, 60.0, 0.0, 5.0)]
    pos = spark.createDataFrame(
        [("563", m, "X", T0, la, lo, s, 0.0, 0, 0, 0, m, T0, "Singapore", T0) for m, la, lo, s in rows], POS
    )
    act = fleet.region_activity(fleet.fleet_snapshot(pos, static(spark, []))).collect()
    assert len(act) == 1
    r = act[0]
    assert (r.region, r.vessels, r.idle, r.moving) == ("Singapore & Malacca", 3, 1, 1)
    assert r.avg_sog == 0.5  # mean of rounded 0.5 and 0.4


def test_empty_tables_give_zero_counts_and_null_means(spark):
    pos = spark.createDataFrame([], POS)
    st = spark.createDataFrame([], STATIC)
    dark = tracks.dark_events(pos)
    summary = report.dark_summary(dark).first()
    assert (summary.events, summary.vessels, summary.avg_confidence, summary.max_gap_minutes) == (0, 0, None, None)
    q = spark.createDataFrame([], "reason_code string")
    rate = report.quarantine_rate(pos, q).first()
    assert (rate.positions, rate.quarantined, rate.quarantine_rate) == (0, 0, 0.0)
    fresh = report.freshness(pos).first()
    assert fresh.latest_event_time is None and fresh.latest_gold_computed is not None
    flow = tankers.hourly_flow(pos, st)
    storage = tankers.floating_storage(pos, st)
    ts = report.tanker_summary(tankers.tanker_ids(st), flow, storage).first()
    assert (ts.tankers_known, ts.flow_hours, ts.mean_tanker_share) == (0, 0, None)
    triage = {r.signal: r["count"] for r in report.anomaly_triage(dark, storage, fleet.overspeed_vessels(
        fleet.fleet_snapshot(pos, st)), q).collect()}
    assert set(triage.values()) == {0} and len(triage) == 4


def test_percent_of_max(spark):
    df = spark.createDataFrame([(1, "A", 8), (2, "B", 3), (3, "C", 0)], "rank int, flag_country string, vessels bigint")
    got = {r.flag_country: r.pct_of_max for r in report.percent_of_max(df).collect()}
    assert got == {"A": 100.0, "B": 37.5, "C": 0.0}
    zero = spark.createDataFrame([(1, "A", 0)], "rank int, flag_country string, vessels bigint")
    assert report.percent_of_max(zero).first().pct_of_max == 0.0
