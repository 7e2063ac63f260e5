"""Gap, cadence and dark-period operators on small tracks, and against a
brute-force computation on random tracks (with same-second ties and many
time buckets, to exercise the bucket-edge stitching)."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from seatrack.operators import tracks

T0 = dt.datetime(2026, 6, 3)
SCHEMA = "mmsi bigint, event_time timestamp, latitude double, longitude double, sog double, flag_country string"


def test_silence_is_dark_only_beyond_the_threshold(spark):
    # Seconds between the reports of each vessel, and the dark periods expected of it:
    # (reports before the silence, its seconds, the vessel's cadence, confidence).
    vessels = {
        1: ([1800], []),
        2: ([1801], [(1, 1801, 1800.0, 0.25)]),
        3: ([600, 600, 1801, 900, 4800], [(3, 1801, 600.0, 0.75), (5, 4800, 600.0, 1.0)]),
        4: ([1800, 3600], [(2, 3600, 1800.0, 0.5)]),
        5: ([], []),
    }
    rows, expected = [], []
    for vessel, (gaps, silences) in vessels.items():
        times = [T0 + dt.timedelta(seconds=sum(gaps[:i])) for i in range(len(gaps) + 1)]
        # Latitude, longitude and speed tell which report of the vessel a value comes from.
        rows += [(vessel, t, -30.0 - i, 15.0 + i, i / 2, "Namibia") for i, t in enumerate(times)]
        for n, seconds, cadence, confidence in silences:
            last = n - 1
            expected.append((vessel, times[last], times[n], seconds, -30.0 - last, 15.0 + last, last / 2, cadence, confidence))
    columns = ["mmsi", "dark_start", "dark_end", "gap_seconds", "last_latitude", "last_longitude", "last_sog"]
    columns += ["normal_gap_seconds", "confidence"]
    for order in (rows, rows[::-1]):
        found = tracks.dark_events(spark.createDataFrame(order, SCHEMA)).select(*columns).collect()
        assert [(*r[:-1], round(r[-1], 2)) for r in sorted(found)] == expected


def test_no_reports_give_no_event(spark):
    assert tracks.dark_events(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_median_exact_and_lower(spark):
    secs = [0, 10, 30, 70, 150]  # gaps 10, 20, 40, 80
    df = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=s), 0.0, 0.0, 0.0, "X") for s in secs], SCHEMA)
    exact = tracks.vessel_cadence(df, exact=True).first()
    lower = tracks.vessel_cadence(df, exact=False).first()
    assert (exact.gaps_counted, exact.normal_gap_seconds) == (4, 30.0)
    assert (lower.gaps_counted, lower.normal_gap_seconds) == (4, 20.0)


def test_same_second_reports_give_zero_gaps(spark):
    secs = [0, 0, 0, 60]
    df = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=s), 0.0, 0.0, 0.0, "X") for s in secs], SCHEMA)
    gaps = sorted(r.gap_seconds for r in tracks.report_gaps(df).collect())
    assert gaps == [0, 0, 60]


def brute_force(rows, threshold=1800):
    """Per vessel: sorted times, gaps between consecutive reports, exact median."""
    by_vessel: dict[int, list] = {}
    for r in rows:
        by_vessel.setdefault(r[0], []).append(r)
    gaps, cadence, dark = [], {}, []
    for v, rs in by_vessel.items():
        rs.sort(key=lambda r: r[1])
        g = [int((b[1] - a[1]).total_seconds()) for a, b in zip(rs, rs[1:])]
        gaps += [(v, x) for x in g]
        small = [x for x in g if x <= threshold]
        if small:
            cadence[v] = (len(small), float(statistics.median(small)))
        for a, b in zip(rs, rs[1:]):
            gap = int((b[1] - a[1]).total_seconds())
            if gap > threshold:
                dark.append((v, a[1], b[1], gap))
    return sorted(gaps), cadence, sorted(dark)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force_with_tiny_buckets(spark, seed):
    rng = random.Random(seed)
    rows = []
    for v in range(5):
        t = T0
        for _ in range(rng.randint(1, 60)):
            t += dt.timedelta(seconds=rng.choice([0, 0, 5, 30, 200, 900, 1799, 1800, 1801, 4000, 90000]))
            rows.append((v, t, rng.uniform(-1, 1), rng.uniform(-1, 1), None if rng.random() < 0.2 else 3.0, "X"))
    df = spark.createDataFrame(rows, SCHEMA)
    want_gaps, want_cadence, want_dark = brute_force(rows)
    for bucket in (60, 3600, 86_400):
        got_gaps = sorted((r.mmsi, r.gap_seconds) for r in tracks.report_gaps(df, bucket_seconds=bucket).collect())
        assert got_gaps == want_gaps
        got_cadence = {
            r.mmsi: (r.gaps_counted, r.normal_gap_seconds)
            for r in tracks.vessel_cadence(df, bucket_seconds=bucket).collect()
        }
        assert got_cadence == want_cadence
        got_dark = sorted(
            (r.mmsi, r.dark_start, r.dark_end, r.gap_seconds)
            for r in tracks.dark_events(df, bucket_seconds=bucket).collect()
        )
        assert got_dark == want_dark


def test_hot_second_expands_in_chunks(spark):
    # One id floods a single second (a shared default MMSI), then reports once more.
    hot = spark.range(10_000).selectExpr(
        "7L AS mmsi", "timestamp'2026-06-03 00:00:00' AS event_time", "0.0D AS latitude",
        "0.0D AS longitude", "CAST(NULL AS DOUBLE) AS sog", "'X' AS flag_country",
    )
    later = spark.createDataFrame([(7, T0 + dt.timedelta(hours=2), 0.0, 0.0, None, "X")], SCHEMA)
    df = hot.unionByName(later)
    gaps = tracks.report_gaps(df).groupBy("gap_seconds").count().collect()
    assert {r.gap_seconds: r["count"] for r in gaps} == {0: 9_999, 7200: 1}
    cadence = tracks.vessel_cadence(df).first()
    assert (cadence.gaps_counted, cadence.normal_gap_seconds) == (9_999, 0.0)
    event = tracks.dark_events(df).first()
    assert event.gap_seconds == 7200 and event.normal_gap_seconds == 1800.0
