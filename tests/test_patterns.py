"""Pattern jobs against DuckDB SQL, or plain Python where SQL can't tell the result."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seatrack.operators import forecast, lines
from seatrack.plans import patterns
from seatrack.sources.log import read_frames
from seatrack.sources.sinks import drain
from seatrack.streaming.silence import alerts_in_force, watch_silence
from tests.compare import TABLES, assert_same_rows, duck

CASES = [
    ("silent_vessels", patterns.silent_vessels, patterns.SILENT_VESSELS_SQL),
    ("dark_region_reach", patterns.dark_region_reach, patterns.DARK_REGION_REACH_SQL),
    ("vanishing_pairs", patterns.vanishing_pairs, patterns.VANISHING_PAIRS_SQL),
    ("identity_changes", patterns.identity_changes, patterns.IDENTITY_CHANGES_SQL),
    ("positions_with_static", patterns.positions_with_static, patterns.POSITIONS_WITH_STATIC_SQL),
    ("destination_matches", patterns.destination_matches, patterns.DESTINATION_MATCHES_SQL),
    ("unusual_traffic_hours", patterns.unusual_traffic_hours, patterns.UNUSUAL_TRAFFIC_HOURS_SQL),
    ("anchorages", patterns.anchorages, patterns.ANCHORAGES_SQL),
]
PLACES = "mmsi long, event_time timestamp, latitude double, longitude double"


def with_new_names(data_dir, folder):
    """The same tables, in which some vessels report again a day later, under a made-up name."""
    for table in TABLES:
        if table != "ship_static":
            (folder / f"{table}.parquet").symlink_to(f"{data_dir}/{table}.parquet")
    later = "SELECT * REPLACE ('NEW ' || ship_name AS ship_name, event_time + INTERVAL 1 DAY AS event_time) FROM ship_static WHERE mmsi % 2 = 0"
    duck(data_dir).execute(f"COPY (FROM ship_static UNION ALL {later}) TO '{folder}/ship_static.parquet'")
    return str(folder)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_patterns_match_duckdb_sql(spark, request, tmp_path, tables, name, job, sql):
    data_dir = request.getfixturevalue(tables)
    if (name, tables) == ("identity_changes", "sf001"):  # no vessel changes its name there
        assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
        data_dir = with_new_names(data_dir, tmp_path)
    found = job(spark, data_dir)
    assert tables == "odd_dir" or not found.isEmpty()
    assert_same_rows(found, duck(data_dir), sql)


def test_period_counts_are_close(spark, sf001):
    found = {tuple(r)[:3]: r.vessels for r in patterns.period_traffic(spark, sf001).collect()}
    exact = {(p, s.replace(tzinfo=None), r): n for p, s, r, n in duck(sf001).sql(patterns.PERIOD_TRAFFIC_SQL).fetchall()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.1 * n for k, n in exact.items())


def kept(points, tolerance):
    """The points to keep of (x, y, ...) by plain recursion, without the ends."""
    if len(points) < 3:
        return []
    (ax, ay), (bx, by) = points[0][:2], points[-1][:2]
    length = (bx - ax) ** 2 + (by - ay) ** 2

    def off(p):
        t = min(1, max(0, ((p[0] - ax) * (bx - ax) + (p[1] - ay) * (by - ay)) / length)) if length else 0
        return math.hypot(p[0] - ax - t * (bx - ax), p[1] - ay - t * (by - ay))

    far = max(range(1, len(points) - 1), key=lambda i: (off(points[i]), -i))
    if off(points[far]) <= tolerance:
        return []
    return [*kept(points[: far + 1], tolerance), points[far], *kept(points[far:], tolerance)]


@pytest.mark.parametrize("together", [3, 50_000])
def test_map_tracks_match_plain_thinning(spark, sf0001, together):
    positions = spark.read.parquet(f"{sf0001}/position_history.parquet").select("mmsi", "event_time", "latitude", "longitude")
    trips = defaultdict(list)
    last = {}
    for mmsi, at, lat, lon in sorted(map(tuple, positions.collect())):
        if mmsi not in last or (at - last[mmsi][1]).total_seconds() > 1800:
            start = (mmsi, at, lat, lon)
        else:
            start = last[mmsi][0]
        last[mmsi] = start, at
        trips[start].append(((lon - start[3]) * 60 * math.cos(math.radians(start[2])), (lat - start[2]) * 60, at))
    want = {(s[0], s[1], p[2]) for s, line in trips.items() for p in [line[0], *kept(line, 0.1), line[-1]]}
    found = lines.map_tracks(positions, together=together).select("mmsi", "trip_start", "event_time").collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert lines.map_tracks(positions.limit(0)).isEmpty()


def nm(a, b):
    chord = math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    chord += math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return math.degrees(2 * math.asin(math.sqrt(min(1, chord)))) * 60


def test_vessels_that_share_an_id_are_told_apart(spark, sf0001):
    # Three vessels of the table under one made-up id, besides all the vessels under their own.
    positions = spark.read.parquet(f"{sf0001}/position_history.parquet").select("mmsi", "event_time", "latitude", "longitude")
    some = positions.groupBy("mmsi").count().orderBy(F.desc("count"), "mmsi").limit(3).select("mmsi")
    mixed = positions.join(some, "mmsi").withColumn("mmsi", F.lit(1).cast("long")).dropDuplicates(["event_time"])
    positions = positions.unionByName(mixed)
    rows = sorted(map(tuple, positions.collect()))
    want, vessels = [], defaultdict(list)
    for mmsi, at, lat, lon in rows:
        near = [(nm(v, (lat, lon)), i) for i, v in enumerate(vessels[mmsi])]
        near = [(d, i) for d, i in near if d <= 2 or d <= 102.3 * (at - vessels[mmsi][i][2]).total_seconds() / 3600]
        number = min(near)[1] if near else len(vessels[mmsi])
        vessels[mmsi][number : number + 1] = [(lat, lon, at)]
        want.append((mmsi, at, number + 1))
    numbered = lines.with_vessel_no(positions)
    assert sorted(map(tuple, numbered.select("mmsi", "event_time", "vessel_no").collect())) == want
    assert len(vessels[1]) > 1
    summary = {(r.mmsi, r.vessel_no): r for r in lines.shared_ids(numbered).collect()}
    assert sum(r.reports for r in summary.values()) == len(rows)
    assert all(summary[m, i + 1][5:] == (*v[:2], len(vs)) for m, vs in vessels.items() for i, v in enumerate(vs))


def test_silence_alerts_do_not_depend_on_batches(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/ais_log.parquet")
    watch = lambda: drain([watch_silence(read_frames(spark, "files", path=f"{tmp_path}/log", options={"maxFilesPerTrigger": "1"}), f"{tmp_path}/a", f"{tmp_path}/c")])
    part = F.pmod(F.xxhash64("partition", "offset"), F.lit(4))
    log.where(part < 2).repartition(2).write.parquet(f"{tmp_path}/log")
    watch()
    log.where(part >= 2).repartition(2).write.mode("append").parquet(f"{tmp_path}/log")
    watch()
    watch()  # nothing new: the same alerts stay in force
    assert spark.read.parquet(f"{tmp_path}/a").select("batch").distinct().count() == 4
    assert_same_rows(alerts_in_force(spark, f"{tmp_path}/a").drop("new"), duck(sf0001), patterns.SILENT_VESSELS_SQL)


def test_forecasts_learn_habits_but_not_the_future(spark):
    # Made-up voyages: most vessels sail from the first region to the second, one always to the third.
    a, b, c = "Singapore & Malacca", "Rotterdam & North Sea", "Houston & US Gulf"
    day = lambda n: dt.datetime(2026, 4, 1) + dt.timedelta(days=n)
    rows = [(m, a, b, day(d), day(d + 2)) for m in range(10) for d in (5, 15, 25, 35)]
    rows += [(m, x, y, day(d), day(d + 2)) for m in range(10, 14) for d in range(1, 36, 6) for x, y, d in ((a, c, d), (c, a, d + 3))]
    voyages = spark.createDataFrame(rows, "mmsi long, from_region string, to_region string, departed timestamp, arrived timestamp")
    found = forecast.next_region_forecast(voyages, day(30))
    assert found.where("predicted_region = from_region or not probability between 1e-9 and 1").isEmpty()
    assert found.count() == sum(r[4] >= day(30) for r in rows)
    quality = forecast.forecast_quality(found).first()
    assert quality.right_share == 1 > quality.simple_share
    assert forecast.next_region_forecast(voyages.limit(0), day(30)).isEmpty()
    alone = forecast.next_region_forecast(voyages.where("mmsi = 0"), day(0)).collect()
    assert {r.predicted_region for r in alone} <= {b, c, "Strait of Hormuz"}


def test_forecast_job_covers_the_last_week(spark, sf001):
    found = patterns.next_region_forecast(spark, sf001)
    assert found.columns == ["mmsi", "departed", "from_region", "to_region", "predicted_region", "probability"]
    assert patterns.next_region_quality(spark, sf001).first().voyages == found.count() > 0
