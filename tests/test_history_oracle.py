"""Jobs over weeks of positions against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from seatrack.operators import encounters, spells
from seatrack.plans import history
from seatrack.plans.common import folder
from tests.compare import assert_same_rows, duck

CASES = [
    ("overspeed_episodes", history.overspeed_episodes, history.OVERSPEED_EPISODES_SQL),
    ("vessel_stays", history.vessel_stays, history.VESSEL_STAYS_SQL),
    ("region_voyages", history.region_voyages, history.REGION_VOYAGES_SQL),
    ("ship_meetings", history.ship_meetings, history.SHIP_MEETINGS_SQL),
    ("dark_event_reception", history.dark_event_reception, history.DARK_EVENT_RECEPTION_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_history_matches_duckdb_sql(spark, request, tables, name, job, sql):
    data_dir = request.getfixturevalue(tables)
    found = job(spark, data_dir)
    assert tables == "odd_dir" or not found.isEmpty()
    assert_same_rows(found, duck(data_dir), sql)


@pytest.mark.parametrize("bucket_seconds", [900, 7200])
def test_spells_do_not_depend_on_the_time_buckets(spark, sf001, bucket_seconds):
    f, con = folder(spark, sf001), duck(sf001)
    episodes = spells.overspeed_episodes(f.position_history, bucket_seconds=bucket_seconds)
    assert_same_rows(episodes, con, history.OVERSPEED_EPISODES_SQL)
    stays = spells.vessel_stays(f.position_history, f.ship_static, bucket_seconds=bucket_seconds)
    assert_same_rows(stays, con, history.VESSEL_STAYS_SQL)


def test_meetings_near_the_pole_and_across_cells(spark):
    # Made-up pairs: 0.4 nm apart along a parallel, at several latitudes; the last pair is 0.6 nm apart.
    rows = []
    for i, (latitude, degrees) in enumerate([(0.0, 0.00666), (-60.0, 0.01333), (89.5, 0.763), (45.0, 0.01415)]):
        for side in (0, 1):
            for hour in (1, 2):
                rows.append((10 * i + side, dt.datetime(2026, 5, 1, hour), latitude, -0.002 + side * degrees, 0.0))
    positions = spark.createDataFrame(rows, "mmsi long, event_time timestamp, latitude double, longitude double, sog double")
    static = spark.createDataFrame([(1, 80), (None, 81)], "mmsi long, ship_type int")
    found = encounters.ship_meetings(positions, static).collect()
    assert sorted((r.mmsi_a, r.mmsi_b, r.hours, r.tankers) for r in found) == [(0, 1, 2, 1), (10, 11, 2, 0), (20, 21, 2, 0)]
