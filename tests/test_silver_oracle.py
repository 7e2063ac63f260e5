"""Silver jobs against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from seatrack.plans import silver
from tests.compare import assert_same_rows, duck

STAMPS = ("silver_processed_ts", "bronze_ingest_ts", "latest_gold_computed")

CASES = [
    ("silver_quarantine", silver.silver_quarantine, silver.SILVER_QUARANTINE_SQL, None),
    ("silver_positions", silver.silver_positions, silver.SILVER_POSITION_KEYS_SQL, ["mmsi", "event_time", "mid", "flag_country"]),
    ("silver_static", silver.silver_static, silver.SILVER_STATIC_SQL, None),
    ("normalized_destinations", silver.normalized_destinations, silver.NORMALIZED_DESTINATIONS_SQL, None),
    ("frame_outcomes", silver.frame_outcomes, silver.FRAME_OUTCOMES_SQL, None),
    ("quarantine_rate", silver.quarantine_rate, silver.QUARANTINE_RATE_SQL, None),
    ("quarantine_reasons", silver.quarantine_reasons, silver.QUARANTINE_REASONS_SQL, None),
    ("dedup_positions", silver.dedup_positions, silver.DEDUP_POSITION_KEYS_SQL, ["mmsi", "event_time"]),
    ("silver_duplicate_keys", silver.silver_duplicate_keys, silver.SILVER_DUPLICATE_KEYS_SQL, None),
    ("newest_positions", silver.newest_positions, silver.NEWEST_POSITIONS_SQL, None),
    ("freshness", silver.freshness, silver.FRESHNESS_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_silver_matches_duckdb_sql(spark, request, folder, name, job, sql, columns):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, ignore=STAMPS, columns=columns)


def test_dedup_keeps_one_row_per_key(spark, sf001):
    out = silver.dedup_positions(spark, sf001)
    assert out.count() == out.select("mmsi", "event_time").distinct().count()
