"""Ingest jobs against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from seatrack.plans import ingest
from tests.compare import assert_same_rows, duck

CASES = [
    ("keyed_frames", ingest.keyed_frames, ingest.KEYED_FRAMES_SQL, ()),
    ("feed_key_groups", ingest.feed_key_groups, ingest.FEED_KEY_GROUPS_SQL, ()),
    ("subscribe_frames", ingest.subscribe_frames, ingest.SUBSCRIBE_FRAMES_SQL, ()),
    ("land_bronze", ingest.land_bronze, ingest.LAND_BRONZE_SQL, ("bronze_ingest_ts",)),
    ("newest_bronze", ingest.newest_bronze, ingest.NEWEST_BRONZE_SQL, ("bronze_ingest_ts",)),
    ("feed_delays", ingest.feed_delays, ingest.FEED_DELAYS_SQL, ()),
    ("bronze_offset_audit", ingest.bronze_offset_audit, ingest.BRONZE_OFFSET_AUDIT_SQL, ()),
    ("log_key_load", ingest.log_key_load, ingest.LOG_KEY_LOAD_SQL, ()),
    ("log_key_mismatches", ingest.log_key_mismatches, ingest.LOG_KEY_MISMATCHES_SQL, ()),
    ("vessel_flags", ingest.vessel_flags, ingest.VESSEL_FLAGS_SQL, ()),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql,ignore", CASES, ids=[c[0] for c in CASES])
def test_ingest_matches_duckdb_sql(spark, request, folder, name, job, sql, ignore):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, ignore=ignore)


def test_bad_box_list_fails_before_reading(spark):
    with pytest.raises(ValueError):
        ingest.subscribe_frames(spark, "/nonexistent-folder", boxes="1,200,2,201")
