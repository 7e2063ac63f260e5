"""Composite jobs (cards, brief, profile, layer counts) against DuckDB SQL."""

from __future__ import annotations

import pytest

from seatrack.plans import fleet, silver
from tests.compare import assert_same_rows, duck

CASES = [
    ("anomaly_triage", fleet.anomaly_triage, fleet.ANOMALY_TRIAGE_SQL),
    ("operational_brief", fleet.operational_brief, fleet.OPERATIONAL_BRIEF_SQL),
    ("vessel_profile", fleet.vessel_profile, fleet.VESSEL_PROFILE_SQL),
    ("layer_counts", silver.layer_counts, silver.LAYER_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_composite_matches_duckdb_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
