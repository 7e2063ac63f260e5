"""Gold jobs against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from seatrack.plans import gold
from tests.compare import assert_same_rows, duck

STAMPS = ("gold_computed_ts",)
# With same-second reports the "previous" report is any one of the tied ones.
TIED_VALUES = ("last_latitude", "last_longitude", "last_sog")

CASES = [
    ("report_gaps", gold.report_gaps, gold.REPORT_GAPS_SQL, ()),
    ("vessel_cadence", gold.vessel_cadence, gold.VESSEL_CADENCE_SQL, ()),
    ("vessel_cadence_approx", gold.vessel_cadence_approx, gold.VESSEL_CADENCE_LOWER_MEDIAN_SQL, ()),
    ("dark_events", gold.dark_events, gold.DARK_EVENTS_SQL, STAMPS + TIED_VALUES),
    ("dark_events_approx", gold.dark_events_approx, gold.DARK_EVENTS_LOWER_MEDIAN_SQL, STAMPS + TIED_VALUES),
    ("dark_summary", gold.dark_summary, gold.DARK_SUMMARY_SQL, ()),
    ("top_dark_events", gold.top_dark_events, gold.TOP_DARK_EVENTS_SQL, ()),
    ("dark_events_by_region", gold.dark_events_by_region, gold.DARK_EVENTS_BY_REGION_SQL, ()),
    ("flag_dark_rates", gold.flag_dark_rates, gold.FLAG_DARK_RATES_SQL, ()),
    ("dark_event_daily_trend", gold.dark_event_daily_trend, gold.DARK_EVENT_DAILY_TREND_SQL, ()),
    ("tanker_set", gold.tanker_set, gold.TANKER_SET_SQL, ()),
    ("tanker_positions", gold.tanker_positions, gold.TANKER_POSITIONS_SQL, ()),
    ("tanker_flow", gold.tanker_flow, gold.TANKER_FLOW_SQL, ()),
    ("regional_tanker_flow", gold.regional_tanker_flow, gold.REGIONAL_TANKER_FLOW_SQL, ()),
    ("vessel_track_summary", gold.vessel_track_summary, gold.VESSEL_TRACK_SUMMARY_SQL, ()),
    ("floating_storage", gold.floating_storage, gold.FLOATING_STORAGE_SQL, STAMPS),
    ("top_floating_storage", gold.top_floating_storage, gold.TOP_FLOATING_STORAGE_SQL, ()),
    ("storage_dark_overlap", gold.storage_dark_overlap, gold.STORAGE_DARK_OVERLAP_SQL, ()),
    ("tanker_summary", gold.tanker_summary, gold.TANKER_SUMMARY_SQL, ()),
    ("recent_flow", gold.recent_flow, gold.RECENT_FLOW_SQL, ()),
    ("tanker_class_conflicts", gold.tanker_class_conflicts, gold.TANKER_CLASS_CONFLICTS_SQL, ()),
    ("tanker_destinations", gold.tanker_destinations, gold.TANKER_DESTINATIONS_SQL, ()),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name,job,sql,ignore", CASES, ids=[c[0] for c in CASES])
def test_gold_matches_duckdb_sql(spark, request, folder, name, job, sql, ignore):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, ignore=ignore)
