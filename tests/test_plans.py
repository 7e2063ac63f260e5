"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from seatrack.plans import export, fleet, gold, ingest, silver

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_JOBS = [
    ingest.land_bronze, ingest.keyed_frames, ingest.subscribe_frames, ingest.log_key_load, ingest.vessel_flags,
    silver.silver_positions, silver.silver_quarantine, silver.silver_static, silver.frame_outcomes,
    silver.layer_counts, gold.report_gaps, gold.vessel_cadence, gold.dark_events, gold.tanker_flow,
    gold.floating_storage, gold.tanker_summary, fleet.fleet_snapshot, fleet.product_locations,
    fleet.operational_brief, fleet.vessel_profile, export.metrics_document,
]


@pytest.mark.parametrize("job", ALL_JOBS, ids=[j.__name__ for j in ALL_JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = physical(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_flag_lookup_is_broadcast(spark, sf0001):
    plan = physical(silver.silver_positions(spark, sf0001))
    assert "BroadcastHashJoin" in plan


def test_tanker_labelling_does_not_shuffle_positions(spark, sf0001):
    plan = physical(gold.tanker_positions(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_latest_rows_cut_before_the_shuffle(spark, sf0001):
    plan = physical(fleet.latest_position(spark, sf0001))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_track_windows_are_bucketed(spark, sf0001):
    plan = physical(gold.report_gaps(spark, sf0001))
    specs = re.findall(r"windowspecdefinition\(([^,]+), ([^,]+), ", plan)
    per_report = [s for s in specs if "event_time" in s[1] or "_bucket" in s[1]]
    assert per_report and all("_bucket" in s[1] for s in per_report)


def test_frames_parsed_once_not_in_filters(spark, sf0001):
    plan = physical(silver.silver_positions(spark, sf0001))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert not [line for line in filters if "from_json" in line]
