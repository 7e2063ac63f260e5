"""The metrics document against the jobs that give its parts, and writes that replace or append."""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from seatrack.operators.bronze import keyed_frames, write_frame_log
from seatrack.plans import export, fleet, gold, silver
from seatrack.session import checkpoint_root
from seatrack.sources.sinks import overwrite_table


def test_document_holds_what_each_job_returns(spark, sf0001, tmp_path):
    path = f"{tmp_path}/metrics"
    document = export.metrics_document(spark, sf0001, path).first().asDict(recursive=True)
    rows = lambda job, order="rank": [r.asDict() for r in job(spark, sf0001).orderBy(order).collect()]
    lists = {
        "vessel_categories": fleet.vessel_categories,
        "cargo_products": fleet.cargo_products,
        "product_locations": fleet.product_locations,
        "vessel_positions": fleet.live_positions,
        "quarantine_reasons": silver.quarantine_reasons,
        "top_dark_events": gold.top_dark_events,
        "top_flags": fleet.top_flags,
        "top_destinations": fleet.top_destinations,
    }
    for key, job in lists.items():
        assert document[key] == rows(job), key
    assert document["regions"] == rows(fleet.region_activity, "region_order")
    assert document["anomalies"]["overspeed"] == rows(fleet.top_overspeed)
    triage = {card["signal"]: card["count"] for card in document["anomalies"]["triage"]}
    assert triage == {r["signal"]: r["count"] for r in fleet.anomaly_triage(spark, sf0001).collect()}
    assert document["commodity"]["recent_flow"] == rows(gold.recent_flow)
    assert document["commodity"]["floating_storage"] == rows(gold.top_floating_storage)
    assert document["layers"] == {r["layer"]: r["rows"] for r in silver.layer_counts(spark, sf0001).collect()}
    assert document["quarantine_rate"] == silver.quarantine_rate(spark, sf0001).first()["quarantine_rate"]
    assert document["dark_events"] == gold.dark_summary(spark, sf0001).first().asDict()
    assert document["freshness"]["latest_event_time"] == silver.freshness(spark, sf0001).first()["latest_event_time"]
    assert len(document["region_order"]) == 4 and document["generated_at"]
    assert len(document) == 17
    (text,) = spark.read.text(path).collect()
    assert list(json.loads(text.value)) == list(document)


def test_failed_replacement_keeps_the_old_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    overwrite_table(spark.range(3), path)
    overwrite_table(spark.range(5), path)
    with pytest.raises(PySparkException):
        overwrite_table(spark.range(2).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 5


def test_replacement_leaves_no_copy(spark, tmp_path):
    copies = lambda: set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/seatrack-table-*"))
    before = copies()
    for n in (3, 5):
        overwrite_table(spark.range(n), f"{tmp_path}/table")
    assert copies() == before


def test_frame_log_appends_records_unchanged(spark, tmp_path):
    # Made-up frames: one with an id, one without, one that is no JSON.
    frames = [('{"MetaData": {"MMSI": 563012345}}', "t1"), ("{}", "t2"), ("no frame", None)]
    records = keyed_frames(spark.createDataFrame(frames, "raw_frame string, received_at string"))
    for _ in range(2):
        write_frame_log(records, "files", path=f"{tmp_path}/log")
    stored = spark.read.parquet(f"{tmp_path}/log").collect()
    found = sorted((bytes(r.value).decode(), r.key and bytes(r.key).decode()) for r in stored)
    assert found == sorted([(frames[0][0], "563012345"), ("{}", None), ("no frame", None)] * 2)
    with pytest.raises(ValueError):
        write_frame_log(records, "files")
