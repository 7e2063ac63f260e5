"""The metrics document: every layer, rollup, top list and freshness in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatrack.operators import bronze, conform, fleet, report, tankers, tracks
from seatrack.plans.common import folder, quarantine_from_log
from seatrack.session import discard, fresh_folder
from seatrack.sources.sinks import materialize, write_metrics


def export_document(
    work: str,
    positions: DataFrame,
    static: DataFrame,
    quarantine: DataFrame,
    layer_counts: DataFrame,
    quarantine_rate: DataFrame,
    dark: DataFrame,
    flow: DataFrame,
    storage: DataFrame,
    json_path: str,
) -> DataFrame:
    """Build the document, write it as JSON to ``json_path`` and return it.

    ``positions`` and ``static`` feed the fleet sections; ``dark``, ``flow`` and
    ``storage`` are stored gold tables. What several parts read is written once below
    ``work`` and deleted at the end: the newest report of each vessel and flag, from which
    the snapshot, the flags and the freshness come without another scan of the positions,
    the fleet snapshot, and the latest static records. The document stays there.
    """
    newest = materialize(fleet.newest_reports(positions), f"{work}/newest_reports")
    stamps = newest.select("report.event_time", "bronze_ingest_ts", "silver_processed_ts")
    reports = newest.select("report.*")
    snapshot = materialize(fleet.fleet_snapshot(reports, static), f"{work}/fleet_snapshot")
    latest = materialize(fleet.latest_static(static), f"{work}/latest_static")
    overspeed = fleet.overspeed_vessels(snapshot)
    parts = {
        "tanker_summary": report.tanker_summary(tankers.tanker_ids(static), flow, storage),
        "recent_flow": report.recent_flow(flow),
        "top_floating_storage": report.top_floating_storage(storage),
        "vessel_categories": fleet.count_by(latest, "category", 12),
        "cargo_products": fleet.count_by(latest, "product", 12),
        "product_locations": fleet.product_locations(snapshot),
        "live_positions": report.live_positions(snapshot),
        "region_activity": fleet.region_activity(snapshot),
        "anomaly_triage": report.anomaly_triage(dark, storage, overspeed, quarantine),
        "top_overspeed": report.top_overspeed(overspeed),
        "layer_counts": layer_counts,
        "quarantine_rate": quarantine_rate,
        "quarantine_reasons": report.quarantine_reasons(quarantine),
        "dark_summary": report.dark_summary(dark),
        "top_dark_events": report.top_dark_events(dark),
        "top_flags": report.top_flags(reports),
        "top_destinations": report.top_destinations(static),
        "freshness": report.freshness(stamps, gold=dark),
    }
    document = materialize(report.metrics_document(parts), f"{work}/document")
    write_metrics(document, json_path)
    for piece in ("newest_reports", "fleet_snapshot", "latest_static"):
        discard(document.sparkSession, f"{work}/{piece}")
    return document


def metrics_document(spark: SparkSession, data_dir: str, json_path: str | None = None) -> DataFrame:
    """The nested metrics document (17 keys) over a data folder: layer counts and
    quarantine from the frame log, fleet and gold sections from the conformed tables.
    It is also written as JSON to ``json_path``, by default below the checkpoint folder.

    The log is parsed twice: once for the one-pass outcome counts, once for the
    quarantined rows. Pieces used by several sections are written once to a fresh folder
    below the shared checkpoint folder, read back, and deleted when the document is written.
    """
    work = fresh_folder(spark, "metrics")
    f = folder(spark, data_dir)
    positions, static = f.vessel_positions, f.ship_static
    outcomes = materialize(conform.frame_outcomes(bronze.to_bronze(f.ais_log)), f"{work}/outcomes")
    dark = materialize(tracks.dark_events(positions), f"{work}/dark_events")
    document = export_document(
        work,
        positions,
        static,
        quarantine=materialize(quarantine_from_log(f), f"{work}/quarantine"),
        layer_counts=report.layer_counts_from_outcomes(f.ais_log, outcomes, dark),
        quarantine_rate=report.quarantine_rate_from_outcomes(outcomes),
        dark=dark,
        flow=materialize(tankers.hourly_flow(positions, static), f"{work}/tanker_flow"),
        storage=materialize(tankers.floating_storage(positions, static), f"{work}/floating_storage"),
        json_path=json_path or f"{work}/metrics",
    )
    for piece in ("outcomes", "dark_events", "quarantine", "tanker_flow", "floating_storage"):
        discard(spark, f"{work}/{piece}")
    return document
