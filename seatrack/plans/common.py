"""Shared plumbing of the jobs: the data folder and its derived layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatrack.operators import bronze, conform, tracks
from seatrack.session import use_utc
from seatrack.sources.tables import DataFolder


def folder(spark: SparkSession, data_dir: str) -> DataFolder:
    """The tables of ``data_dir``, with the session clock pinned to UTC."""
    use_utc(spark)
    return DataFolder(spark, data_dir)


def positions_from_log(f: DataFolder) -> tuple[DataFrame, DataFrame]:
    """(positions, quarantine) conformed from the folder's frame log."""
    return conform.conform_positions(bronze.to_bronze(f.ais_log), f.flag_registry)


def quarantine_from_log(f: DataFolder) -> DataFrame:
    """Rejected position frames from the folder's frame log (needs no lookups)."""
    return conform.conform_quarantine(bronze.to_bronze(f.ais_log))


def static_from_log(f: DataFolder) -> DataFrame:
    """Static records conformed from the folder's frame log."""
    return conform.conform_static(bronze.to_bronze(f.ais_log), f.flag_registry, f.port_aliases)


def gold_dark_events(f: DataFolder, exact: bool = True) -> DataFrame:
    """Dark periods over the folder's conformed positions, default parameters."""
    return tracks.dark_events(f.vessel_positions, exact=exact)
