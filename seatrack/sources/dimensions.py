"""Lookup dimensions (flag registry, port aliases) and size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are shipped whole to every task; a larger one
# (a caller's own, much bigger registry) is joined by shuffle instead.
BROADCAST_ROW_LIMIT = 200_000
# A plan estimated at up to this many bytes (compressed files for a scan) is
# broadcast without counting.
BROADCAST_BYTE_LIMIT = 8 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a plan (file sizes for scans), without running it."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:  # estimates are unavailable on some session types
        return None


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Broadcast hint for a lookup table only when its size is known to be small.

    A plan whose estimated size (for a scan: its files) is within ``max_bytes`` is
    broadcast without running anything. Otherwise its rows are counted, up to
    ``max_rows + 1``, in one small job. Beyond either limit the plain DataFrame is
    returned and Spark, with adaptive execution, picks the join from real sizes.
    """
    est = estimated_bytes(df)
    if est is not None and est <= max_bytes:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def flag_dimension(registry: DataFrame) -> DataFrame:
    """``(mid, flag_country)`` from a registry table, one row per MID."""
    return registry.select(F.col("mid").cast("string"), F.col("flag_country").cast("string")).dropDuplicates(
        ["mid"]
    )


def alias_dimension(aliases: DataFrame) -> DataFrame:
    """``(alias, port)`` from an alias table, one row per alias."""
    return aliases.select(F.col("alias").cast("string"), F.col("port").cast("string")).dropDuplicates(["alias"])
