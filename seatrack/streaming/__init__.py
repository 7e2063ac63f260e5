"""Incremental jobs: bronze landing and the three silver streams.

They reuse the batch operators unchanged; only the watermark and cross-batch
deduplication differ (see :func:`seatrack.operators.conform.dedup_positions`).
"""
