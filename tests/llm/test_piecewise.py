"""Piecewise hashes of edited, repeated and odd texts, all made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from seatrack.llm import piecewise
from seatrack.llm.piecewise import likeness, piecewise_fingerprint, piecewise_hash


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéfghi", k=rng.randint(2, 8))) for _ in range(n))


@pytest.mark.parametrize("text", [None, "", "a", "ab" * 9000, " " * 300, prose(1, 5000), "é😀" * 50])
def test_signatures_stay_short(text, monkeypatch):
    size, fine, coarse = piecewise_hash(text).split(":")
    assert len(coarse) <= len(fine) <= piecewise.PIECES
    assert bool(fine) == bool(text)
    monkeypatch.setattr(piecewise, "BLOCK", 64)
    assert piecewise_hash(text) == f"{size}:{fine}:{coarse}"


def test_likeness_tells_edits_from_other_texts(spark):
    rows = []
    for n in (12, 60, 400, 5000):
        for seed in range(8):
            text = prose(seed, n)
            rows.append((n, text, text[: -len(text) // 3] + prose(seed + 50, n // 3), prose(seed + 99, n)))
    df = spark.createDataFrame(rows, "n int, a string, b string, c string").select("n", *[piecewise_fingerprint(F.col(c)).alias(c) for c in "abc"])
    got = df.select("n", likeness(F.col("a"), F.col("b")).alias("edited"), likeness(F.col("a"), F.col("c")).alias("other"), likeness(F.col("a"), F.col("a")).alias("same"))
    for n, edited, other in got.groupBy("n").agg(F.avg("edited"), F.max("other")).collect():
        assert edited > 0.5 > other, n
    assert got.where("same <> 1").count() == 0
    odd = spark.createDataFrame([(None, "2::"), ("2::", "2:A:A"), ("2::", "2::")], "a string, b string")
    assert [r[0] for r in odd.select(likeness(F.col("a"), F.col("b"))).collect()] == [None, 0.0, 1.0]
