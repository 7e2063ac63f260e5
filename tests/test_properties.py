"""Property tests: each generated batch of inputs runs as one Spark job."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatrack.functions import clean_destination, mmsi_mid, round_half_up

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=30), min_size=1, max_size=40)


@SETTINGS
@given(texts)
def test_cleaning_is_idempotent_and_ignores_case_and_punctuation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    out = df.select(
        clean_destination("raw").alias("c"),
        clean_destination(clean_destination("raw")).alias("cc"),
        clean_destination(F.lower("raw")).alias("lower"),
        clean_destination(F.regexp_replace("raw", "[ .,;:/-]", "--")).alias("punct"),
    ).collect()
    for r in out:
        assert r.c == r.cc
        assert re.fullmatch(r"([A-Z0-9]+( [A-Z0-9]+)*)?", r.c)
        assert r.lower == r.c
        assert r.punct == r.c


ids = st.lists(
    st.one_of(
        st.integers(min_value=0, max_value=10**10).map(str),
        st.text(alphabet="0123456789 \t", max_size=12),
        st.text(max_size=10),
    ),
    min_size=1,
    max_size=60,
)


def mid_rule(text):
    """The MID rule stated in plain Python: nine ASCII digits, first 2-7, after trimming."""
    t = text.strip(" \t\n\r\x0b\x0c")
    return t[:3] if re.fullmatch(r"[2-7][0-9]{8}", t) else None


@SETTINGS
@given(ids)
def test_mid_matches_plain_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(mmsi_mid("x")).collect()]
    assert got == [mid_rule(v) for v in values]


decimals = st.lists(
    st.decimals(min_value=-10**6, max_value=10**6, places=5, allow_nan=False, allow_infinity=False),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(decimals)
def test_round_half_up_matches_decimal(spark, values):
    df = spark.createDataFrame([(str(v),) for v in values], "x string")
    got = [r[0] for r in df.select(round_half_up(F.col("x").cast("decimal(20,5)"), 2)).collect()]
    want = [float(v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in values]
    assert got == want
