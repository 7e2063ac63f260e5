"""Column functions on small hand-built rows (ids, times, destinations, types, geometry)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatrack.functions import (
    bbox_diagonal_nm,
    clean_destination,
    confidence_score,
    event_time,
    frame_key,
    header_value,
    is_tanker,
    mmsi_mid,
    null_if_placeholder,
    parse_boxes,
    product_class,
    region_of,
    round_half_up,
    vessel_category,
)
from seatrack.functions.frames import is_json_object
from seatrack.operators.conform import with_destination, with_flag

# Flags and ports as the lookup tables hold them.
REGISTRY = [("563", "Singapore"), ("533", "Malaysia"), ("412", "China"), ("636", "Liberia")]
ALIASES = [("BERGEN", "BERGEN"), ("NO BGO", "BERGEN"), ("BERGEN HAVN", "BERGEN"), ("SANTOS", "SANTOS"), ("BR SSZ", "SANTOS")]


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


@pytest.mark.parametrize(
    "value,mid",
    [
        ("200000000", "200"), ("799999999", "799"), ("257404040", "257"), ("2574O4040", None), ("  257404040", "257"),
        (None, None), (" ", None), ("25740404", None), ("2574040400", None), ("25740404x", None), ("-57404040", None),
        ("199999999", None), ("800000000", None), ("2574 04040", None),
    ],
)
def test_mmsi_mid_text(spark, value, mid):
    assert one_col(spark, [value], "string").select(mmsi_mid("x")).first()[0] == mid


def test_mmsi_mid_number_and_flag(spark):
    df = spark.createDataFrame([(563012345,), (412345678,), (700123456,), (None,), (3660000,)], "mmsi bigint")
    registry = spark.createDataFrame(REGISTRY, "mid string, flag_country string")
    out = with_flag(df.withColumn("mid", mmsi_mid("mmsi")), registry)
    got = {r.mmsi: (r.mid, r.flag_country) for r in out.collect()}
    assert got[563012345] == ("563", "Singapore")
    assert got[412345678] == ("412", "China")
    assert got[700123456] == ("700", "Unknown")
    assert got[None] == (None, "Unknown")
    assert got[3660000] == (None, "Unknown")


@pytest.mark.parametrize(
    "raw,cleaned",
    [("\tlagos ", "LAGOS"), ("NO/BGO", "NO BGO"), ("==BRSSZ==", "BRSSZ"), ("cape    town", "CAPE TOWN"),
     (None, ""), ("gießen 12", "GIESSEN 12")],
)
def test_clean_destination(spark, raw, cleaned):
    assert one_col(spark, [raw], "string").select(clean_destination("x")).first()[0] == cleaned


@pytest.mark.parametrize(
    "raw,port",
    [
        ("bergen", "BERGEN"), ("no-bgo", "BERGEN"), ("Bergen Havn!", "BERGEN"), ("santos", "SANTOS"), ("BR SSZ", "SANTOS"),
        ("  ", None), ("orders", None), ("none", None), (None, None), ("Santos roads 3", "SANTOS ROADS 3"),
    ],
)
def test_normalize_destination(spark, raw, port):
    aliases = spark.createDataFrame(ALIASES, "alias string, port string")
    df = spark.createDataFrame([(raw,)], "destination_raw string")
    assert with_destination(df, aliases).first()["destination"] == port


def test_placeholders_are_null(spark):
    df = one_col(spark, ["", "UNKNOWN", "NA", "N A", "NIL", "NONE", "ORDER", "ORDERS", "FOR ORDER", "ROTTERDAM"], "string")
    assert [r[0] for r in df.select(null_if_placeholder("x")).collect()] == [None] * 9 + ["ROTTERDAM"]


def test_event_time_reads_leading_seconds_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_col(spark, ["2026-05-11 00:06:54.849488598 +0000 UTC"], "string")
        secs = df.select(F.unix_seconds(event_time("x"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert secs == int(dt.datetime(2026, 5, 11, 0, 6, 54, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize("text", ["n/a", "", None, "2026-13-45 00:00:00", "2026-02-30 10:00:00", "t"])
def test_bad_event_times_are_null(spark, text):
    assert one_col(spark, [text], "string").select(event_time("x")).first()[0] is None


@pytest.mark.parametrize(
    "raw,key",
    [
        ('{"MetaData":{"MMSI":563012345}}', "563012345"),
        ('{"MetaData":{"MMSI":"257000001"}}', "257000001"),
        ('{"MetaData":{"MMSI":563012345},"Sog":NaN}', "563012345"),
        ('{"MetaData":{}}', None),
        ('{"MetaData":{"MMSI":null}}', None),
        ("not json", None),
        ("[1,2,3]", None),
        ("", None),
        ('{"MetaData":{"MMSI":563012345', None),
    ],
)
def test_frame_key(spark, raw, key):
    assert one_col(spark, [raw], "string").select(frame_key("x")).first()[0] == key


def test_header_value_takes_first_exact_key(spark):
    rows = [
        ([("producer", b"edge-a"), ("ingest_ts", b"2026-05-11T00:00:01+00:00"), ("ingest_ts", b"x")],),
        ([("ingest_ts", b"")],),
        ([],),
        (None,),
        ([("Ingest_ts", b"y")],),
    ]
    df = spark.createDataFrame(rows, "h array<struct<key:string,value:binary>>")
    got = [r[0] for r in df.select(header_value("h", "ingest_ts")).collect()]
    assert got == ["2026-05-11T00:00:01+00:00", "", None, None, None]


@pytest.mark.parametrize("code,tanker", [(80, True), (84, True), (89, True), (70, False), (79, False), (90, False), (None, False)])
def test_is_tanker(spark, code, tanker):
    assert one_col(spark, [code], "int").select(is_tanker("x")).first()[0] is tanker


def test_categories_and_products_cover_all_codes(spark):
    df = spark.range(0, 100).select(F.col("id").cast("int").alias("t")).union(spark.createDataFrame([(None,)], "t int"))
    rows = {r.t: (r.c, r.p) for r in df.select("t", vessel_category("t").alias("c"), product_class("t").alias("p")).collect()}
    assert rows[85] == ("Tanker (oil · gas · chemical)", "Crude oil & petroleum products")
    assert rows[82] == ("Tanker (oil · gas · chemical)", "Chemicals & hazardous liquids")
    assert rows[70] == ("Cargo (container · bulk)", "Containers & general cargo")
    assert rows[72] == ("Cargo (container · bulk)", "Hazardous dry cargo")
    assert rows[65] == ("Passenger", "Passengers (no freight)")
    assert rows[45][0] == "High-speed craft"
    assert rows[30][0] == "Fishing"
    assert rows[52][0] == rows[31][0] == "Tug & tow"
    assert rows[50][0] == rows[34][0] == rows[58][0] == "Service / port craft"
    assert rows[36][0] == "Pleasure / sailing"
    assert rows[None] == ("Unknown / other", "Unspecified cargo")
    assert rows[0] == ("Unknown / other", "Unspecified cargo")
    assert rows[99] == ("Unknown / other", "Non-cargo (service · fishing · other)")


@pytest.mark.parametrize(
    "gap,normal,expected",
    [(3600, 10, 1.0), (0, 100, 0.0), (10**9, 10, 1.0), (3600, 1800, 0.5), (1860, 1800, 0.2583)],
)
def test_confidence_score(spark, gap, normal, expected):
    df = spark.createDataFrame([(gap, float(normal))], "g bigint, n double")
    assert df.select(confidence_score("g", "n")).first()[0] == expected


def test_round_half_up_on_decimal_value(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (84.4994522170352,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got == [0.13, 1.01, 84.5, -0.13]


def test_bbox_diagonal(spark):
    df = spark.createDataFrame([(1.0, 1.0, 103.8, 103.8), (1.0, 2.0, 103.8, 103.8)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(bbox_diagonal_nm(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == 0.0
    assert abs(got[1] - 60.0) < 0.01


def test_region_edges_are_inclusive(spark):
    df = spark.createDataFrame([(0.4, 102.8), (2.0, 105.4), (2.0001, 105.4), (None, 103.0), (51.0, 3.0)], "lat double, lon double")
    got = [r[0] for r in df.select(region_of("lat", "lon")).collect()]
    assert got == ["Singapore & Malacca", "Singapore & Malacca", "Open water / transit", "Open water / transit",
                   "Rotterdam & North Sea"]


@pytest.mark.parametrize("text", ["-90,-180,90,180", " 0 , 0 , 1 , 1 ;-1,-1,0,0;"])
def test_boxes_accepted(text):
    assert parse_boxes(text)


@pytest.mark.parametrize("text", ["", ";", "0,0,1", "0,0,1,1,", "0,zero,1,1", "0,0,nan,1", "-90.5,0,0,1", "0,0,1,180.5", "3,0,3,1", "0,7,1,-7", "0,0,1,1;2"])
def test_boxes_rejected(text):
    with pytest.raises(ValueError):
        parse_boxes(text)




# Deliberately broken frames: only text that is one JSON object counts.
@pytest.mark.parametrize(
    "text, key",
    [
        ('{"MetaData":{"MMSI":257404040.0}}', "257404040"), ('{"MetaData":{"MMSI":"257404040"},"Sog":NaN}', "257404040"),
        ('{"MetaData":{"MMSI":257404040}} trailing', None), ('{"MetaData":{"MMSI":257404040}}{"a":1}', None),
        ('{"MetaData":{"MMSI":257404040}},"y":{"a":1}', None), ('[{"MetaData":{"MMSI":257404040}}]', None),
        ('{"MetaData":{"MMSI":257404040}', None), ("", None), (None, None), ("7", None),
    ],
)
def test_only_one_object_is_a_frame(spark, text, key):
    from seatrack.functions.frames import frame_key

    assert one_col(spark, [text], "string").select(frame_key("x")).first()[0] == key


@pytest.mark.parametrize(
    "mmsi,key",
    [('"563012345.0"', "563012345.0"), ("563012345.0", "563012345"), ('"5.63E8"', "5.63E8"), ("5.63012345E8", "563012345")],
)
def test_frame_key_keeps_text_and_drops_the_fraction_of_numbers(spark, mmsi, key):
    frame = '{"MetaData":{"MMSI":' + mmsi + "}}"
    assert one_col(spark, [frame], "string").select(frame_key("x")).first()[0] == key


def test_only_one_whole_object_is_a_frame(spark):
    # Made-up malformed frames that try to close what is put around them.
    broken = ['{"a":1', "[1]", "null", "", "{} x", "{},{}", '{}],"end":1,"x":[{}', '{}],"text":[{}', '{}],"end":[{}]} ', None]
    whole = ["{}", ' {"a":NaN} ', '{"text":[{}],"end":[{"_hash":1}]}']
    found = one_col(spark, broken + whole, "string").select(is_json_object("x")).collect()
    assert [r[0] for r in found] == [False] * len(broken) + [True] * len(whole)
