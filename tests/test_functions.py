"""Scalar expressions on small rows built here, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from aerolens.functions import bands
from aerolens.functions.geo import bounding_box, box_text
from aerolens.functions.numeric import nan_to_null, rounded_mean
from aerolens.functions.text import fold_name
from aerolens.functions.timestamps import parse_local_timestamp, period_end_of_day


def test_parse_local_timestamp(spark):
    cases = {
        "2024-12-02T00:00:00-06:00": dt.datetime(2024, 12, 2, 0, 0, 0),
        "2024-12-02T25:00:00Z": dt.datetime(2024, 12, 2, 0, 0, 0),
        "2024-12-02T18:00:00.5+05:30": dt.datetime(2024, 12, 2, 18, 0, 0),
        "2024-12-02T18:00-06:00": dt.datetime(2024, 12, 2, 18, 0, 0),
        "2024-12-02 18:30:15": dt.datetime(2024, 12, 2, 18, 30, 15),
        "2024-12-02": dt.datetime(2024, 12, 2),
        "2024-02-30T01:00:00Z": None,
        "2024-12-02T23:61:00Z": dt.datetime(2024, 12, 2),
        "junk": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_local_timestamp(F.col("s")).alias("t"))
           .collect()}
    assert got == cases


def test_period_end_is_next_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 23, 59, 59),)], "ts timestamp_ntz")
    assert df.select(period_end_of_day(F.col("ts"))).first()[0] == dt.datetime(2024, 3, 6)


def test_rounded_mean_is_order_independent_and_rounds_half_up(spark):
    rows = [("a", 0.125), ("a", 0.125), ("b", 10.0), ("b", 20.0), ("b", None), ("c", None),
            ("d", 0.004)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(rounded_mean(F.col("v"), 2).alias("m"))
           .collect()}
    assert got == {"a": 0.13, "b": 15.0, "c": None, "d": 0.0}
    shuffled = df.repartition(7)
    again = {r["k"]: r["m"] for r in shuffled.groupBy("k")
             .agg(rounded_mean(F.col("v"), 2).alias("m")).collect()}
    assert again == got


def test_nan_to_null_keeps_infinities(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (-1.0,), (None,)], "v double")
    assert [r[0] for r in df.select(nan_to_null(F.col("v"))).collect()] == \
        [None, float("inf"), -1.0, None]


def test_fold_name(spark):
    df = spark.createDataFrame([("  Straße\t",), ("STRASSE",), (" côte d'ivoire ",)],
                               "n string")
    assert [r[0] for r in df.select(fold_name(F.col("n"))).collect()] == \
        ["strasse", "strasse", "côte d'ivoire"]


def test_bounding_box_and_text(spark):
    df = spark.createDataFrame([(10.0, 179.9), (-33.45, -70.6667), (0.2, 0.2)],
                               "lat double, lon double")
    out = df.select(bounding_box(F.col("lat"), F.col("lon")).alias("b")).select(
        "b.*", box_text(F.col("b")).alias("t")).collect()
    assert out[0]["t"] == "179.7,9.8,180.1,10.2"
    assert out[0]["max_lon"] == 180.1
    assert out[1]["t"] == "-70.8667,-33.65,-70.4667,-33.25"
    assert out[2]["t"] == "0,0,0.4,0.4"


def test_pm25_severity_edges(spark):
    values = [0.0, 11.99, 12.0, 35.5, 55.5, 150.5, 250.5, 500.0, 500.01, -0.1, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(bands.pm25_severity(F.col("v"))).collect()]
    assert got == ["Good", "Good", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy",
                   "Very Unhealthy", "Hazardous", "Hazardous", None, None, None]


def test_cap_value(spark):
    rows = [("pm25", 600.0), ("pm25", None), ("temperature", 600.0), ("o3", 399.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "n string, v double")
    got = [r[0] for r in df.select(bands.cap_value(F.col("n"), F.col("v"))).collect()]
    assert got == [500.0, None, 600.0, 399.0, 5.0]


def test_report_date(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 1, 18, 0),)], "t timestamp_ntz")
    assert df.select(bands.report_date(F.col("t"))).first()[0] == "Sunday, December 01, 2024"
