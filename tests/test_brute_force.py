"""Spark results against plain-Python versions on generated rows."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolens.functions.numeric import rounded_mean
from aerolens.functions.timestamps import parse_local_timestamp
from aerolens.operators import merge

SETTINGS = dict(max_examples=6, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_parse(s):
    if s is None:
        return None
    m = re.match(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2}))?", s)
    if m:
        try:
            return dt.datetime.strptime(f"{m[1]} {m[2]}:{m[3]}:{m[5] or '00'}",
                                        "%Y-%m-%d %H:%M:%S")
        except ValueError:
            pass
    if re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        try:
            return dt.datetime.strptime(s[:10], "%Y-%m-%d")
        except ValueError:
            return None
    return None


two = st.integers(0, 99).map(lambda n: f"{n:02d}")
local_text = st.one_of(
    st.builds(lambda y, mo, d, sep, h, mi, sec, tail: f"{y}-{mo}-{d}{sep}{h}:{mi}{sec}{tail}",
              st.sampled_from(["2024", "1999", "2023"]),
              st.sampled_from(["01", "02", "03", "06", "12", "13", "00"]),
              st.sampled_from(["01", "15", "28", "29", "30", "31", "32"]),
              st.sampled_from(["T", " ", "t", "_"]), two, two,
              st.one_of(st.just(""), two.map(lambda s: ":" + s)),
              st.sampled_from(["", "Z", "+05:30", "-06:00", ".5", ".000+07:00", "junk", "+00"])),
    st.builds(lambda y, mo, d, tail: f"{y}-{mo}-{d}{tail}",
              st.sampled_from(["2024", "2023"]), st.sampled_from(["02", "04", "11"]),
              st.sampled_from(["29", "30", "31", "09"]), st.sampled_from(["", "T", " x", "Z"])),
    st.text(max_size=12),
    st.none(),
)


@settings(**SETTINGS)
@given(st.lists(local_text, min_size=50, max_size=300))
def test_parse_local_timestamp_matches_python(spark, texts):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["t"] for r in df.select("i", parse_local_timestamp(F.col("s")).alias("t"))
           .collect()}
    for i, s in enumerate(texts):
        assert got[i] == py_parse(s), s


def py_rounded_mean(values, places):
    vs = [v for v in values if v is not None]
    if not vs:
        return None
    units = sum(math.floor(v * 1e6 + 0.5) for v in vs)
    return math.floor(float(units) / (len(vs) * 10 ** (6 - places)) + 0.5) / 10 ** places


@settings(**SETTINGS)
@given(st.lists(st.tuples(st.integers(0, 7),
                          st.one_of(st.none(), st.floats(0, 1000, allow_nan=False),
                                    st.sampled_from([0.005, 0.125, 2.675, 1e-7]))),
                min_size=1, max_size=200))
def test_rounded_mean_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k int, v double").repartition(5)
    for places in (2, 3):
        got = {r["k"]: r["m"] for r in df.groupBy("k")
               .agg(rounded_mean(F.col("v"), places).alias("m")).collect()}
        groups = {}
        for k, v in rows:
            groups.setdefault(k, []).append(v)
        assert got == {k: py_rounded_mean(vs, places) for k, vs in groups.items()}


T0 = dt.datetime(2024, 3, 1)
F0 = dt.datetime(2024, 3, 2, 12)
batch_row = st.tuples(st.integers(0, 3), st.integers(0, 2), st.integers(0, 5),
                      st.integers(0, 3), st.integers(0, 3),
                      st.one_of(st.none(), st.floats(0, 50, allow_nan=False)))


@settings(**SETTINGS)
@given(st.lists(batch_row, min_size=1, max_size=60, unique_by=lambda r: r[:5]),
       st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2),
                          st.floats(0, 50, allow_nan=False)), max_size=10, unique_by=lambda r: r[:2]))
def test_upsert_matches_python(spark, batch, stored):
    # batch rows: (location, pollutant, fetch hour, sensor_pos, result_pos, sd); rows tied
    # on the whole ordering are landed copies in real data, so the generator avoids them

    b = spark.createDataFrame(
        [(F0 + dt.timedelta(hours=h), 100 + sp, sp, loc, rp, T0, pol, float(h * 10 + sp + rp),
          1.0, 2.0, sd) for loc, pol, h, sp, rp, sd in batch],
        "fetched_at timestamp, sensor_id bigint, sensor_pos int, location_id bigint, "
        "result_pos int, datetime timestamp_ntz, pollutant_id bigint, value double, "
        "min_val double, max_val double, sd double")
    s = spark.createDataFrame([(T0, loc, pol, v, 0.0, 0.0, None) for loc, pol, v in stored],
                              "datetime timestamp_ntz, location_id bigint, pollutant_id bigint, "
                              "value double, min_val double, max_val double, sd double")
    got = {(r.location_id, r.pollutant_id): (r.value, r.sd)
           for r in merge.facts_only(merge.upsert_readings(s, b)).collect()}
    want = {(loc, pol): (v, None) for loc, pol, v in stored}
    best = {}
    for loc, pol, h, sp, rp, sd in batch:
        order = (h, sp, rp)
        if (loc, pol) not in best or order >= best[(loc, pol)][0]:
            best[(loc, pol)] = (order, (float(h * 10 + sp + rp), sd))
    want.update({k: v for k, (_, v) in best.items()})
    assert got == want
