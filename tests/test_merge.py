"""Merge laws on the landed batch and on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from aerolens.operators import merge, readings
from aerolens.schemas import READING_COLUMNS
from aerolens.sources.tables import TableFolder


def _sorted(df):
    return sorted(tuple(r) for r in merge.facts_only(df).collect())


def _batch(spark, folder):
    return readings.keyed_batch(readings.flatten_measurements(
        TableFolder(spark, folder).measurement_docs))


def test_upsert_twice_changes_nothing(spark, sf001):
    t = TableFolder(spark, sf001)
    b = _batch(spark, sf001)
    once = merge.upsert_readings(t.readings, b)
    twice = merge.upsert_readings(once, b)
    assert _sorted(once) == _sorted(twice)


def test_upsert_in_two_pieces_equals_one(spark, odd):
    t = TableFolder(spark, odd)
    b = _batch(spark, odd)
    cut = b.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    early, late = b.where(F.col("fetched_at") < cut), b.where(F.col("fetched_at") >= cut)
    in_pieces = merge.upsert_readings(merge.upsert_readings(t.readings, early), late)
    late_first = merge.upsert_readings(merge.upsert_readings(t.readings, late), early)
    whole = merge.upsert_readings(t.readings, b)
    assert _sorted(in_pieces) == _sorted(whole) == _sorted(late_first)


def _rows(spark):
    ts = dt.datetime(2024, 3, 1)
    stored = spark.createDataFrame(
        [(ts, 1, 2, 5.0, 1.0, 9.0, 0.5), (ts, 1, 3, 7.0, 2.0, 8.0, None)],
        "datetime timestamp_ntz, location_id bigint, pollutant_id bigint, value double, "
        "min_val double, max_val double, sd double")
    f1, f2 = dt.datetime(2024, 3, 2, 12), dt.datetime(2024, 3, 3, 12)
    batch = spark.createDataFrame(
        [  # two rows for one key: the later fetch wins, its NULLs included
            (f1, 10, 0, 1, 0, ts, 2, 6.0, 1.5, 9.5, 0.7),
            (f2, 11, 1, 1, 0, ts, 2, 6.5, None, 9.9, None),
            # a copy landed twice
            (f1, 12, 2, 1, 4, ts, 9, 3.0, 3.0, 3.0, None),
            (f1, 12, 2, 1, 4, ts, 9, 3.0, 3.0, 3.0, None),
        ],
        "fetched_at timestamp, sensor_id bigint, sensor_pos int, location_id bigint, "
        "result_pos int, datetime timestamp_ntz, pollutant_id bigint, value double, "
        "min_val double, max_val double, sd double")
    return stored, batch


def test_upsert_last_row_wins_with_nulls(spark):
    stored, batch = _rows(spark)
    got = {(r.location_id, r.pollutant_id): r for r in
           merge.facts_only(merge.upsert_readings(stored, batch)).collect()}
    assert len(got) == 3
    assert (got[(1, 2)].value, got[(1, 2)].min_val, got[(1, 2)].sd) == (6.5, None, None)
    assert got[(1, 3)].value == 7.0
    assert got[(1, 9)].value == 3.0


def test_insert_ignore_keeps_stored_then_first(spark):
    stored, batch = _rows(spark)
    got = {(r.location_id, r.pollutant_id): r for r in
           merge.facts_only(merge.insert_ignore_readings(stored, batch)).collect()}
    assert got[(1, 2)].value == 5.0
    assert got[(1, 9)].value == 3.0
    assert len(got) == 3


def test_upsert_columns_keeps_other_columns(spark):
    stored = spark.createDataFrame([(1, "A", 100.0, "R1"), (2, "B", None, None)],
                                   "id int, country_name string, gdp_per_capita double, "
                                   "region string")
    batch = spark.createDataFrame([(1, None), (3, " c ")], "id int, country_name string")
    got = sorted(tuple(r) for r in merge.upsert_columns(stored, batch, ["id"],
                                                        ["country_name"]).collect())
    assert got == [(1, None, 100.0, "R1"), (2, "B", None, None), (3, " c ", None, None)]


def test_merge_result_columns(spark, odd):
    t = TableFolder(spark, odd)
    out = merge.facts_only(merge.upsert_readings(t.readings, _batch(spark, odd)))
    assert out.columns == READING_COLUMNS


def test_upsert_origin_labels(spark):
    ts = dt.datetime(2024, 3, 1)
    f_old, f_new = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 3)
    stored = spark.createDataFrame(
        [(ts, 1, 1, 5.0, 1.0, 9.0, 0.5, None, None, None),      # replaced with new values
         (ts, 1, 2, 7.0, 2.0, 8.0, None, None, None, None),     # replaced with equal values
         (ts, 1, 3, 4.0, 4.0, 4.0, None, f_new, 0, 0),          # later than the batch row
         (ts, 1, 4, 1.0, 1.0, 1.0, None, None, None, None)],    # no batch row
        "datetime timestamp_ntz, location_id bigint, pollutant_id bigint, value double, "
        "min_val double, max_val double, sd double, src_fetched_at timestamp, "
        "src_sensor_pos int, src_result_pos int")
    batch = spark.createDataFrame(
        [(f_old, 1, 0, 1, 0, ts, 1, 6.0, 1.0, 9.0, 0.5),
         (f_old, 1, 0, 1, 1, ts, 2, 7.0, 2.0, 8.0, None),
         (f_old, 1, 0, 1, 2, ts, 3, 9.0, 9.0, 9.0, None),
         (f_old, 1, 0, 1, 3, ts, 5, 2.0, 2.0, 2.0, None)],
        "fetched_at timestamp, sensor_id bigint, sensor_pos int, location_id bigint, "
        "result_pos int, datetime timestamp_ntz, pollutant_id bigint, value double, "
        "min_val double, max_val double, sd double")
    got = {r.pollutant_id: (r.origin, r.value) for r in
           merge.upsert_readings(stored, batch, with_origin=True).collect()}
    assert got == {1: ("updated", 6.0), 2: ("unchanged", 7.0), 3: ("kept", 4.0),
                   4: ("kept", 1.0), 5: ("inserted", 2.0)}
