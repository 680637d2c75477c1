"""Whole reports over a few made-up rows, with every expected row written out."""

import datetime as dt
import math

import pytest

from aerolens.operators import readings
from aerolens.plans import analytics, dashboard, discovery, documents, ingest, measurements
from aerolens.session import new_work_dir
from aerolens.sources.tables import TABLE_SCHEMAS

FIRST, LAST, LATEST = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 31), dt.datetime(2024, 3, 31, 18)
EARLY, LATE = dt.datetime(2024, 6, 10), dt.datetime(2024, 6, 11)
JUNE = [dt.datetime(2024, 6, day) for day in range(1, 8)]
NAN = float("nan")


def _fact(when, location, pollutant, value):
    return when, location, pollutant, value, value, value, None


def _result(value, pollutant, day, low=1.0):
    return value, (pollutant,), ((f"{day:%Y-%m-%d}T00:00:00+02:00",),), (low, 9.0, None)


PM25, NO2 = (2, "pm25", "µg/m³", "PM 2.5"), (5, "no2", "µg/m³", "NO2")

TABLES = {
    "country_facts": [(1, None, 1.0, "north"), (2, "Bland", 2.0, "north"), (4, "aland", 3.0, None),
                      (5, "Fland", 4.0, "south"), (6, "Aland", 5.0, "south")],
    # Country 9 is not stored.
    "monitor_sites": [(7001, 10.0, 10.0, 6, "centre"), (7002, 3.0, 4.0, 2, None), (7003, 0.0, 0.0, 9, "x"),
                      (7004, 0.0, 0.0, 1, "y"), (7005, 0.0, 0.0, 4, "z")],
    "pollutant_params": [(2, "pm25", "µg/m³", "PM2.5"), (5, "no2", "µg/m³", "NO2 mass"), (7, "no2", "ppm", "NO2"),
                         (8, "co", "ppm", None)],
    "sensor_registry": [(1, 2, 7001), (2, 5, 7001), (3, 7, 7002), (4, 77, 7001), (5, 2, 9999)],
    "aqi_readings": [
        _fact(FIRST, 7001, 2, 10.0), _fact(FIRST, 7001, 5, 4.0), _fact(FIRST, 7001, 7, 1.0), _fact(LAST, 7001, 2, -3.0),
        _fact(LATEST, 7001, 8, None), _fact(FIRST, 7002, 2, 20.0), _fact(LATEST, 7002, 2, 30.0), _fact(LATEST, 7002, 99, 5.0),
        _fact(LATEST, 7003, 2, 99.0), _fact(FIRST, 7004, 2, 7.0), _fact(FIRST, 7005, 2, 7.0)],
    "measurement_docs": [
        (EARLY, 1, 0, 7001, [_result(5.0, 2, JUNE[1]), _result(0.0, 2, JUNE[2]), _result(-1.0, 2, JUNE[3]),
                             _result(None, 2, JUNE[4]), _result(NAN, 2, JUNE[5])]),
        (LATE, 2, 1, 7001, [_result(6.0, 2, JUNE[1], low=None)]), (EARLY, 2, 1, 7001, [_result(3.0, 5, LAST)]),
        (EARLY, 3, 0, 7002, []), (EARLY, 3, 0, 7002, None),
        (EARLY, 66, 0, 8888, [_result(1.0, None, LAST)]), (EARLY, 9, 0, 8888, [_result(2.0, 66, JUNE[1])])],
    "location_docs": [
        (EARLY, [(7001, "Old", (1.0, 2.0), (6, "Aland"), [(1, (2, "pm25", "µg/m³", "PM2.5"))]),
                 (7777, "second", (3.0, 4.0), (8, "Second"), [(70, PM25)])]),
        (LATE, [(7001, " New ", None, (6, "Aland "), [(1, PM25), (50, NO2)])]),
        (EARLY, [(7002, None, (3.0, 4.0), (2, "Bland"), None)]),
        (EARLY, [(7010, "T", (3.0, 4.0), (6, "Nland"), [(50, (5, "x", "y", "z"))])]), (LATE, []), (LATE, None)],
    "worklist": [(0, "7001"), (1, "7001"), (2, "7002"), (3, "12")],
    "country_feed": [(1, EARLY, [(6, "Aland", "AL"), (2, "Bland", "BL")]),
                     (2, EARLY, [(2, "Bland", "BL"), (3, None, "XX"), (4, "Cland", "CL")])],
    "capitals": [("Bland", "Btown", 3.1, 4.1), ("Cland", "Ctown", 50.0, 50.0)],
    # The first sample is sent twice.
    "raw_samples": [(1, 1, 7001, 2, JUNE[0], 4.0), (2, 1, 7001, 2, JUNE[0], 4.0),
                    (3, 1, 7001, 2, dt.datetime(2024, 6, 1, 23, 59), -2.0), (4, 1, 7001, 2, JUNE[1], NAN),
                    (5, 1, 7001, 2, JUNE[1], None), (6, 1, 7001, 2, dt.datetime(2024, 6, 2, 1), 8.0)],
}

DAILY = [(FIRST, "Aland", "no2", 2.5), (FIRST, "Aland", "pm25", 10.0), (LATEST, "Aland", "co", None),
         (FIRST, "Bland", "pm25", 20.0), (LATEST, "Bland", "pm25", 30.0), (FIRST, "aland", "pm25", 7.0)]
CHOSEN = [(FIRST, "Aland", None, 2.5, 10.0), (LAST, "Aland", None, None, None), (LATEST, "Aland", None, None, None),
          (FIRST, "Bland", None, None, 20.0), (LATEST, "Bland", None, None, 30.0)]

# Report, columns compared (all if none are named), rows.
EXPECTED = [
    (analytics.enriched_readings, "location_id pollutant_id value country_name locality pollutant units", [
        (7001, 2, 10.0, "Aland", "centre", "pm25", "µg/m³"), (7001, 5, 4.0, "Aland", "centre", "no2", "µg/m³"),
        (7001, 7, 1.0, "Aland", "centre", "no2", "ppm"), (7001, 2, -3.0, "Aland", "centre", "pm25", "µg/m³"),
        (7001, 8, None, "Aland", "centre", "co", "ppm"), (7002, 2, 20.0, "Bland", None, "pm25", "µg/m³"),
        (7002, 2, 30.0, "Bland", None, "pm25", "µg/m³"), (7004, 2, 7.0, None, "y", "pm25", "µg/m³"),
        (7005, 2, 7.0, "aland", "z", "pm25", "µg/m³")]),
    (analytics.latest_timestamp, "", [(LATEST,)]),
    (analytics.daily_country_avg, "", [*DAILY, (LAST, "Aland", "pm25", -3.0), (FIRST, None, "pm25", 7.0)]),
    (analytics.country_reading_counts, "", [(1, None, 1), (2, "Bland", 3), (4, "aland", 1), (6, "Aland", 4)]),
    (analytics.country_pm25_ranking, "", [
        (2, "Bland", 25.0, 2, 1), (1, None, 7.0, 1, 2), (4, "aland", 7.0, 1, 2), (6, "Aland", 3.5, 2, 3)]),
    (analytics.pollutants_in_country, "", [(2, "pm25", "PM2.5", "µg/m³"), (5, "no2", "NO2 mass", "µg/m³")]),
    (analytics.latest_country_readings, "", [(LATEST, 7001, "co", None)]),
    (analytics.pm25_first_readings, "country datetime location_id value", [
        (None, FIRST, 7004, 7.0), ("Aland", FIRST, 7001, 10.0), ("Bland", FIRST, 7002, 20.0),
        ("Bland", LATEST, 7002, 30.0), ("aland", FIRST, 7005, 7.0)]),
    (analytics.table_scan, "", [r for r in TABLES["aqi_readings"] if r[2] == 2]),
    (analytics.date_range_filter, "", [r for r in TABLES["aqi_readings"] if r[0] != LATEST]),
    (dashboard.drop_negative_averages, "", [*DAILY, (LAST, "Aland", "pm25", None)]),
    (dashboard.collapse_duplicates, "", [*DAILY, (LAST, "Aland", "pm25", None)]),
    (dashboard.country_list, "", [("Aland", 1), ("Bland", 2), ("aland", 3)]),
    (dashboard.select_countries, "datetime country co no2 pm25", CHOSEN),
    (dashboard.country_series, "datetime country co no2 pm25 row_number", [(*r, i) for i, r in enumerate(CHOSEN, 1)]),
    (dashboard.drop_empty_pollutants, "", [("no2",), ("pm25",)]),
    (dashboard.series_peak, "", [(23.0,)]),
    (dashboard.pollutant_label, "name id label", [
        ("pm25", 2, "PM2.5 (µg/m³)"), ("no2", 5, "NO2 mass (µg/m³)"), ("co", 8, None)]),
    (measurements.flatten_measurements, "sensor_id result_pos datetime pollutant_id value min_val", [
        (1, 0, JUNE[1], 2, 5.0, 1.0), (1, 1, JUNE[2], 2, 0.0, 1.0), (1, 2, JUNE[3], 2, -1.0, 1.0), (1, 3, JUNE[4], 2, None, 1.0),
        (1, 4, JUNE[5], 2, NAN, 1.0), (2, 0, JUNE[1], 2, 6.0, None), (2, 0, LAST, 5, 3.0, 1.0), (66, 0, LAST, None, 1.0, 1.0),
        (9, 0, JUNE[1], 66, 2.0, 1.0)]),
    (measurements.valid_readings, "sensor_id value", [(1, 5.0), (1, 0.0), (2, 6.0), (2, 3.0), (66, 1.0), (9, 2.0)]),
    (measurements.nonempty_responses, "", [
        (EARLY, 1, 0, 7001, 5), (LATE, 2, 1, 7001, 1), (EARLY, 2, 1, 7001, 1), (EARLY, 66, 0, 8888, 1), (EARLY, 9, 0, 8888, 1)]),
    (measurements.union_sensor_readings, "", [(2, LAST, 5, 3.0, 1.0, 9.0, None)]),
    (measurements.measurement_scan, "sensor_id result_pos value", [
        (1, 0, 5.0), (1, 1, 0.0), (1, 2, -1.0), (1, 3, None), (1, 4, NAN), (2, 0, 6.0)]),
    (measurements.unique_violations, "", [(JUNE[1], 7001, 2, 2, 2, 2)]),
    (measurements.column_violations, "", [
        (LATE, 2, 7001, 0, ["min_val_null"]), (EARLY, 66, 8888, 0, ["pollutant_id_null"])]),
    (measurements.fk_violations, "", [
        ("aqi.location_id", 8888, 1), ("aqi.pollutant_id", 66, 1), ("sensors.location_id", 9999, 1),
        ("sensors.pollutant_id", 77, 1), ("locations.country_id", 9, 1)]),
    (measurements.daily_rollup, "", [
        (JUNE[1], 1, 7001, 2, 1.0, -2.0, 4.0, math.sqrt(18), 2), (JUNE[2], 1, 7001, 2, 8.0, 8.0, 8.0, None, 1)]),
    (documents.normalize_locations, "", [
        (7001, None, None, 6, " New "), (7002, 3.0, 4.0, 2, None), (7010, 3.0, 4.0, 6, "T")]),
    (documents.normalize_countries, "", [(2, "Bland"), (6, "Aland ")]),
    (documents.normalize_sensors, "", [(1, 2, 7001, 0), (50, 5, 7001, 1)]),
    (documents.normalize_pollutants, "", [PM25, NO2]),
    (documents.new_sensors, "", [(50, 5, 7001)]),
    (documents.location_scan, "", [
        (7001, LATE, " New ", None, None, 6, "Aland ", 2), (7002, EARLY, None, 3.0, 4.0, 2, "Bland", 0)]),
    (documents.country_scan, "", [(2, "Bland", "BL"), (3, None, "XX"), (4, "Cland", "CL"), (6, "Aland", "AL")]),
    (ingest.load_window, "", [(dt.date(2024, 3, 30), dt.date(2024, 7, 1))]),
    (ingest.active_locations, "", [(7001, None, None, 6, " New ")]),
    (discovery.country_coverage, "", [(2, "Bland", True, True), (4, "Cland", True, False), (6, "Aland", False, False)]),
    (discovery.top_locations_per_capital, "", [(2, "Btown", 7002, 3.0, 4.0, 2), (2, "Btown", 7010, 3.0, 4.0, 6)]),
    (discovery.key_pollutant_locations, "", [(2, "Btown", 7010, 3.0, 4.0, 6)]),
    (discovery.discovery_summary, "", [(3, 1, 2, 2, ["Aland", "Cland"])]),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = new_work_dir(spark, "test-tables")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def _plain(rows):
    """Rows in a fixed order, with floats to nine digits so that NaN and rounding compare."""
    return sorted((tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row) for row in rows), key=repr)


@pytest.mark.parametrize("report,columns,rows", EXPECTED, ids=[e[0].__name__ for e in EXPECTED])
def test_report(spark, folder, report, columns, rows):
    found = report(spark, folder)
    assert _plain(found.select(*columns.split() or found.columns).collect()) == _plain(rows)


def test_first_reading_of_each_sensor(spark, folder):
    flat = measurements.flatten_measurements(spark, folder)
    assert {(r.sensor_id, r.datetime, r.value) for r in readings.earliest_per_sensor(flat, 1).collect()} == {
        (1, JUNE[1], 5.0), (2, LAST, 3.0), (66, LAST, 1.0), (9, JUNE[1], 2.0)}


def test_most_locations_of_one_capital(spark):
    """Of twelve locations in one box, the ten with the least ids stay."""
    path = new_work_dir(spark, "test-box")
    docs = [(EARLY, [(i, None, (3.0, 4.0), (2, "Bland"), None)]) for i in range(12, 0, -1)]
    for name, rows in {**TABLES, "location_docs": docs}.items():
        if name in ("country_feed", "capitals", "location_docs"):
            spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    kept = discovery.top_locations_per_capital(spark, path).collect()
    assert sorted(r.location_id for r in kept) == list(range(1, 11))
