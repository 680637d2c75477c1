"""The air quality index, episodes, the archive and database merges, with expected values written out."""

import datetime as dt

import pytest

from aerolens import schemas
from aerolens.plans import health, history
from aerolens.session import new_work_dir
from aerolens.sources.store import Store

MIDNIGHT, DAY = dt.datetime(2024, 3, 2), dt.timedelta(days=1)


def _facts(spark, rows):
    return spark.createDataFrame([(t, loc, p, v, v, v, None) for t, loc, p, v in rows], schemas.READINGS)


def _sites(spark, points):
    return spark.createDataFrame([(i, lat, lon, 1, "x") for i, (lat, lon) in points.items()], schemas.LOCATIONS)


def test_index_takes_the_higher_pollutant_and_its_lower_edges(spark):
    rows = [(MIDNIGHT, 1, 2, 23.75), (MIDNIGHT, 1, 1, 55.0), (MIDNIGHT, 2, 2, 12.0), (MIDNIGHT, 2, 1, 55.0),
            (MIDNIGHT + DAY, 1, 1, 9000.0), (MIDNIGHT, 3, 2, float("nan")), (MIDNIGHT, 3, 1, -1.0), (MIDNIGHT, 4, 2, 0.0)]
    found = {(r.location_id, r.day.day): (r.aqi, r.pollutant_id, r.severity) for r in health.daily_index(_facts(spark, rows)).collect()}
    assert found == {(1, 1): (75.0, 2, "Moderate"), (2, 1): (50.0, 1, "Moderate"), (1, 2): (500.0, 1, "Hazardous"),
                     (4, 1): (0.0, 2, "Good")}


def test_episodes_join_days_and_neighbours(spark):
    sites = _sites(spark, {1: (10.0, 10.0), 2: (10.2, 10.2), 3: (10.4, 10.4), 4: (10.7, 10.7)})
    polluted = [(0, 1), (1, 1), (1, 2), (1, 3), (2, 3), (4, 3), (1, 4), (7, 9), (8, 9)]
    rows = [(MIDNIGHT + d * DAY, loc, 2, 60.0 + d) for d, loc in polluted] + [(MIDNIGHT + 3 * DAY, 3, 2, 55.4)]
    found = sorted((r.first_day.day, r.first_location_id, r.last_day.day, r.n_locations, r.n_location_days, r.peak_value)
                   for r in health.episodes(_facts(spark, rows), sites).collect())
    # Locations 1 and 3 meet only through 2; 4 is too far; 9 has no known place, so no neighbours.
    assert found == [(1, 1, 3, 3, 5, 62.0), (2, 4, 2, 1, 1, 61.0), (5, 3, 5, 1, 1, 64.0), (8, 9, 9, 1, 2, 68.0)]


def test_archive_adds_missing_days_only(spark):
    store = Store(spark, new_work_dir(spark, "test-archive"))
    pollutants = [(7, "no2", "ppm", "x"), (5, "no2", "µg/m³", "x"), (6, "NO2", "ug/m3", "x")]
    store.import_tables(readings=_facts(spark, [(MIDNIGHT, 1, 5, 99.0)]), monitor_sites=_sites(spark, {1: (1.0, 1.0)}),
                        pollutant_params=spark.createDataFrame(pollutants, schemas.POLLUTANTS))
    day = "2023-05-01T"
    rows = [(1, 50, day + "06:00:00+02:00", " No2", "\u039cG/M³", 10.0), (1, 50, day + "06:00:00Z", "no2", "ug/m3", 10.0),
            (1, 50, day + "23:00", "no2", "\u03bcg/m³", 20.0), (1, 40, day + "07:00", "no2", "µg/m³", 77.0),
            (1, 50, "2024-03-01", "no2", "µg/m³", 5.0), (2, 51, day + "07:00", "no2", "µg/m³", 1.0),
            (1, 50, "junk", "no2", None, -999.0), (1, 50, day + "08:00", "no2", "µg/m³", float("nan"))]
    samples = spark.createDataFrame(rows, schemas.ARCHIVE_SAMPLES)
    assert history.extend_history(store, samples, "one") == 1
    new = store.readings.where("datetime < '2024-01-01'").first()
    assert (new.datetime, new.pollutant_id, new.value, new.min_val, new.max_val) == (dt.datetime(2023, 5, 2), 5, 15.0, 10.0, 20.0)
    assert new.sd == pytest.approx(50 ** 0.5) and store.readings.count() == 2
    reasons = sorted(tuple(r.reasons) for r in store.quarantined("archive_samples").collect())
    assert reasons == [("datetime_unreadable", "value_negative", "pollutant_unknown"), ("location_unknown",), ("value_nan",)]
    before = store.current()
    assert history.extend_history(store, samples, "two") == 0 and store.current() == before


def test_years_are_compared_over_months_that_both_have(spark):
    months = [(2022, 1, 20.0), (2022, 2, 90.0), (2023, 1, 15.0), (2023, 3, 45.0)]
    facts = _facts(spark, [(dt.datetime(y, m, 9), 1, 2, v) for y, m, v in months] + [(dt.datetime(2024, 1, 1), 1, 2, 30.0)])
    countries = spark.createDataFrame([(1, "a", 1.0, "north")], schemas.COUNTRIES)
    gdp = spark.createDataFrame([(1, 2021, 0.0), (1, 2022, 100.0), (1, 2023, 110.0)], schemas.GDP_BY_YEAR)
    found = history.pm25_and_gdp_by_year(facts, _sites(spark, {1: (1.0, 1.0)}), countries, gdp)
    # Midnight of 1 January 2024 ends the last day of 2023.
    assert [tuple(r)[4:] for r in found.orderBy("year").collect()] == [(55.0, 100.0, None, None), (30.0, 110.0, -25.0, 10.0)]
