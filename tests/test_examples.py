"""Reports on a few rows, with the expected values written out."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from aerolens import schemas
from aerolens.operators import merge
from aerolens.plans import analytics, audits, dashboard, studies

MIDNIGHT, DAY = dt.datetime(2024, 6, 2), dt.timedelta(days=1)


def _daily(spark, rows):
    return spark.createDataFrame(rows, "datetime timestamp_ntz, country string, pollutant string, avg_value double")


def _facts(spark, rows):
    return spark.createDataFrame([(t, loc, p, v, v, v, None) for t, loc, p, v in rows], schemas.READINGS)


def _model(spark, readings):
    """One country with one PM2.5 location, and its readings."""
    return SimpleNamespace(
        readings=_facts(spark, readings), locations=spark.createDataFrame([(1, 10.0, 10.0, 1, "centre")], schemas.LOCATIONS),
        countries=spark.createDataFrame([(1, "a", 5000.0, "north")], schemas.COUNTRIES),
        pollutants=spark.createDataFrame([(2, "pm25", "µg/m³", "PM2.5")], schemas.POLLUTANTS))


def test_implausible_values_are_left_out_of_the_gdp_comparison(spark):
    t = _model(spark, [(MIDNIGHT + i * DAY, 1, 2, v) for i, v in enumerate([10.0, 20.0, 300.0])])
    assert [tuple(r) for r in analytics.pm25_against_gdp(t).collect()] == [("a", "pm25", 15.0, 5000.0, "north")]


def test_trailing_month_ends_at_the_last_day_of_a_shorter_month(spark):
    latest = dt.datetime(2024, 3, 31)
    t = _model(spark, [(latest, 1, 2, 1.0), (dt.datetime(2024, 2, 29), 1, 2, 2.0), (dt.datetime(2024, 2, 28), 1, 2, 90.0)])
    assert [tuple(r) for r in analytics.trailing_month_by_locality(t, "a").collect()] == [
        ("centre", "pm25", 1.5, 2, latest)]


@pytest.mark.parametrize("n_latest,expected", [(6, 6), (5, 7)])
def test_snapshot_widens_to_a_day_below_six_countries(spark, n_latest, expected):
    rows = [(MIDNIGHT, f"c{i}", "pm25", 1.0 + i) for i in range(n_latest)]
    rows += [(MIDNIGHT - DAY, "c0", "pm25", 9.0), (MIDNIGHT - DAY, "c1", "pm25", 9.0), (MIDNIGHT - 2 * DAY, "c2", "pm25", 9.0)]
    assert dashboard.latest_snapshot(_daily(spark, rows)).count() == expected


def test_extremes_overlap_when_the_snapshot_is_short(spark):
    rows = [(MIDNIGHT, c, "pm25", v) for c, v in [("a", 3.0), ("b", 1.0), ("c", 2.0), ("d", 4.0)]]
    found = dashboard.extremes(dashboard.latest_snapshot(_daily(spark, rows))).collect()
    assert sorted((r.side, r.position, r.country) for r in found) == [
        ("highest", 1, "c"), ("highest", 2, "a"), ("highest", 3, "d"),
        ("lowest", 1, "b"), ("lowest", 2, "c"), ("lowest", 3, "a")]


def test_single_instant_is_widened_by_a_week(spark):
    bounds = dashboard.date_bounds(_daily(spark, [(MIDNIGHT, "a", "pm25", 1.0)])).first()
    assert (bounds.lo, bounds.hi) == (MIDNIGHT - 7 * DAY, MIDNIGHT + 7 * DAY)


def test_rank_correlation(spark):
    points = lambda rows: spark.createDataFrame(rows, "x double, y double")
    of = lambda rows: studies.rank_correlation(points(rows), "x", "y").first().rank_correlation
    assert of([(30.0, 1000.0), (20.0, 5000.0), (10.0, 90000.0)]) == pytest.approx(-1)
    assert of([(1.0, 1.0)]) is None and of([(1.0, 1.0), (1.0, 2.0)]) is None and of([]) is None


def test_units_are_converted_once_and_stored_micrograms_stay(spark):
    facts = _facts(spark, [(MIDNIGHT, 1, 7, 0.02), (MIDNIGHT, 2, 7, 0.02), (MIDNIGHT, 2, 5, 30.0), (MIDNIGHT, 1, 2, 8.0)])
    converted, left_out = audits.in_micrograms(facts)
    assert {(r.location_id, r.pollutant_id): (round(r.value, 3), r.converted) for r in converted.collect()} == {
        (1, 5): (37.636, 1), (2, 5): (30.0, 0), (1, 2): (8.0, 0)}
    assert [r.location_id for r in left_out.collect()] == [2]
    again, _ = audits.in_micrograms(converted.drop("converted"))
    assert again.where("converted = 1").isEmpty() and again.count() == 3


def test_second_audit_finds_only_unsupported_readings(spark):
    landed = merge.ensure_envelope(_facts(spark, [(MIDNIGHT, 1, 2, 5.0), (MIDNIGHT, 2, 2, 6.0), (MIDNIGHT, 3, 2, 7.0)]))
    landed = landed.withColumns({"src_fetched_at": F.lit(MIDNIGHT), "src_sensor_pos": F.lit(0), "src_result_pos": F.lit(0)})
    facts = _facts(spark, [(MIDNIGHT, 1, 2, 5.0004), (MIDNIGHT, 2, 2, 9.0), (MIDNIGHT - DAY, 4, 2, 1.0)])
    found = audits.disagreements(facts, landed)
    assert {r.location_id: r.status for r in found.collect()} == {2: "differs", 3: "missing", 4: "unsupported"}
    repaired = merge.facts_only(merge.upsert_into_history(facts, audits.repairs(found, landed)))
    assert {r.location_id: r.status for r in audits.disagreements(repaired, landed).collect()} == {4: "unsupported"}


def test_missing_days_are_estimated_from_neighbours(spark):
    sites = spark.createDataFrame([(1, 10.0, 10.0, 1, None), (2, 10.1, 10.1, 1, None), (3, 20.0, 10.0, 1, None)],
                                  schemas.LOCATIONS)
    facts = _facts(spark, [(MIDNIGHT, 1, 2, 1.0), (MIDNIGHT + 3 * DAY, 1, 2, 1.0), (MIDNIGHT + DAY, 2, 2, 4.0),
                           (MIDNIGHT + DAY, 3, 2, 50.0)])
    found = studies.missing_day_estimates(facts, sites).collect()
    # A stamp at midnight ends the day before.
    assert {r.day.day: (r.location_id, r.estimate, r.n_neighbours) for r in found} == {2: (1, 4.0, 1), 3: (1, None, 0)}
