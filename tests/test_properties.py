"""Results do not depend on how the input is partitioned."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from aerolens.operators.rollup import daily_rollup
from aerolens.plans import analytics, dashboard
from aerolens.sources.tables import TableFolder


def _reshuffled(t, n):
    return SimpleNamespace(readings=t.readings.repartition(n, "value"),
                           locations=t.locations.repartition(3), countries=t.countries,
                           pollutants=t.pollutants, sensors=t.sensors)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_averages_ignore_partitioning(spark, sf001):
    t = TableFolder(spark, sf001)
    assert _rows(analytics.average_by_country_day(t)) == \
        _rows(analytics.average_by_country_day(_reshuffled(t, 13)))


def test_pm25_ranking_ignores_partitioning(spark, odd):
    t = TableFolder(spark, odd)
    assert _rows(analytics.pm25_ranking(t)) == _rows(analytics.pm25_ranking(_reshuffled(t, 5)))


def test_snapshot_ignores_partitioning(spark, sf001):
    t = TableFolder(spark, sf001)
    a = dashboard.extremes(dashboard.latest_snapshot(dashboard.clean_daily(t)))
    b = dashboard.extremes(dashboard.latest_snapshot(dashboard.clean_daily(_reshuffled(t, 11))))
    assert _rows(a) == _rows(b)


def test_rollup_ignores_partitioning_and_arrival_order(spark, odd):
    samples = TableFolder(spark, odd).raw_samples
    a = daily_rollup(samples)
    b = daily_rollup(samples.orderBy(F.col("seq").desc()).repartition(9))
    ga = {tuple(r[:4]): r for r in a.collect()}
    gb = {tuple(r[:4]): r for r in b.collect()}
    assert ga.keys() == gb.keys()
    for k in ga:
        assert ga[k]["n_samples"] == gb[k]["n_samples"]
        assert ga[k]["min_val"] == gb[k]["min_val"] and ga[k]["max_val"] == gb[k]["max_val"]
        assert abs(ga[k]["value"] - gb[k]["value"]) < 1e-9


def test_outliers_flag_a_spike_after_enough_baseline(spark):
    import datetime as dt

    from aerolens import schemas
    base = dt.datetime(2024, 1, 1)
    values = [10.0, 11.0, 9.0, 10.5, 9.5, 10.0, 11.0, 9.0, 300.0, 10.0]
    rows = [(base + dt.timedelta(days=i), 1, 2, v, v, v, None) for i, v in enumerate(values)]
    # a spike with too little history before it is not judged
    rows += [(base + dt.timedelta(days=i), 2, 2, v, v, v, None)
             for i, v in enumerate([10.0, 11.0, 500.0])]
    got = analytics.outliers(spark.createDataFrame(rows, schemas.READINGS)).collect()
    assert [(r.location_id, r.value) for r in got] == [(1, 300.0)]
