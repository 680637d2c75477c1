"""Plan properties: built-in expressions only, pruning and pushdown."""

import pytest

from aerolens.plans import analytics, dashboard, discovery, documents, measurements


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    analytics.daily_country_avg, analytics.pm25_vs_gdp, dashboard.pollutant_pivot,
    dashboard.latest_pm25, measurements.daily_rollup, measurements.upsert,
    documents.normalize_sensors, discovery.location_discovery,
])
def test_no_python_udf(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(analytics.latest_timestamp(spark, sf001))
    assert "ReadSchema: struct<datetime:timestamp_ntz>" in plan


def test_filter_reaches_parquet_scan(spark, sf001):
    plan = _plan(analytics.table_scan(spark, sf001))
    assert "PushedFilters: [IsNotNull(pollutant_id), EqualTo(pollutant_id,2)]" in plan


def test_top_k_is_not_a_full_sort(spark, sf001):
    plan = _plan(analytics.pm25_first_readings(spark, sf001))
    assert "TakeOrderedAndProject" in plan
