"""The load: reruns change nothing, rejects carry reasons, the stream equals
the batch load, and the streaming rollup equals the batch rollup."""

import os

import pytest
from pyspark.sql import functions as F

from aerolens.operators import rollup
from aerolens.plans import ingest
from aerolens.session import new_work_dir
from aerolens.sources.store import Store
from aerolens.sources.tables import TableFolder
from aerolens.streaming.measurements import run_load_stream
from aerolens.streaming.rollup import run_rollup_stream

DIMENSIONS = ["countries", "pollutants", "locations", "sensors"]


def _content(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def loaded(spark, odd):
    t = TableFolder(spark, odd)
    store = ingest.store_from(spark, t)
    report = ingest.run_load(spark, store, ingest.inputs_of(t), as_of="2024-07-01")
    return t, store, report.collect()


def test_rerun_leaves_tables_unchanged(spark, loaded):
    t, store, _ = loaded
    before = {n: _content(getattr(store, n)) for n in DIMENSIONS + ["readings"]}
    report = ingest.run_load(spark, store, ingest.inputs_of(t), as_of="2024-07-01").collect()
    after = {n: _content(getattr(store, n)) for n in DIMENSIONS + ["readings"]}
    assert before == after
    facts = [r for r in report if r["table"] == "aqi_readings"][0]
    assert facts["inserted"] == 0 and facts["updated"] == 0


def test_report_counts(loaded):
    _, store, report = loaded
    facts = [r for r in report if r["table"] == "aqi_readings"][0]
    # Accepted rows collapse to one winner per key, so keys never outnumber rows.
    accepted = facts["submitted"] - facts["rejected"]
    assert 0 < facts["inserted"] + facts["updated"] + facts["unchanged"] <= accepted
    assert facts["locations_loaded"] <= facts["locations_listed"]
    assert {r["table"] for r in report} == {"country_facts", "pollutant_params",
                                            "monitor_sites", "sensor_registry",
                                            "aqi_readings"}


def test_rejects_carry_reasons(spark, loaded):
    _, store, report = loaded
    rejected = store.quarantined("aqi_readings")
    assert rejected.where(F.size("reasons") == 0).count() == 0
    known = {"datetime_null", "pollutant_id_null", "min_val_null", "max_val_null",
             "location_id_range", "pollutant_id_range", "location_unknown", "pollutant_unknown"}
    seen = {r[0] for r in rejected.select(F.explode("reasons")).distinct().collect()}
    assert seen <= known


def test_facts_are_partitioned_by_reading_date(loaded):
    _, store, _ = loaded
    root = store.path("aqi_readings")
    assert any(name.startswith("reading_date=") for name in os.listdir(root))


def test_window_read_prunes_partitions(spark, loaded):
    _, store, _ = loaded
    plan = store.facts("2024-06-19", "2024-07-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(reading_date" in plan


def test_stream_equals_batch_without_window(spark, odd):
    t = TableFolder(spark, odd)
    batch_store = ingest.store_from(spark, t)
    ingest.run_load(spark, batch_store, ingest.inputs_of(t), use_window=False)

    stream_store = ingest.store_from(spark, t)
    root = new_work_dir(spark, "test-stream")
    docs = t.measurement_docs
    cut = docs.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    late, early = docs.where(F.col("fetched_at") >= cut), docs.where(F.col("fetched_at") < cut)
    late.write.mode("append").parquet(f"{root}/landing")
    run_load_stream(spark, f"{root}/landing", stream_store, t.worklist, t.location_docs,
                    f"{root}/cp")
    # Restart: the earlier half lands after the later one, and one part twice.
    early.write.mode("append").parquet(f"{root}/landing")
    early.limit(50).write.mode("append").parquet(f"{root}/landing")
    run_load_stream(spark, f"{root}/landing", stream_store, t.worklist, t.location_docs,
                    f"{root}/cp", files_per_batch=1)
    assert _content(stream_store.readings) == _content(batch_store.readings)


def test_rollup_stream_equals_batch(spark, odd):
    samples = TableFolder(spark, odd).raw_samples
    root = new_work_dir(spark, "test-rollup")
    for lo, hi in [(0, 20000), (20000, 40000), (40000, 10 ** 12)]:
        samples.where((F.col("seq") >= lo) & (F.col("seq") < hi)).write.mode("append").parquet(
            f"{root}/landing")
        out = run_rollup_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/cp")
    want = rollup.daily_rollup(samples)
    key = rollup.ROLLUP_KEY
    g = {tuple(r[k] for k in key): r for r in out.collect()}
    w = {tuple(r[k] for k in key): r for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k]["n_samples"] == w[k]["n_samples"]
        assert abs(g[k]["value"] - w[k]["value"]) < 1e-9


def test_backfill_into_empty_store(spark, odd):
    store = ingest.backfill(spark, odd)
    assert store.readings.count() > 0
    assert store.locations.count() > 0
    assert Store(spark, store.root).sensors.count() > 0


def test_pollutant_coverage_finds_both_kinds_of_mismatch(spark):
    import datetime as dt

    from aerolens import schemas
    f = dt.datetime(2024, 6, 1)
    def param(i):
        return (i, f"p{i}", "u", f"P{i}")
    docs = spark.createDataFrame(
        [(f, [(5, "A", (1.0, 2.0), (1, "C"), [(50, param(2)), (51, param(3))])]),
         (f - dt.timedelta(days=9), [(5, "A", (1.0, 2.0), (1, "C"), [(52, param(7))])])],
        schemas.LOCATION_DOCS)
    worklist = spark.createDataFrame([(0, "5"), (1, "6")], schemas.WORKLIST)
    stored = spark.createDataFrame(
        [(dt.datetime(2024, 5, 2), 5, 2, 1.0, 1.0, 1.0, None),
         (dt.datetime(2024, 5, 2), 5, 7, 1.0, 1.0, 1.0, None),
         (dt.datetime(2024, 5, 2), 9, 2, 1.0, 1.0, 1.0, None)], schemas.READINGS)
    got = {(r.location_id, r.pollutant_id): (r.n_sensors, r.n_readings) for r in
           ingest.pollutant_coverage(worklist, docs, stored).collect()}
    # pollutant 3: a current sensor without readings; 7: readings, sensor removed since;
    # location 9 is not listed and location 6 has nothing.
    assert got == {(5, 2): (1, 1), (5, 3): (1, 0), (5, 7): (0, 1)}


def test_rollup_stream_in_batches_by_size_equals_batch(spark, odd):
    samples = TableFolder(spark, odd).raw_samples
    root = new_work_dir(spark, "test-rollup-sizes")
    samples.repartition(3).write.parquet(f"{root}/landing")
    # A limit below any file's size gives one file per micro-batch.
    out = run_rollup_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/cp",
                            bytes_per_batch=1000)
    want = rollup.daily_rollup(samples)
    key = rollup.ROLLUP_KEY
    g = {tuple(r[k] for k in key): r["n_samples"] for r in out.collect()}
    w = {tuple(r[k] for k in key): r["n_samples"] for r in want.collect()}
    assert g == w
