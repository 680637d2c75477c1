"""The store's snapshots, compaction and record of landed files, on small made-up facts."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from aerolens import schemas
from aerolens.operators.merge import ensure_envelope
from aerolens.plans import ingest, landings
from aerolens.session import new_work_dir
from aerolens.sources.store import Store
from aerolens.streaming.dashboard import run_dashboard_stream

DAY = dt.datetime(2024, 3, 1)
COUNTRIES = "id int, country_name string, gdp_per_capita double, region string"


def _facts(spark, values):
    """One reading per value, each a day later than the one before."""
    return spark.createDataFrame([(DAY + dt.timedelta(days=i), 1, 2, float(v), 0.0, 9.0, None)
                                  for i, v in enumerate(values)], schemas.READINGS)


def _values(store):
    return [r.value for r in store.readings.orderBy("datetime").collect()]


@pytest.fixture
def store(spark):
    s = Store(spark, new_work_dir(spark, "test-store"))
    s.import_tables(readings=_facts(spark, [1, 2, 3]),
                    country_facts=spark.createDataFrame([(1, "Aland", 5.0, None)], COUNTRIES))
    return s


def test_a_stopped_load_changes_nothing(spark, store):
    renamed = store.countries.withColumn("country_name", F.lit("Bland"))
    with pytest.raises(KeyError), store.publishing():
        store.write_dimension("country_facts", renamed)
        store.write_facts(ensure_envelope(_facts(spark, [7, 8])))
        raise KeyError("stopped")
    assert _values(store) == [1, 2, 3] and store.countries.first().country_name == "Aland"
    with store.publishing():
        store.write_dimension("country_facts", renamed)
        assert store.countries.first().country_name == "Aland"
        store.write_facts(ensure_envelope(_facts(spark, [7, 8])))
    assert _values(store) == [7, 8, 3] and Store(spark, store.root).countries.first().country_name == "Bland"


def test_a_second_writer_gets_an_error(spark, store):
    with pytest.raises(RuntimeError, match="another writer"), store.publishing():
        store.note_consumed(spark.createDataFrame([("a",)], "path string"))
        Store(spark, store.root).write_facts(ensure_envelope(_facts(spark, [5])))
    assert _values(store) == [5, 2, 3] and store.consumed_files().count() == 0


def test_compaction_keeps_rows_and_drops_outdated_versions(spark, store):
    rows = _facts(spark, [4]).withColumn("location_id", F.explode(F.expr("sequence(1L, 9L)")))
    store.write_facts(ensure_envelope(rows.repartition(3)), arrange=False)
    before = sorted(store.readings.collect(), key=str)
    reader = store.readings
    store.write_facts(store.facts().repartition(3), arrange=False)
    assert {r.n_files for r in store.fact_files().collect()} > {1}
    assert store.compact() == []
    assert sorted(store.readings.collect(), key=str) == before
    assert {r.n_files for r in store.fact_files().collect()} == {1}
    version = store.current()
    assert store.compact() == [] and store.current() == version
    assert sorted(Store(spark, store.root).readings.collect(), key=str) == before
    with pytest.raises(Exception, match="FILE_NOT_EXIST|does not exist"):
        reader.collect()


def test_compaction_writes_each_file_in_a_task_of_its_own(spark, store, monkeypatch):
    monkeypatch.setattr("aerolens.sources.store.FILE_ROWS", 10)
    rows = _facts(spark, range(6)).withColumn("location_id", F.explode(F.expr("sequence(1L, 5L * cast(value AS int) + 1)")))
    store.write_facts(ensure_envelope(rows.repartition(7)), arrange=False)
    before = sorted(store.readings.collect(), key=str)
    store.compact()
    assert sorted(store.readings.collect(), key=str) == before
    files = store.facts().groupBy(F.to_date("datetime"), F.col("_metadata.file_name").alias("name")).count().collect()
    assert sorted(f["count"] for f in files) == [1, 1, 1, 6, 6, 6, 10, 10, 10, 10, 10, 10]
    assert len({f.name.split(".")[0] for f in files}) == len(files)
    version = store.current()
    assert store.compact() == [] and store.current() == version


def test_compaction_covers_dimensions_and_lists_of_landed_files(spark, store):
    for name in ("Bland", "Cland"):
        store.write_dimension("country_facts", store.countries.withColumn("country_name", F.lit(name)))
        store.note_consumed(spark.createDataFrame([(name,), ("both",)], "path string"))
    versions = lambda table: len(glob.glob(f"{store.root.removeprefix('file:')}/{table}/version=*"))
    assert (versions("country_facts"), versions("consumed_files")) == (3, 2)
    assert store.compact() == []
    assert (versions("country_facts"), versions("consumed_files")) == (1, 1)
    assert store.countries.first().country_name == "Cland" and _values(store) == [1, 2, 3]
    assert sorted(r.path for r in store.consumed_files().collect()) == ["Bland", "Cland", "both"]
    with pytest.raises(RuntimeError, match="not published"), store.publishing():
        store.write_dimension("country_facts", store.countries)
        store.drop_outdated()
    assert store.countries.first().country_name == "Cland"


def test_an_empty_dimension_can_be_written_and_read(spark, store):
    store.write_dimension("country_facts", store.countries.limit(0))
    assert store.countries.count() == 0


def test_a_first_load_that_finds_nothing_leaves_a_readable_store(spark):
    empty = Store(spark, new_work_dir(spark, "test-empty"))
    nothing = ingest.LandedInputs(*(spark.createDataFrame([], s) for s in (
        schemas.WORKLIST, schemas.LOCATION_DOCS, schemas.MEASUREMENT_DOCS)))
    for _ in range(2):
        ingest.run_load(spark, empty, nothing, as_of="2024-07-01").collect()
    assert all(t.isEmpty() for t in (empty.readings, empty.locations, empty.countries, empty.pollutants, empty.sensors))


def _landed(spark, fetched, value):
    """One made-up response with one reading of 1 March."""
    result = (value, (2,), (("2024-03-01T00:00:00+01:00",),), (0.0, 9.0, None))
    return spark.createDataFrame([(fetched, 50, 0, 1, [result])], schemas.MEASUREMENT_DOCS)


def test_a_load_opens_new_files_only(spark, store, monkeypatch):
    landing = new_work_dir(spark, "test-landing")
    docs = spark.createDataFrame([(DAY, [(1, "A", (1.0, 2.0), (1, "Aland"), [(50, (2, "pm25", "u", "P"))])])],
                                 schemas.LOCATION_DOCS)
    worklist = spark.createDataFrame([(0, "1")], schemas.WORKLIST)
    load = lambda: landings.load_new_files(spark, store, landing, worklist, docs)
    _landed(spark, DAY + dt.timedelta(days=2), 20.0).coalesce(1).write.mode("append").parquet(landing)
    with monkeypatch.context() as stopped, pytest.raises(KeyError):
        stopped.setattr(store, "note_consumed", lambda files: {}["stopped"])
        load()
    assert _values(store) == [1, 2, 3] and len(landings.new_files(spark, store, landing)) == 1
    first, report = load()
    assert len(first) == 1 and _values(store) == [20, 2, 3] and store.locations.count() == 1
    # A late file brings an older response; it is read, but the newer reading stays.
    _landed(spark, DAY + dt.timedelta(days=1), 10.0).coalesce(1).write.mode("append").parquet(landing)
    second, _ = load()
    assert len(second) == 1 and second != first and _values(store) == [20, 2, 3]
    assert load() == ([], None)


def test_dashboard_stream_repeats_a_first_build_that_was_stopped(spark, store):
    root = new_work_dir(spark, "test-dashboard")

    class Tables:
        worklist = spark.createDataFrame([(0, "1")], schemas.WORKLIST)
        location_docs = spark.createDataFrame([], schemas.LOCATION_DOCS)
        locations = spark.createDataFrame([(1, 1.0, 2.0, 1, "A")], schemas.LOCATIONS)
        countries = store.countries
        pollutants = spark.createDataFrame([(2, "pm25", "u", "P")], schemas.POLLUTANTS)

    # What a stopped write leaves behind: the folder with a part of the days, and no mark of completion.
    spark.createDataFrame([("left over",)], "note string").write.parquet(f"{root}/averages/_temporary/0")
    _landed(spark, DAY, None).limit(0).write.parquet(f"{root}/landing")
    found = run_dashboard_stream(spark, f"{root}/landing", store, Tables(), f"{root}/averages", f"{root}/checkpoint")
    assert sorted(r.avg_value for r in found.collect()) == [1, 2, 3]


def test_a_load_runs_few_tasks_on_few_rows(spark, store):
    docs = spark.createDataFrame([(DAY, [(1, "A", (1.0, 2.0), (1, "Aland"), [(50, (2, "pm25", "u", "P"))])])],
                                 schemas.LOCATION_DOCS)
    inputs = ingest.LandedInputs(spark.createDataFrame([(0, "1")], schemas.WORKLIST), docs, _landed(spark, DAY, 20.0))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    spark.sparkContext.setJobGroup("few-tasks", "one load")
    try:
        ingest.run_load(spark, store, inputs, use_window=False)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.sparkContext.setJobGroup("other", "other tests")
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("few-tasks") for stage in tracker.getJobInfo(job).stageIds}
    ran = [info.numTasks for info in map(tracker.getStageInfo, stages) if info and info.numCompletedTasks]
    assert ran and max(ran) < 100 and _values(store) == [20, 2, 3]
