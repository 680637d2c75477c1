"""Rules of the load and the reports on small rows with expected values written out."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from aerolens import schemas
from aerolens.functions.text import fold_name
from aerolens.operators import merge
from aerolens.operators.staging import stored
from aerolens.plans import analytics, dashboard, discovery, ingest
from aerolens.session import checkpoint_root, new_work_dir
from aerolens.sources import idlist
from aerolens.sources.store import Store


def _location(fetched, loc, pollutants, latitude=1.0):
    sensors = [(100 * loc + p, (p, f"p{p}", "µg/m³", f"P{p}")) for p in pollutants]
    return (fetched, [(loc, "Town", (latitude, 2.0), (1, "Land"), sensors)])


def _measurement(fetched, loc, pollutant, value=5.0, day="2024-06-02"):
    return (fetched, 100 * loc + pollutant, 0, loc,
            [(value, (pollutant,), ((f"{day}T00:00:00+02:00",),), (1.0, 9.0, None))])


def _load(spark, store, locations, measurements, ids):
    inputs = ingest.LandedInputs(
        spark.createDataFrame([(i, str(x)) for i, x in enumerate(ids)], "pos long, token string"),
        spark.createDataFrame(locations, schemas.LOCATION_DOCS),
        spark.createDataFrame(measurements, schemas.MEASUREMENT_DOCS))
    return {r["table"]: r for r in ingest.run_load(spark, store, inputs, as_of="2024-07-01").collect()}


def test_load_rules_and_counts(spark):
    early, late = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 3)
    locations = [_location(early, 7, [1, 2]), _location(late, 7, [1]),
                 _location(late, 8, [1, 3], latitude=None)]
    measurements = [_measurement(late, 7, 2), _measurement(late, 7, 9), _measurement(late, 8, 1)]
    store = Store(spark, new_work_dir(spark, "test-rules"))
    report = _load(spark, store, locations, measurements, [7, 8])
    # Pollutant 2 is listed in an older response of location 7 only; 9 nowhere.
    assert {(r.location_id, r.pollutant_id) for r in store.readings.collect()} == {(7, 2), (8, 1)}
    # Location 8 has no latitude: neither it nor its sensors are stored.
    assert {r.id for r in store.locations.collect()} == {7}
    assert {r.location_id for r in store.sensors.collect()} == {7}
    assert report["monitor_sites"].rejected == 1 and report["sensor_registry"].rejected == 2
    assert not glob.glob(checkpoint_root(spark).removeprefix("file:") + "/load-*")
    again = _load(spark, store, locations, measurements, [7, 8])
    assert all(r.inserted == r.updated == 0 for r in again.values())


def test_merge_tells_unchanged_rows(spark):
    table = lambda *rows: spark.createDataFrame(rows, "id int, name string")
    merged = merge.upsert_rows(table((1, "a"), (2, "b"), (3, None)),
                               table((2, "c"), (3, None), (4, "d")), ["id"], with_origin=True)
    assert {r.id: r.origin for r in merged.collect()} == {
        1: "kept", 2: "updated", 3: "unchanged", 4: "inserted"}


def test_the_load_reads_what_discovery_writes(spark, sf001):
    found = {r.location_id for r in discovery.location_discovery(spark, sf001).collect()}
    path = new_work_dir(spark, "test-list")
    idlist.write_id_list(discovery.location_discovery(spark, sf001), path)
    tokens = idlist.read_id_tokens(spark, path)
    assert {r.location_id for r in ingest.listed_ids(tokens).collect()} == found
    assert len(found) > 3


def test_names_match_by_case_folding(spark):
    names = stored(spark.createDataFrame(
        [("Κύπρος", " κύπροσ"), ("ſtraße", "STRASSE"), ("µ", "Μ"), ("a", "b")], "a string, b string"), "test")
    same = [r[0] for r in names.select(fold_name(F.col("a")) == fold_name(F.col("b"))).collect()]
    assert sorted(same) == [False, True, True, True]


def _stamp(text):
    return dt.datetime.fromisoformat(text)


def test_a_midnight_stamp_belongs_to_the_day_before(spark):
    rows = [("2024-02-01 00:00", 40.0), ("2024-02-01 18:00", 10.0), ("2024-02-02 00:00", 50.0)]
    daily = spark.createDataFrame([(_stamp(t), "Land", "pm25", v) for t, v in rows],
                                  "datetime timestamp_ntz, country string, pollutant string, avg_value double")
    found = {str(r.month): tuple(r)[2:] for r in dashboard.exceedance_days(daily).collect()}
    assert found == {"2024-01-01": (1, 1, 40.0), "2024-02-01": (1, 1, 50.0)}
    readings = spark.createDataFrame([(1, 2, _stamp("2024-02-01 00:00")), (1, 2, _stamp("2024-02-03 00:00"))],
                                     "location_id long, pollutant_id long, datetime timestamp_ntz")
    gap = analytics.gaps(readings).first()
    assert (str(gap.gap_from), str(gap.gap_to), gap.days_missing) == ("2024-02-01", "2024-02-01", 1)


def test_any_pollutant_name_can_be_a_column(spark):
    day = _stamp("2024-02-01 00:00")
    daily = spark.createDataFrame([(day, "Land", "pm2.5", 4.0), (day, "Land", "a`b", 6.0)],
                                  "datetime timestamp_ntz, country string, pollutant string, avg_value double")
    names = ["a`b", "co", "pm2.5"]
    wide = dashboard.pivot_daily(daily, names)
    assert tuple(wide.first())[2:] == (6.0, None, 4.0)
    assert {r.pollutant for r in dashboard.pollutants_with_values(wide, names).collect()} == {"a`b", "pm2.5"}
    assert dashboard.rows_of_countries_with(wide, "pm2.5").first().value == 4.0
