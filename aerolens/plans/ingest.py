"""The recurring load: landed responses merged into the stored model.

One load, for all listed locations at once:

1. the window: from the date of (latest stored reading - 1 day) to the run
   date, both inclusive (no lower bound for an empty store, or an explicit
   start for a backfill);
2. the listed ids, their current location documents and their measurement
   responses, unnested;
3. validation: values must be present, not NaN and not negative; rows with a
   missing time, pollutant, minimum or maximum, or an unknown location or
   pollutant, go to quarantine with their reasons;
4. the accepted batch is staged, which freezes it before any table changes;
5. dimensions of active locations (at least one accepted reading) are
   upserted in dependency order: countries (name only), pollutants,
   locations, sensors; dimension rows breaking the tables' rules are
   quarantined instead;
6. facts: only the dates the batch touches are read, merged (the latest batch
   row per key replaces the stored row whole) and written anew;
7. all five tables are published at once, so readers never see half a load.

A rerun with the same inputs leaves every table's content unchanged.
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerolens import schemas
from aerolens.operators import documents, integrity, merge, readings
from aerolens.operators.staging import stored
from aerolens.plans.documents import ID_LIST_READ_SQL, listed_ids
from aerolens.plans.measurements import FLAT_SQL
from aerolens.session import build_session, delete_work_dir, new_work_dir
from aerolens.sources.idlist import read_id_tokens
from aerolens.sources.landed import read_landed
from aerolens.sources.store import Store
from aerolens.sources.tables import TableFolder


@dataclass
class LandedInputs:
    """What a load reads besides the store: the id list and landed responses."""
    worklist: DataFrame
    location_docs: DataFrame
    measurement_docs: DataFrame


def window_of(readings_df: DataFrame, as_of) -> DataFrame:
    """One row ``(date_from, date_to)``; ``date_from`` is NULL for an empty table."""
    return readings_df.agg(
        F.to_date(F.max("datetime") - F.expr("INTERVAL 1 DAY")).alias("date_from"),
        F.lit(str(as_of)).cast("date").alias("date_to"))


def load_window(spark: SparkSession, folder: str) -> DataFrame:
    """The date range a load run on 2024-07-01 asks for."""
    return window_of(TableFolder(spark, folder).readings, "2024-07-01")


LOAD_WINDOW_SQL = """
SELECT CAST(max(datetime) - INTERVAL 1 DAY AS DATE) AS date_from, DATE '2024-07-01' AS date_to
FROM aqi_readings
"""


def window_start(readings_df: DataFrame) -> Column:
    """Scalar: the window's first date from the stored facts (NULL if empty)."""
    return readings_df.select(F.to_date(F.max("datetime") - F.expr("INTERVAL 1 DAY"))).scalar()


def in_window(date_from, date_to) -> Column:
    """Reading dates within the window; a NULL bound means no bound."""
    day = F.to_date(F.col("datetime"))
    cond = F.lit(True)
    if date_from is not None:
        lo = date_from if isinstance(date_from, Column) else F.lit(str(date_from)).cast("date")
        cond = cond & (lo.isNull() | (day >= lo))
    if date_to is not None:
        hi = date_to if isinstance(date_to, Column) else F.lit(str(date_to)).cast("date")
        cond = cond & (day <= hi)
    return cond


def active_in_window(docs: DataFrame, measurement_docs: DataFrame, date_from,
                     date_to) -> DataFrame:
    """Current locations with at least one valid reading dated in the window."""
    valid = readings.valid_readings(readings.flatten_measurements(measurement_docs))
    ids = (valid.where(F.col("datetime").isNotNull() & in_window(date_from, date_to))
           .select("location_id").distinct())
    return documents.normalize_locations(docs).join(
        ids.withColumnRenamed("location_id", "id"), "id", "left_semi")


def active_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Locations a load run on 2024-07-01 writes dimensions for."""
    t = TableFolder(spark, folder)
    return active_in_window(t.location_docs, t.measurement_docs, window_start(t.readings),
                            "2024-07-01")


def lagging_locations(worklist: DataFrame, readings_df: DataFrame, locations: DataFrame,
                      max_days_behind: int = 1) -> DataFrame:
    """Listed locations whose latest stored reading is more than
    ``max_days_behind`` days older than the table's latest, or missing.

    A load re-reads one day back, so a location further behind has stopped
    reporting and is a candidate for replacement in the id list.
    """
    ids = listed_ids(worklist).groupBy("location_id").agg(F.min("pos").alias("pos"))
    last = readings_df.groupBy("location_id").agg(F.max("datetime").alias("latest_reading"))
    m = readings_df.select(F.max("datetime")).scalar()
    known = locations.select(F.col("id").alias("location_id"), F.lit(True).alias("__known"))
    behind = F.datediff(m, "latest_reading")
    overdue = F.col("latest_reading") < m - F.expr(f"INTERVAL {int(max_days_behind)} DAYS")
    return (ids.join(last, "location_id", "left").join(known, "location_id", "left")
            .where(F.col("latest_reading").isNull() | overdue)
            .select("pos", "location_id", "latest_reading", behind.alias("days_behind"),
                    F.coalesce("__known", F.lit(False)).alias("known_location")))


def stale_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Listed locations that have fallen behind the fact table."""
    t = TableFolder(spark, folder)
    return lagging_locations(t.worklist, t.readings, t.locations)


def _stale_sql() -> str:
    return f"""
SELECT pos, i.location_id, l.latest_reading,
       CAST((SELECT CAST(max(datetime) AS DATE) FROM aqi_readings)
            - CAST(l.latest_reading AS DATE) AS INTEGER) AS days_behind,
       i.location_id IN (SELECT id FROM monitor_sites) AS known_location
FROM (SELECT location_id, min(pos) AS pos FROM ({ID_LIST_READ_SQL}) GROUP BY 1) i
LEFT JOIN (SELECT location_id, max(datetime) AS latest_reading FROM aqi_readings GROUP BY 1) l
  ON i.location_id = l.location_id
WHERE l.latest_reading IS NULL
   OR l.latest_reading < (SELECT max(datetime) FROM aqi_readings) - INTERVAL 1 DAY
"""


STALE_LOCATIONS_SQL = _stale_sql()


def pollutant_coverage(worklist: DataFrame, docs: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Per listed location and pollutant: whether its current document lists a
    sensor for it, and whether the fact table holds readings of it.

    A sensor without readings points at a failing sensor; readings without a
    current sensor at one that was removed.  One full outer join of two
    aggregated sides, keyed by (location, pollutant).
    """
    ids = listed_ids(worklist).select("location_id").distinct()
    current = documents.current_documents(docs).join(ids, "location_id", "left_semi")
    sensors = (documents.sensor_elements(current)
               .where(F.col("s.parameter.id").isNotNull())
               .groupBy("location_id", F.col("s.parameter.id").alias("pollutant_id"))
               .agg(F.count(F.lit(1)).alias("n_sensors")))
    stored = (readings_df.join(ids, "location_id", "left_semi")
              .groupBy("location_id", "pollutant_id")
              .agg(F.count(F.lit(1)).alias("n_readings"),
                   F.max("datetime").alias("latest_reading")))
    both = sensors.join(stored, ["location_id", "pollutant_id"], "full_outer")
    return both.select("location_id", "pollutant_id",
                       F.coalesce("n_sensors", F.lit(0)).alias("n_sensors"),
                       F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
                       "latest_reading")


def location_pollutant_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Listed locations' current sensors against their stored readings."""
    t = TableFolder(spark, folder)
    return pollutant_coverage(t.worklist, t.location_docs, t.readings)


LOCATION_POLLUTANT_COVERAGE_SQL = f"""
WITH ids AS (SELECT DISTINCT location_id FROM ({ID_LIST_READ_SQL})),
cur AS (SELECT * FROM (
  SELECT results[1].id AS location_id, results[1] AS doc,
         row_number() OVER (PARTITION BY results[1].id ORDER BY fetched_at DESC) AS rn
  FROM location_docs WHERE len(results) > 0 AND results[1].id IS NOT NULL) WHERE rn = 1
  AND location_id IN (SELECT location_id FROM ids)),
s AS (SELECT location_id, p AS pollutant_id, count(*) AS n_sensors FROM (
        SELECT location_id, unnest(doc.sensors).parameter.id AS p FROM cur)
      WHERE p IS NOT NULL GROUP BY 1, 2),
r AS (SELECT location_id, pollutant_id, count(*) AS n_readings, max(datetime) AS latest_reading
      FROM aqi_readings WHERE location_id IN (SELECT location_id FROM ids) GROUP BY 1, 2)
SELECT coalesce(s.location_id, r.location_id) AS location_id,
       coalesce(s.pollutant_id, r.pollutant_id) AS pollutant_id,
       coalesce(n_sensors, 0) AS n_sensors, coalesce(n_readings, 0) AS n_readings,
       latest_reading
FROM s FULL OUTER JOIN r ON s.location_id = r.location_id AND s.pollutant_id = r.pollutant_id
"""


@dataclass
class Batch:
    """A load's readings tagged with their reasons (NULL when accepted) and the
    current documents of the listed locations."""
    tagged: DataFrame
    current: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.tagged.where(F.col("reasons").isNull()).drop("reasons")

    @property
    def rejected(self) -> DataFrame:
        return self.tagged.where(F.col("reasons").isNotNull())


def prepare_batch(inputs: LandedInputs, stored_locations: DataFrame,
                  stored_pollutants: DataFrame, date_from=None, date_to=None,
                  all_documents: bool = False) -> Batch:
    """Listed locations' readings in the window, split into accepted and rejected.

    A reading is rejected when the fact table's column rules fail, when its
    location is neither stored nor a listed location's current document, or
    when its pollutant is neither stored nor a sensor parameter of any landed
    document of a listed location (with ``all_documents``, of any location).
    The id sets are small next to the readings: adaptive execution
    measures them at run time and broadcasts them when they are under the
    broadcast threshold, and shuffles otherwise.
    """
    ids = listed_ids(inputs.worklist).select("location_id").distinct()
    current = documents.current_documents(inputs.location_docs).join(ids, "location_id",
                                                                     "left_semi")
    docs = inputs.measurement_docs.join(ids, "location_id", "left_semi")
    flat = readings.coerce_types(readings.flatten_measurements(docs))
    submitted = readings.valid_readings(flat).where(
        F.col("datetime").isNull() | in_window(date_from, date_to))

    known_locations = (stored_locations.select(F.col("id").alias("location_id"))
                       .unionByName(current.select("location_id")).distinct()
                       .withColumn("__known_location", F.lit(True)))
    described = documents.first_results(inputs.location_docs).withColumn(
        "location_id", F.col("doc.id"))
    if not all_documents:
        described = described.join(ids, "location_id", "left_semi")
    known_pollutants = (stored_pollutants.select(F.col("id").alias("pollutant_id"))
                        .unionByName(documents.sensor_elements(described)
                                     .select(F.col("s.parameter.id").alias("pollutant_id")))
                        .where(F.col("pollutant_id").isNotNull()).distinct()
                        .withColumn("__known_pollutant", F.lit(True)))
    checked = (submitted.join(known_locations, "location_id", "left")
               .join(known_pollutants, "pollutant_id", "left"))
    reasons = F.array_compact(F.concat(
        integrity.reading_reasons(),
        F.array(F.when(F.col("__known_location").isNull(), F.lit("location_unknown")),
                F.when(F.col("pollutant_id").isNotNull() & F.col("__known_pollutant").isNull(),
                       F.lit("pollutant_unknown")))))
    tagged = checked.select(*schemas.FLAT_READINGS.fieldNames(),
                            F.when(F.size(reasons) > 0, reasons).alias("reasons"))
    return Batch(tagged, current)


def _dimension_rows(active: DataFrame, stored_locations: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per dimension: ``(rows to upsert, rows rejected with a reason)``."""
    bad = integrity.dimension_violations(active.select("fetched_at", "doc"))
    loc_bad = bad.where(F.col("sensor_id").isNull())
    location_reasons = ["locality_length", "latitude_null", "longitude_null", "country_id_range"]
    country_reasons = ["country_id_range", "country_name_length"]
    pollutant_reasons = ["pollutant_name_length", "units_length", "display_name_length"]

    def bad_locations(codes):
        return (loc_bad.where(F.col("reason").isin(codes))
                .select(F.col("location_id")).distinct())

    locations = documents.locations_from(active).join(
        bad_locations(location_reasons).withColumnRenamed("location_id", "id"), "id", "left_anti")
    countries = documents.countries_from(
        active.join(bad_locations(country_reasons), "location_id", "left_anti"))
    elems = documents.sensor_elements(active)
    too_long = (F.length("s.parameter.name") > schemas.TEXT_LIMITS["pollutant_name"]) | \
        (F.length("s.parameter.units") > schemas.TEXT_LIMITS["units"]) | \
        (F.length("s.parameter.display_name") > schemas.TEXT_LIMITS["display_name"])
    bad_pollutant_ids = elems.where(F.coalesce(too_long, F.lit(False))).select(
        F.col("s.parameter.id").alias("id")).distinct()
    pollutants = documents.pollutants_from(active).join(bad_pollutant_ids, "id", "left_anti")
    # A sensor needs its location: those of a rejected new location are rejected too.
    absent = bad_locations(location_reasons).join(
        stored_locations.select(F.col("id").alias("location_id")), "location_id", "left_anti")
    all_sensors = documents.sensors_from(active).select("id", "pollutant_id", "location_id")
    sensors = all_sensors.join(absent, "location_id", "left_anti").select(all_sensors.columns)
    homeless = (elems.join(absent, "location_id", "left_semi")
                .select("fetched_at", "location_id", F.col("s.id").alias("sensor_id"), F.lit("location_rejected").alias("reason")))
    return {
        "country_facts": (countries, bad.where(F.col("reason").isin(country_reasons))),
        "pollutant_params": (pollutants, bad.where(F.col("reason").isin(pollutant_reasons))),
        "monitor_sites": (locations, bad.where(F.col("reason").isin(location_reasons))),
        "sensor_registry": (sensors, bad.where(F.col("reason") == "sensor_id_null").unionByName(homeless)),
    }


def run_load(spark: SparkSession, store: Store, inputs: LandedInputs, as_of=None,
             start=None, use_window: bool = True, load_id: str | None = None,
             all_documents: bool = False, consumed: DataFrame | None = None) -> DataFrame:
    """Runs one load into ``store`` and returns its report (one row per table).

    ``as_of`` is the run date (upper bound, inclusive).  The lower bound is
    ``start`` when given, else one day before the latest stored reading's
    date; ``use_window=False`` loads everything landed.  ``consumed`` lists the landed
    files that the load takes in, if the store keeps record of them.

    All five tables and the record change together, when the load is complete.
    """
    with store.publishing():
        report = _load(spark, store, inputs, as_of, start, use_window, load_id, all_documents)
        if consumed is not None:
            store.note_consumed(consumed)
    return report


def _load(spark: SparkSession, store: Store, inputs: LandedInputs, as_of, start, use_window: bool,
          load_id: str | None, all_documents: bool) -> DataFrame:
    load_id = load_id or uuid.uuid4().hex[:12]
    date_from = date_to = None
    if use_window:
        date_to = as_of
        date_from = start
        if start is None:
            latest = store.latest_reading()
            date_from = (latest - dt.timedelta(days=1)).date() if latest is not None else None
    batch = prepare_batch(inputs, store.locations, store.pollutants, date_from, date_to,
                          all_documents)

    # Freeze the validated batch before any table changes: validation read
    # the stored dimensions, which the load is about to rewrite.
    work = new_work_dir(spark, "load")
    staged = Batch(stored(batch.tagged, "batch", work), batch.current)
    tagged, accepted, rejected = staged.tagged, staged.accepted, staged.rejected

    active_ids = accepted.select("location_id").distinct()
    # Tables that are read several times are written, not cached: a cached table keeps a
    # partition for each of the shuffle's, and every task that reads one reports to the driver.
    active = stored(batch.current.join(active_ids, "location_id", "left_semi"), "active", work)
    dims = _dimension_rows(active, store.locations)
    stored_of = {"country_facts": store.countries, "pollutant_params": store.pollutants,
                 "monitor_sites": store.locations, "sensor_registry": store.sensors}
    names = ["country_facts", "pollutant_params", "monitor_sites", "sensor_registry"]
    bad_rows = None
    for name in names:
        b_rows = dims[name][1].withColumn("table", F.lit(name))
        bad_rows = b_rows if bad_rows is None else bad_rows.unionByName(b_rows)
    bad_rows = stored(bad_rows, "bad_rows", work)
    n_bad = {r["table"]: r["n"] for r in bad_rows.groupBy("table")
             .agg(F.count_distinct("location_id", F.coalesce("sensor_id", F.lit(-1))).alias("n"))
             .collect()}
    store.quarantine("dimensions", bad_rows, load_id)
    report = []
    for name in names:
        rows, _ = dims[name]
        before = stored_of[name]
        if name == "country_facts":
            merged = merge.upsert_columns(before, rows, ["id"], ["country_name"], with_origin=True)
        else:
            merged = merge.upsert_rows(before, rows, ["id"], with_origin=True)
        # The merge is staged so its outcome counts and the write share one
        # evaluation; the new version does not overwrite the one it reads.
        merged = stored(merged, name, work)
        origin = {r["origin"]: r["n"] for r in merged.groupBy("origin")
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
        inserted, updated = origin.get("inserted", 0), origin.get("updated", 0)
        unchanged = origin.get("unchanged", 0)
        if inserted or updated:
            store.write_dimension(name, merged.drop("origin"))
        report.append((name, inserted + updated + unchanged, inserted, updated, unchanged,
                       n_bad.get(name, 0)))

    # The touched dates are few (bounded by the calendar), so they come to
    # the Spark driver as a partition filter: only those partitions are read.
    counts = tagged.agg(
        F.count(F.lit(1)).alias("submitted"),
        F.count_if(F.col("reasons").isNotNull()).alias("rejected"),
        F.collect_set(F.when(F.col("reasons").isNull(), F.to_date("datetime"))).alias("dates"),
        listed_ids(inputs.worklist).select(F.count_distinct("location_id")).scalar()
        .alias("listed"),
        F.count_distinct(F.when(F.col("reasons").isNull(), F.col("location_id")))
        .alias("loaded")).first()
    dates = sorted(counts["dates"])
    inserted = updated = unchanged = 0
    if dates:
        # Staged so the outcome counts and the write share one evaluation.
        merged = stored(merge.upsert_readings(store.facts(dates=dates), accepted, with_origin=True), "facts", work)
        origin = {r["origin"]: r["n"] for r in merged.groupBy("origin")
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
        store.write_facts(merged.drop("origin"))
        inserted, updated = origin.get("inserted", 0), origin.get("updated", 0)
        unchanged = origin.get("unchanged", 0)
    store.quarantine("aqi_readings", rejected, load_id)
    delete_work_dir(spark, work)
    report.append(("aqi_readings", int(counts["submitted"]), inserted, updated, unchanged,
                   int(counts["rejected"])))

    rows = [(t, s, i, u, c, r, int(counts["listed"]), int(counts["loaded"]), load_id)
            for t, s, i, u, c, r in report]
    return spark.createDataFrame(
        rows, "table string, submitted bigint, inserted bigint, updated bigint, "
              "unchanged bigint, rejected bigint, locations_listed bigint, "
              "locations_loaded bigint, load_id string")


def inputs_of(t: TableFolder) -> LandedInputs:
    return LandedInputs(t.worklist, t.location_docs, t.measurement_docs)


def store_from(spark: SparkSession, t: TableFolder, facts: bool = True,
               dimensions: tuple[str, ...] = ("country_facts", "pollutant_params",
                                              "monitor_sites", "sensor_registry"),
               fetched_before: str | None = None) -> Store:
    """A new store under the checkpoint root holding a folder's exported tables."""
    store = Store(spark, new_work_dir(spark, "store"))
    sources = {"country_facts": t.countries, "pollutant_params": t.pollutants,
               "monitor_sites": t.locations, "sensor_registry": t.sensors}
    store.import_tables(readings=t.readings if facts else None, fetched_before=fetched_before,
                        **{d: sources[d] for d in dimensions})
    return store


def load_into_copy(spark: SparkSession, folder: str, as_of="2024-07-01") -> tuple[Store, DataFrame]:
    t = TableFolder(spark, folder)
    store = store_from(spark, t)
    report = run_load(spark, store, inputs_of(t), as_of=as_of)
    return store, report


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The stored facts after the 2024-07-01 load, run on a copy of the store."""
    store, _ = load_into_copy(spark, folder)
    return store.readings


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The report of the 2024-07-01 load, run on a copy of the store."""
    return load_into_copy(spark, folder)[1]


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five tables after a load written in dependency order."""
    store, _ = load_into_copy(spark, folder)
    counts = [(name, getattr(store, attr).count()) for name, attr in
              [("country_facts", "countries"), ("pollutant_params", "pollutants"),
               ("monitor_sites", "locations"), ("sensor_registry", "sensors"),
               ("aqi_readings", "readings")]]
    return spark.createDataFrame(counts, "table string, n_rows bigint")


def backfill(spark: SparkSession, folder: str, start="2024-01-01") -> Store:
    """Initial load from ``start`` into a store holding only the pollutant catalogue."""
    t = TableFolder(spark, folder)
    store = store_from(spark, t, facts=False, dimensions=("pollutant_params",))
    run_load(spark, store, inputs_of(t), as_of=None, start=start, all_documents=True)
    return store


def backfill_load(spark: SparkSession, folder: str) -> DataFrame:
    """The facts of an initial load from 2024-01-01 into an empty store."""
    return backfill(spark, folder).readings


# What a load into a copy of the store returns, stated in SQL.
def load_sql(lower_bound: str, upper_bound: str, stored_facts: str, known_locations: str,
              described_by: str = "results[1].id IN (SELECT location_id FROM ids)",
              listed: str = ID_LIST_READ_SQL, known_pollutants: str = "SELECT id FROM pollutant_params") -> str:
    return f"""
WITH ids AS (SELECT DISTINCT location_id FROM ({listed})),
cur AS (SELECT * FROM (
  SELECT results[1].id AS location_id, results[1] AS doc,
         row_number() OVER (PARTITION BY results[1].id ORDER BY fetched_at DESC) AS rn
  FROM location_docs WHERE len(results) > 0 AND results[1].id IS NOT NULL) WHERE rn = 1
  AND location_id IN (SELECT location_id FROM ids)),
params AS (SELECT DISTINCT s.parameter.id AS id FROM (
  SELECT unnest(results[1].sensors) AS s FROM location_docs
  WHERE len(results) > 0 AND {described_by})),
b AS (SELECT * FROM ({FLAT_SQL}) f
  WHERE location_id IN (SELECT location_id FROM ids)
    AND value IS NOT NULL AND NOT isnan(value) AND value >= 0
    AND datetime IS NOT NULL AND pollutant_id IS NOT NULL
    AND min_val IS NOT NULL AND max_val IS NOT NULL
    AND {lower_bound} AND {upper_bound}
    AND location_id BETWEEN 0 AND 4294967295 AND pollutant_id BETWEEN 0 AND 4294967295
    AND (location_id IN ({known_locations}) OR location_id IN (SELECT location_id FROM cur))
    AND (pollutant_id IN ({known_pollutants}) OR pollutant_id IN (SELECT id FROM params))),
w AS (SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY datetime, location_id, pollutant_id
        ORDER BY fetched_at DESC, sensor_pos DESC, result_pos DESC) AS rn FROM b) WHERE rn = 1)
SELECT datetime, location_id, pollutant_id, value, min_val, max_val, sd FROM w
UNION ALL
SELECT a.* FROM {stored_facts} a WHERE NOT EXISTS (
  SELECT 1 FROM w WHERE w.datetime = a.datetime AND w.location_id = a.location_id
  AND w.pollutant_id = a.pollutant_id)
"""


INCREMENTAL_LOAD_SQL = load_sql(
    "(CAST(datetime AS DATE) >= (SELECT CAST(max(datetime) - INTERVAL 1 DAY AS DATE) "
    "FROM aqi_readings) OR (SELECT max(datetime) FROM aqi_readings) IS NULL)",
    "CAST(datetime AS DATE) <= DATE '2024-07-01'", "aqi_readings",
    "SELECT id FROM monitor_sites")
BACKFILL_LOAD_SQL = load_sql(
    "CAST(datetime AS DATE) >= DATE '2024-01-01'", "TRUE",
    "(SELECT * FROM aqi_readings WHERE FALSE)", "SELECT NULL", "TRUE")


def main(argv: list[str] | None = None) -> None:
    """Command line: one scheduled load against a store."""
    parser = argparse.ArgumentParser(description="Run the daily air-quality load.")
    parser.add_argument("--store", required=True)
    parser.add_argument("--worklist", required=True, help="id list text file or folder")
    parser.add_argument("--location-docs", required=True)
    parser.add_argument("--measurement-docs", required=True)
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--as-of", required=True, help="run date, YYYY-MM-DD")
    parser.add_argument("--start", help="explicit first date, for backfills")
    args = parser.parse_args(argv)
    spark = build_session("aerolens-load")
    loc, loc_rejects = read_landed(spark, args.location_docs, schemas.LOCATION_DOCS, args.format)
    meas, meas_rejects = read_landed(spark, args.measurement_docs, schemas.MEASUREMENT_DOCS,
                                     args.format)
    inputs = LandedInputs(read_id_tokens(spark, args.worklist), loc, meas)
    store = Store(spark, args.store)
    load_id = uuid.uuid4().hex[:12]
    report = run_load(spark, store, inputs, as_of=args.as_of, start=args.start, load_id=load_id)
    report.show(truncate=False)
    store.quarantine("unreadable_locations", loc_rejects, load_id)
    store.quarantine("unreadable_measurements", meas_rejects, load_id)


if __name__ == "__main__":
    main()
