"""Checks and repairs of the stored facts: lost readings, failed requests, mixed units."""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerolens import schemas
from aerolens.operators import merge, readings
from aerolens.operators.ordering import with_position
from aerolens.operators.staging import stored
from aerolens.plans.documents import ID_LIST_READ_SQL, listed_ids
from aerolens.plans.ingest import BACKFILL_LOAD_SQL, inputs_of, prepare_batch, window_start
from aerolens.plans.measurements import FLAT_SQL
from aerolens.session import build_session, new_work_dir
from aerolens.sources import idlist
from aerolens.sources.landed import read_landed
from aerolens.sources.store import Store
from aerolens.sources.tables import TableFolder

KEY = schemas.READING_KEY
# Stored values keep three decimals in single precision; a larger gap is a difference.
VALUE_TOLERANCE = 0.00075


# stored against landed ---------------------------------------------------

def landed_facts(t, start: str = "2024-01-01") -> DataFrame:
    """The facts that a backfill from ``start`` would store, with their envelope."""
    nothing = t.locations.where(F.lit(False))
    batch = prepare_batch(inputs_of(t), nothing, t.pollutants, start, all_documents=True)
    return merge.upsert_readings(t.readings.where(F.lit(False)), batch.accepted)


def disagreements(facts: DataFrame, landed: DataFrame) -> DataFrame:
    """Keys that only one side holds, or whose values differ."""
    ours = facts.select(*KEY, F.col("value").alias("stored_value"), F.lit(True).alias("is_stored"))
    theirs = landed.select(*KEY, F.col("value").alias("landed_value"), F.lit(True).alias("is_landed"))
    apart = F.isnan("stored_value") | (F.abs(F.col("stored_value") - F.col("landed_value")) > VALUE_TOLERANCE)
    status = (F.when(F.col("is_stored").isNull(), "missing").when(F.col("is_landed").isNull(), "unsupported")
              .when(apart, "differs"))
    return (ours.join(theirs, KEY, "full_outer").withColumn("status", status).where("status is not null")
            .select(*KEY, "status", "stored_value", "landed_value"))


def repairs(found: DataFrame, landed: DataFrame) -> DataFrame:
    """The landed rows of missing and differing keys, as a batch that a merge takes."""
    return (landed.join(found.where("status != 'unsupported'"), KEY, "left_semi")
            .withColumnsRenamed({"src_fetched_at": "fetched_at", "src_sensor_pos": "sensor_pos",
                                 "src_result_pos": "result_pos"}))


def audit(t) -> tuple[DataFrame, DataFrame]:
    """Disagreements older than what the next load reads again, and their repairs."""
    settled = F.to_date("datetime") < window_start(t.readings)
    listed = listed_ids(t.worklist).select("location_id").distinct()
    facts = t.readings.where(settled).join(listed, "location_id", "left_semi")
    landed = stored(landed_facts(t).where(settled), "landed-facts")
    found = stored(disagreements(facts, landed), "disagreements")
    return found, stored(repairs(found, landed), "repairs")


def reconcile_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings that disagree with everything landed, beyond the next load's reach."""
    return audit(TableFolder(spark, folder))[0]


RECONCILE_STORE_SQL = f"""
WITH w AS (SELECT CAST(max(datetime) - INTERVAL 1 DAY AS DATE) AS date_from FROM aqi_readings),
s AS (SELECT * FROM aqi_readings, w WHERE CAST(datetime AS DATE) < date_from
      AND location_id IN (SELECT location_id FROM ({ID_LIST_READ_SQL}))),
l AS (SELECT * FROM ({BACKFILL_LOAD_SQL}), w WHERE CAST(datetime AS DATE) < date_from)
SELECT * FROM (
  SELECT coalesce(s.datetime, l.datetime) AS datetime, coalesce(s.location_id, l.location_id) AS location_id,
         coalesce(s.pollutant_id, l.pollutant_id) AS pollutant_id,
         CASE WHEN s.datetime IS NULL THEN 'missing' WHEN l.datetime IS NULL THEN 'unsupported'
              WHEN isnan(s.value) OR abs(s.value - l.value) > 0.00075 THEN 'differs' END AS status,
         s.value AS stored_value, l.value AS landed_value
  FROM s FULL OUTER JOIN l ON s.datetime = l.datetime AND s.location_id = l.location_id
                          AND s.pollutant_id = l.pollutant_id)
WHERE status IS NOT NULL
"""


# requests that came to nothing -------------------------------------------

def requests_without_results(docs: DataFrame) -> DataFrame:
    """Requests that failed or found nothing, and whether their day arrived otherwise."""
    missed = F.date_from_unix_date(F.expr("cast(unix_micros(fetched_at) div 86400000000 as int)"))
    requests = (docs.groupBy("fetched_at", "sensor_id", "location_id")
                .agg(F.max(F.col("results").isNull()).alias("failed"),
                     F.max(F.coalesce(F.size("results"), F.lit(0))).alias("n")).where("n <= 0")
                .select("fetched_at", "sensor_id", "location_id",
                        F.when(F.col("failed"), "failed").otherwise("empty").alias("status"),
                        missed.alias("missed_date")))
    days = (readings.flatten_measurements(docs)
            .select("sensor_id", F.to_date("datetime").alias("missed_date"), F.lit(True).alias("recovered"))
            .where("missed_date is not null").distinct())
    return (requests.join(days, ["sensor_id", "missed_date"], "left")
            .select("fetched_at", "sensor_id", "location_id", "status", "missed_date",
                    F.coalesce("recovered", F.lit(False)).alias("recovered")))


def write_retry_list(requests: DataFrame, path: str) -> None:
    """Write the locations of requests that were never made good, as a load's id list."""
    ids = requests.where("not recovered").select("location_id").distinct()
    idlist.write_id_list(with_position(ids, ["location_id"], "pos", start=0), path)


def failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Measurement requests that came to nothing; those to retry become an id list."""
    found = stored(requests_without_results(TableFolder(spark, folder).measurement_docs), "failed-requests")
    write_retry_list(found, new_work_dir(spark, "retry-list"))
    return found


FAILED_REQUESTS_SQL = f"""
SELECT fetched_at, sensor_id, location_id, status, missed_date,
       EXISTS (SELECT 1 FROM ({FLAT_SQL}) f WHERE f.sensor_id = r.sensor_id
               AND CAST(f.datetime AS DATE) = r.missed_date) AS recovered
FROM (SELECT fetched_at, sensor_id, location_id, CAST(fetched_at AS DATE) AS missed_date,
             CASE WHEN bool_or(results IS NULL) THEN 'failed' ELSE 'empty' END AS status
      FROM measurement_docs GROUP BY fetched_at, sensor_id, location_id
      HAVING max(coalesce(len(results), 0)) = 0) r
"""


# one unit per pollutant name ---------------------------------------------

# Gases stored in ppm: (pollutant id, id of the same gas in µg/m³, grams per mole).
PPM_GASES = [(7, 5, 46.01), (8, 4, 28.01), (9, 6, 64.07), (10, 3, 48.00)]
# Litres that a mole of gas fills at 25 °C and 1 atm.
MOLAR_VOLUME = 24.45


def in_micrograms(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts with every ppm reading converted, and the converted readings left out.

    A reading already stored in µg/m³ for the same time and location stays, and
    the converted one is left out.
    """
    gas = F.create_map(*[F.lit(v) for old, new, grams in PPM_GASES for v in
                         (old, f"{new}:{1000 * grams / MOLAR_VOLUME!r}")])[F.col("pollutant_id").cast("int")]
    factor = F.split_part(gas, F.lit(":"), F.lit(2)).cast("double")
    old_ids, new_ids = [g[0] for g in PPM_GASES], [g[1] for g in PPM_GASES]
    moved = facts.where(F.col("pollutant_id").isin(old_ids)).select(
        "datetime", "location_id", F.split_part(gas, F.lit(":"), F.lit(1)).cast("long").alias("pollutant_id"),
        *[(F.col(c) * factor).alias(c) for c in readings.MEASURE_COLUMNS], F.lit(1).alias("converted"))
    held = facts.where(F.col("pollutant_id").isin(new_ids)).select(*KEY)
    others = facts.where(~F.col("pollutant_id").isin(old_ids)).withColumn("converted", F.lit(0))
    return (others.unionByName(moved.join(held, KEY, "left_anti")), moved.join(held, KEY, "left_semi"))


def convert_units(spark: SparkSession, folder: str) -> DataFrame:
    """The stored facts with gases in µg/m³ only, written as a new table."""
    converted, left_out = in_micrograms(TableFolder(spark, folder).readings)
    stored(left_out, "left-out-readings")
    return stored(converted, "converted-readings")


CONVERT_UNITS_SQL = """
WITH g(old_id, new_id, grams) AS (VALUES (7, 5, 46.01), (8, 4, 28.01), (9, 6, 64.07), (10, 3, 48.00))
SELECT *, 0 AS converted FROM aqi_readings WHERE pollutant_id NOT IN (SELECT old_id FROM g)
UNION ALL
SELECT datetime, location_id, new_id, value * f, min_val * f, max_val * f, sd * f, 1
FROM (SELECT a.*, new_id, CAST(1000 * grams AS DOUBLE) / 24.45 AS f FROM aqi_readings a JOIN g ON pollutant_id = old_id) m
WHERE NOT EXISTS (SELECT 1 FROM aqi_readings h WHERE h.datetime = m.datetime
                  AND h.location_id = m.location_id AND h.pollutant_id = m.new_id)
"""


def main(argv: list[str] | None = None) -> None:
    """Command line: list the landed requests to retry; quarantine unreadable records."""
    parser = argparse.ArgumentParser(description="Write the id list of failed measurement requests.")
    parser.add_argument("--store", required=True)
    parser.add_argument("--measurement-docs", required=True)
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--out", required=True, help="folder for the id list")
    args = parser.parse_args(argv)
    spark = build_session("aerolens-failed-requests")
    docs, unreadable = read_landed(spark, args.measurement_docs, schemas.MEASUREMENT_DOCS, args.format)
    Store(spark, args.store).quarantine("unreadable_measurements", unreadable, uuid.uuid4().hex[:12])
    write_retry_list(stored(requests_without_results(docs), "failed-requests"), args.out)


if __name__ == "__main__":
    main()
