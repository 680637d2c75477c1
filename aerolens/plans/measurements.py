"""Reports over landed measurement responses and raw samples.

Each landed response row is one sensor's answer for one request.  These plans
unnest, validate and scan them, check the batch against the fact table's
rules, and merge it into the stored facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerolens.functions.timestamps import parse_local_timestamp
from aerolens.operators import integrity, merge, readings, rollup
from aerolens.operators.staging import stored
from aerolens.plans.analytics import HOME_STATION
from aerolens.session import new_work_dir
from aerolens.sources.store import Store
from aerolens.sources.tables import TableFolder

FLAT_COLUMNS = ["fetched_at", "sensor_id", "sensor_pos", "location_id", "result_pos",
                "datetime", "pollutant_id", "value", "min_val", "max_val", "sd"]


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    return readings.flatten_measurements(TableFolder(spark, folder).measurement_docs)


# SQL of the unnested rows; the timestamp rule mirrors parse_local_timestamp.
PARSED_LOCAL_SQL = r"""
coalesce(
  TRY_CAST(CASE WHEN regexp_matches({s}, '^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}')
      THEN substr({s}, 1, 10) || ' ' || regexp_extract({s}, '^.{{10}}[T ](\d{{2}}:\d{{2}})', 1)
           || ':' || coalesce(nullif(regexp_extract({s}, '^.{{10}}[T ]\d{{2}}:\d{{2}}:(\d{{2}})', 1), ''), '00')
      END AS TIMESTAMP),
  TRY_CAST(CASE WHEN regexp_matches({s}, '^\d{{4}}-\d{{2}}-\d{{2}}')
      THEN substr({s}, 1, 10) END AS DATE))
"""

FLAT_SQL = f"""
SELECT fetched_at, sensor_id, sensor_pos, location_id, CAST(pos - 1 AS INTEGER) AS result_pos,
       CAST({PARSED_LOCAL_SQL.format(s='r.period.datetime_to.local')} AS TIMESTAMP) AS datetime,
       r.parameter.id AS pollutant_id, r.value AS value, r.summary.min AS min_val,
       r.summary.max AS max_val, r.summary.sd AS sd
FROM (SELECT fetched_at, sensor_id, sensor_pos, location_id,
             unnest(results) AS r, unnest(generate_series(1, len(results))) AS pos
      FROM measurement_docs WHERE len(results) > 0)
"""
VALID_SQL = f"SELECT * FROM ({FLAT_SQL}) WHERE value IS NOT NULL AND NOT isnan(value) AND value >= 0"
BATCH_SQL = f"SELECT * FROM ({VALID_SQL}) WHERE datetime IS NOT NULL AND pollutant_id IS NOT NULL"


def flatten_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """One reading row per result element, values as given."""
    return _flat(spark, folder)


FLATTEN_MEASUREMENTS_SQL = FLAT_SQL


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Unnested readings with a non-negative value."""
    return readings.valid_readings(_flat(spark, folder))


VALID_READINGS_SQL = VALID_SQL


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Unnested readings with NaN turned into NULL in the measurement columns."""
    return readings.coerce_types(_flat(spark, folder))


COERCE_TYPES_SQL = f"""
SELECT fetched_at, sensor_id, sensor_pos, location_id, result_pos, datetime, pollutant_id,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       CASE WHEN isnan(min_val) THEN NULL ELSE min_val END AS min_val,
       CASE WHEN isnan(max_val) THEN NULL ELSE max_val END AS max_val,
       CASE WHEN isnan(sd) THEN NULL ELSE sd END AS sd
FROM ({FLAT_SQL})
"""


def nonempty_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that exist and found something."""
    return readings.nonempty_responses(TableFolder(spark, folder).measurement_docs)


NONEMPTY_RESPONSES_SQL = """
SELECT fetched_at, sensor_id, sensor_pos, location_id, CAST(len(results) AS INTEGER) AS n_results
FROM measurement_docs WHERE len(results) > 0
"""


def local_timestamps(docs: DataFrame) -> DataFrame:
    """Each distinct local period-end text with its parsed wall-clock time."""
    texts = (docs.select(F.explode("results").alias("r"))
             .select(F.col("r.period.datetime_to.local").alias("local"))
             .where(F.col("local").isNotNull()).distinct())
    return texts.select("local", parse_local_timestamp(F.col("local")).alias("datetime"))


def parsed_local_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed time of every distinct local period-end text."""
    return local_timestamps(TableFolder(spark, folder).measurement_docs)


PARSED_LOCAL_TIMESTAMPS_SQL = f"""
SELECT local, CAST({PARSED_LOCAL_SQL.format(s='local')} AS TIMESTAMP) AS datetime
FROM (SELECT DISTINCT r.period.datetime_to.local AS local
      FROM (SELECT unnest(results) AS r FROM measurement_docs))
WHERE local IS NOT NULL
"""


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean, min, max, sd and count per sensor and local day."""
    return rollup.daily_rollup(TableFolder(spark, folder).raw_samples)


DAILY_ROLLUP_SQL = """
SELECT CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS datetime, sensor_id,
       location_id, pollutant_id, avg(value) AS value, min(value) AS min_val,
       max(value) AS max_val, stddev_samp(value) AS sd, count(*) AS n_samples
FROM (SELECT DISTINCT sensor_id, location_id, pollutant_id, ts, value FROM raw_samples
      WHERE value IS NOT NULL AND NOT isnan(value))
GROUP BY 1, 2, 3, 4
"""


def union_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All sensors' valid March 2024 readings of the home station."""
    return readings.sensor_readings(_flat(spark, folder), HOME_STATION,
                                    "2024-03-01", "2024-03-31")


UNION_SENSOR_READINGS_SQL = f"""
SELECT sensor_id, datetime, pollutant_id, value, min_val, max_val, sd FROM ({VALID_SQL})
WHERE location_id = 7001 AND datetime IS NOT NULL
  AND CAST(datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""


def readings_per_sensor_limit(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest 100 valid readings of each sensor."""
    return readings.earliest_per_sensor(_flat(spark, folder), 100)


READINGS_PER_SENSOR_LIMIT_SQL = f"""
SELECT sensor_id, location_id, datetime, fetched_at, result_pos, pollutant_id, value FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY datetime, fetched_at,
                               result_pos) AS rn
  FROM ({VALID_SQL}) WHERE datetime IS NOT NULL) WHERE rn <= 100
"""


def registered_sensor_readings(docs: DataFrame, sensors: DataFrame, date_from,
                               date_to) -> DataFrame:
    """Every registered sensor's landed readings with a date in the range."""
    flat_rows = (docs.join(sensors.select(F.col("id").alias("sensor_id")), "sensor_id",
                           "left_semi")
                 .select("fetched_at", "sensor_id", "location_id",
                         F.posexplode("results").alias("result_pos", "r")))
    return (flat_rows.select(
        "fetched_at", "sensor_id", "location_id", F.col("result_pos").cast("int"),
        F.col("r.period.datetime_to.local").alias("local"),
        parse_local_timestamp(F.col("r.period.datetime_to.local")).alias("datetime"),
        F.col("r.value").alias("value"))
        .where(readings.in_date_range("datetime", date_from, date_to)))


def measurement_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Registered sensors' landed readings for June 2024."""
    t = TableFolder(spark, folder)
    return registered_sensor_readings(t.measurement_docs, t.sensors, "2024-06-01", "2024-06-30")


MEASUREMENT_SCAN_SQL = f"""
SELECT fetched_at, sensor_id, location_id, result_pos, local, datetime, value FROM (
  SELECT fetched_at, sensor_id, location_id, CAST(pos - 1 AS INTEGER) AS result_pos,
         r.period.datetime_to.local AS local,
         CAST({PARSED_LOCAL_SQL.format(s='r.period.datetime_to.local')} AS TIMESTAMP) AS datetime,
         r.value AS value
  FROM (SELECT fetched_at, sensor_id, location_id,
               unnest(results) AS r, unnest(generate_series(1, len(results))) AS pos
        FROM measurement_docs WHERE len(results) > 0
          AND sensor_id IN (SELECT id FROM sensor_registry)))
WHERE datetime IS NOT NULL
  AND CAST(datetime AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
"""


# the batch against the fact table's rules --------------------------------

def batch(spark: SparkSession, folder: str) -> DataFrame:
    return readings.keyed_batch(_flat(spark, folder))


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys the batch supplies more than once."""
    return integrity.unique_violations(batch(spark, folder))


UNIQUE_VIOLATIONS_SQL = f"""
SELECT datetime, location_id, pollutant_id, count(*) AS n_rows,
       count(DISTINCT sensor_id) AS n_sensors, count(DISTINCT value) AS n_values
FROM ({BATCH_SQL}) GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def column_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Batch rows breaking the fact table's column rules, with reasons; they go to quarantine."""
    found = stored(integrity.column_violations(readings.valid_readings(_flat(spark, folder))), "violations")
    Store(spark, new_work_dir(spark, "store")).quarantine("aqi_readings", found, "batch")
    return found


COLUMN_VIOLATIONS_SQL = f"""
SELECT fetched_at, sensor_id, location_id, result_pos, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN datetime IS NULL THEN 'datetime_null' END,
      CASE WHEN pollutant_id IS NULL THEN 'pollutant_id_null' END,
      CASE WHEN min_val IS NULL THEN 'min_val_null' END,
      CASE WHEN max_val IS NULL THEN 'max_val_null' END,
      CASE WHEN location_id IS NULL OR location_id < 0 OR location_id > 4294967295
           THEN 'location_id_range' END,
      CASE WHEN pollutant_id < 0 OR pollutant_id > 4294967295 THEN 'pollutant_id_range' END],
      lambda x: x IS NOT NULL) AS reasons
  FROM ({VALID_SQL})) WHERE len(reasons) > 0
"""


def fk_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Orphans on the five foreign keys, against the stored parents."""
    t = TableFolder(spark, folder)
    return integrity.fk_violations(batch(spark, folder), t.sensors, t.locations,
                                   t.pollutants, t.countries)


FK_VIOLATIONS_SQL = f"""
WITH b AS ({BATCH_SQL})
SELECT 'aqi.location_id' AS relation, CAST(location_id AS BIGINT) AS missing_id, count(*) AS n_rows
  FROM b WHERE location_id NOT IN (SELECT id FROM monitor_sites) GROUP BY 2
UNION ALL SELECT 'aqi.pollutant_id', pollutant_id, count(*) FROM b
  WHERE pollutant_id NOT IN (SELECT id FROM pollutant_params) GROUP BY 2
UNION ALL SELECT 'sensors.location_id', location_id, count(*) FROM sensor_registry
  WHERE location_id NOT IN (SELECT id FROM monitor_sites) GROUP BY 2
UNION ALL SELECT 'sensors.pollutant_id', pollutant_id, count(*) FROM sensor_registry
  WHERE pollutant_id NOT IN (SELECT id FROM pollutant_params) GROUP BY 2
UNION ALL SELECT 'locations.country_id', country_id, count(*) FROM monitor_sites
  WHERE country_id NOT IN (SELECT id FROM country_facts) GROUP BY 2
"""


# merges into the stored facts --------------------------------------------

def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored facts after merging the whole batch; the latest row per key wins."""
    t = TableFolder(spark, folder)
    return merge.facts_only(merge.upsert_into_history(t.readings, batch(spark, folder)))


UPSERT_SQL = f"""
WITH w AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY datetime, location_id, pollutant_id
                                 ORDER BY fetched_at DESC, sensor_pos DESC, result_pos DESC) AS rn
    FROM ({BATCH_SQL})) WHERE rn = 1)
SELECT datetime, location_id, pollutant_id, value, min_val, max_val, sd FROM w
UNION ALL
SELECT a.* FROM aqi_readings a WHERE NOT EXISTS (
  SELECT 1 FROM w WHERE w.datetime = a.datetime AND w.location_id = a.location_id
                    AND w.pollutant_id = a.pollutant_id)
"""


def insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """The stored facts with only unseen batch keys inserted."""
    t = TableFolder(spark, folder)
    return merge.facts_only(merge.insert_into_history(t.readings, batch(spark, folder)))


INSERT_IGNORE_SQL = f"""
WITH w AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY datetime, location_id, pollutant_id
                                 ORDER BY fetched_at, sensor_pos, result_pos) AS rn
    FROM ({BATCH_SQL})) WHERE rn = 1)
SELECT * FROM aqi_readings
UNION ALL
SELECT datetime, location_id, pollutant_id, value, min_val, max_val, sd FROM w
WHERE NOT EXISTS (SELECT 1 FROM aqi_readings a WHERE w.datetime = a.datetime
                  AND w.location_id = a.location_id AND w.pollutant_id = a.pollutant_id)
"""
