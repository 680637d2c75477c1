"""Reports over landed location responses, the country feed and the id list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerolens.operators import documents, integrity, merge
from aerolens.operators.staging import stored
from aerolens.sources import idlist
from aerolens.session import new_work_dir
from aerolens.sources.store import Store
from aerolens.sources.tables import TableFolder


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).location_docs


# SQL of each location id's current first result.
FIRSTS_SQL = """
SELECT fetched_at, results[1] AS doc FROM location_docs WHERE len(results) > 0
"""
CURRENT_SQL = f"""
SELECT doc.id AS location_id, fetched_at, doc FROM (
  SELECT *, row_number() OVER (PARTITION BY doc.id ORDER BY fetched_at DESC) AS rn
  FROM ({FIRSTS_SQL}) WHERE doc.id IS NOT NULL) WHERE rn = 1
"""


def normalize_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The locations table from each location's current document."""
    return documents.normalize_locations(_docs(spark, folder))


NORMALIZE_LOCATIONS_SQL = f"""
SELECT location_id AS id, doc.coordinates.latitude AS latitude,
       doc.coordinates.longitude AS longitude, doc.country.id AS country_id,
       doc.locality AS locality
FROM ({CURRENT_SQL})
"""


def normalize_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Country rows from location documents, the last name seen winning."""
    return documents.normalize_countries(_docs(spark, folder))


NORMALIZE_COUNTRIES_SQL = f"""
SELECT id, country_name FROM (
  SELECT doc.country.id AS id, doc.country.name AS country_name,
         row_number() OVER (PARTITION BY doc.country.id ORDER BY fetched_at DESC,
                            doc.id DESC) AS rn
  FROM ({FIRSTS_SQL}) WHERE doc.country.id IS NOT NULL) WHERE rn = 1
"""


def normalize_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """The sensors table from current documents, list positions kept."""
    return documents.normalize_sensors(_docs(spark, folder))


SENSOR_ELEMENTS_SQL = f"""
SELECT location_id, fetched_at, s, CAST(pos - 1 AS INTEGER) AS sensor_pos FROM (
  SELECT location_id, fetched_at, unnest(doc.sensors) AS s,
         unnest(generate_series(1, len(doc.sensors))) AS pos
  FROM ({CURRENT_SQL}) WHERE len(doc.sensors) > 0)
"""

NORMALIZE_SENSORS_SQL = f"""
SELECT id, pollutant_id, location_id, sensor_pos FROM (
  SELECT s.id AS id, s.parameter.id AS pollutant_id, location_id, sensor_pos,
         row_number() OVER (PARTITION BY s.id ORDER BY fetched_at DESC, location_id DESC,
                            sensor_pos DESC) AS rn
  FROM ({SENSOR_ELEMENTS_SQL}) WHERE s.id IS NOT NULL) WHERE rn = 1
"""


def normalize_pollutants(spark: SparkSession, folder: str) -> DataFrame:
    """The pollutants table from the sensors' parameters, the latest winning."""
    return documents.normalize_pollutants(_docs(spark, folder))


NORMALIZE_POLLUTANTS_SQL = f"""
SELECT id, name, units, display_name FROM (
  SELECT s.parameter.id AS id, s.parameter.name AS name, s.parameter.units AS units,
         s.parameter.display_name AS display_name,
         row_number() OVER (PARTITION BY s.parameter.id ORDER BY fetched_at DESC,
                            location_id DESC, sensor_pos DESC) AS rn
  FROM ({SENSOR_ELEMENTS_SQL}) WHERE s.parameter.id IS NOT NULL) WHERE rn = 1
"""


def unknown_sensors(docs: DataFrame, stored_sensors: DataFrame) -> DataFrame:
    return integrity.new_sensors(documents.normalize_sensors(docs), stored_sensors)


def new_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors of current documents that the stored sensor table lacks."""
    t = TableFolder(spark, folder)
    return unknown_sensors(t.location_docs, t.sensors)


NEW_SENSORS_SQL = f"""
SELECT id, pollutant_id, location_id FROM ({NORMALIZE_SENSORS_SQL})
WHERE id NOT IN (SELECT id FROM sensor_registry)
"""


def dimension_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Document values breaking the dimension tables' rules, with reasons; they go to quarantine."""
    found = stored(integrity.dimension_violations(documents.first_results(_docs(spark, folder))), "violations")
    Store(spark, new_work_dir(spark, "store")).quarantine("dimensions", found, "documents")
    return found


DIMENSION_VIOLATIONS_SQL = f"""
WITH f AS ({FIRSTS_SQL})
SELECT DISTINCT fetched_at, location_id, sensor_id, reason FROM (
  SELECT fetched_at, doc.id AS location_id, CAST(NULL AS BIGINT) AS sensor_id,
         unnest(list_filter([
           CASE WHEN length(doc.locality) > 50 THEN 'locality_length' END,
           CASE WHEN doc.coordinates.latitude IS NULL THEN 'latitude_null' END,
           CASE WHEN doc.coordinates.longitude IS NULL THEN 'longitude_null' END,
           CASE WHEN doc.country.id IS NULL OR doc.country.id < 0 OR doc.country.id > 65535
                THEN 'country_id_range' END,
           CASE WHEN length(doc.country.name) > 50 THEN 'country_name_length' END],
           lambda x: x IS NOT NULL)) AS reason
  FROM f
  UNION ALL
  SELECT fetched_at, location_id, s.id, unnest(list_filter([
           CASE WHEN s.id IS NULL THEN 'sensor_id_null' END,
           CASE WHEN length(s.parameter.name) > 30 THEN 'pollutant_name_length' END,
           CASE WHEN length(s.parameter.units) > 10 THEN 'units_length' END,
           CASE WHEN length(s.parameter.display_name) > 20 THEN 'display_name_length' END],
           lambda x: x IS NOT NULL))
  FROM (SELECT fetched_at, doc.id AS location_id, unnest(doc.sensors) AS s FROM f))
"""


def country_names_load(countries: DataFrame, docs: DataFrame) -> DataFrame:
    """Country load: names from documents replace stored names, GDP and region kept."""
    batch = documents.normalize_countries(docs)
    return merge.upsert_columns(countries, batch, ["id"], ["country_name"])


def upsert_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stored countries after a name-only load from location documents."""
    t = TableFolder(spark, folder)
    return country_names_load(t.countries, t.location_docs)


UPSERT_COLUMNS_SQL = f"""
WITH b AS ({NORMALIZE_COUNTRIES_SQL})
SELECT coalesce(b.id, c.id) AS id,
       CASE WHEN b.id IS NOT NULL THEN b.country_name ELSE c.country_name END AS country_name,
       c.gdp_per_capita, c.region
FROM b FULL OUTER JOIN country_facts c ON b.id = c.id
"""


# scans -------------------------------------------------------------------

def listed_ids(worklist: DataFrame) -> DataFrame:
    """``(pos, location_id)`` of the work list's id tokens."""
    return idlist.parse_id_tokens(worklist)


def id_list_read(spark: SparkSession, folder: str) -> DataFrame:
    """The work list's ids in list order, non-id tokens skipped."""
    return listed_ids(TableFolder(spark, folder).worklist)


ID_TOKEN_SQL = r"""
CASE WHEN regexp_matches(trim(token), '^[0-9]+$')
      AND TRY_CAST(trim(token) AS HUGEINT) <= 4294967295
     THEN CAST(trim(token) AS BIGINT) END
"""
ID_LIST_READ_SQL = f"""
SELECT pos, location_id FROM (SELECT pos, {ID_TOKEN_SQL} AS location_id FROM worklist)
WHERE location_id IS NOT NULL
"""


def id_list_roundtrip(spark: SparkSession, ids: DataFrame, path: str) -> DataFrame:
    """Writes the distinct ids in list order as text, then reads them back."""
    idlist.write_id_list(idlist.distinct_in_order(ids), path)
    return idlist.read_id_list(spark, path).withColumn("pos", F.col("pos").cast("int"))


def id_list_write(spark: SparkSession, folder: str) -> DataFrame:
    """The work list's distinct ids written as text and read back."""
    path = new_work_dir(spark, "id-list")
    return id_list_roundtrip(spark, listed_ids(TableFolder(spark, folder).worklist), path)


ID_LIST_WRITE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY first_pos) - 1 AS INTEGER) AS pos, location_id
FROM (SELECT location_id, min(pos) AS first_pos FROM ({ID_LIST_READ_SQL}) GROUP BY 1)
"""


def scan_listed_locations(worklist: DataFrame, docs: DataFrame) -> DataFrame:
    """Each listed location's current document, first result only."""
    ids = listed_ids(worklist).select("location_id").distinct()
    current = documents.current_documents(docs).join(ids, "location_id", "left_semi")
    return current.select(
        "location_id", "fetched_at",
        F.col("doc.locality").alias("locality"),
        F.col("doc.coordinates.latitude").alias("latitude"),
        F.col("doc.coordinates.longitude").alias("longitude"),
        F.col("doc.country.id").alias("country_id"),
        F.col("doc.country.name").alias("country_name"),
        F.coalesce(F.size("doc.sensors").cast("int"), F.lit(0)).alias("sensor_count"))


def scan_report(worklist: DataFrame, docs: DataFrame) -> DataFrame:
    """Listed ids found, and responses skipped as failed (NULL) or empty."""
    ids = listed_ids(worklist).select("location_id").distinct()
    found = scan_listed_locations(worklist, docs).select("location_id")
    return docs.agg(F.count_if(F.col("results").isNull()).alias("failed_responses"),
                    F.count_if(F.size("results") == 0).alias("empty_responses"),
                    ids.select(F.count(F.lit(1))).scalar().alias("listed"),
                    found.select(F.count(F.lit(1))).scalar().alias("found"))


def location_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed location's current landed document."""
    t = TableFolder(spark, folder)
    return scan_listed_locations(t.worklist, t.location_docs)


LOCATION_SCAN_SQL = f"""
SELECT location_id, fetched_at, doc.locality AS locality,
       doc.coordinates.latitude AS latitude, doc.coordinates.longitude AS longitude,
       doc.country.id AS country_id, doc.country.name AS country_name,
       CAST(coalesce(len(doc.sensors), 0) AS INTEGER) AS sensor_count
FROM ({CURRENT_SQL}) WHERE location_id IN (SELECT location_id FROM ({ID_LIST_READ_SQL}))
"""


def feed_countries(feed: DataFrame) -> DataFrame:
    """Distinct ``(id, name, code)`` of the country feed, values as given."""
    return (feed.select(F.explode("results").alias("c"))
            .select("c.id", "c.name", "c.code").distinct())


def country_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The countries of the country feed."""
    return feed_countries(TableFolder(spark, folder).country_feed)


COUNTRY_SCAN_SQL = """
SELECT DISTINCT c.id, c.name, c.code FROM (SELECT unnest(results) AS c FROM country_feed)
"""
