"""Discovery of monitoring locations near capital cities.

Countries come from the country feed; each is matched loosely by name to its
capital(s); a box of 0.2 degrees around each capital is searched in the
location catalogue (every location's current document); the ten lowest ids
per box are kept and written as the ordered id list the loader works through.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from aerolens import schemas
from aerolens.functions.geo import bounding_box, box_text
from aerolens.functions.text import fold_name
from aerolens.operators import documents
from aerolens.operators.ordering import with_position
from aerolens.operators.spatial import points_in_boxes
from aerolens.operators.staging import stored
from aerolens.session import build_session, new_work_dir
from aerolens.sources import idlist
from aerolens.sources.landed import read_landed
from aerolens.sources.tables import TableFolder

# Locations kept per capital's box.
LOCATIONS_PER_BOX = 10
# Pollutants a location must measure, one of, to count when discovery is
# restricted to key pollutants: PM10, PM2.5, O3 mass and NO2 mass.
KEY_POLLUTANT_IDS = [1, 2, 3, 5]


def listed_countries(feed: DataFrame) -> DataFrame:
    """Distinct ``(country_id, country_name)`` of the feed with a name, and the
    position of each country's first appearance (page, array position)."""
    entries = (feed.select("page", F.posexplode("results").alias("pos", "c"))
               .where(F.col("c.name").isNotNull()))
    return (entries.groupBy(F.col("c.id").alias("country_id"),
                            F.col("c.name").alias("country_name"))
            .agg(F.min(F.struct("page", "pos")).alias("first_seen")))


def usable_capitals(capitals: DataFrame) -> DataFrame:
    return capitals.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def match_capitals(countries: DataFrame, capitals: DataFrame) -> DataFrame:
    """Countries joined to capitals on trimmed, case-folded names."""
    caps = usable_capitals(capitals).select(
        fold_name(F.col("country_name")).alias("__name"), "capital", "latitude", "longitude")
    return (countries.withColumn("__name", fold_name(F.col("country_name")))
            .join(caps, "__name").drop("__name"))


def countries_without_capital(countries: DataFrame, capitals: DataFrame) -> DataFrame:
    """Listed countries no capital matched."""
    caps = usable_capitals(capitals).select(fold_name(F.col("country_name")).alias("__name"))
    return (countries.withColumn("__name", fold_name(F.col("country_name")))
            .join(caps, "__name", "left_anti").drop("__name"))


def capitals_of(feed: DataFrame, capitals: DataFrame) -> DataFrame:
    return match_capitals(listed_countries(feed), capitals)


def country_capitals(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed country's capital(s) and coordinates.

    The countries without one are written to a table of their own.
    """
    t = TableFolder(spark, folder)
    stored(countries_without_capital(listed_countries(t.country_feed), t.capitals), "no-capital")
    return capitals_of(t.country_feed, t.capitals).select(
        "country_id", "country_name", "capital", "latitude", "longitude")


FEED_COUNTRIES_SQL = """
SELECT DISTINCT c.id AS country_id, c.name AS country_name
FROM (SELECT unnest(results) AS c FROM country_feed) WHERE c.name IS NOT NULL
"""
COUNTRY_CAPITALS_SQL = f"""
SELECT f.country_id, f.country_name, k.capital, k.latitude, k.longitude
FROM ({FEED_COUNTRIES_SQL}) f JOIN capitals k
  ON lower(upper(trim(f.country_name))) = lower(upper(trim(k.country_name)))
WHERE k.latitude IS NOT NULL AND k.longitude IS NOT NULL
"""


def boxes(capitals: DataFrame) -> DataFrame:
    """Each capital with its search box, as columns and as the API's text."""
    b = usable_capitals(capitals).withColumn("box", bounding_box(F.col("latitude"),
                                                                 F.col("longitude")))
    return b.select("country_name", "capital", "box.min_lon", "box.min_lat", "box.max_lon",
                    "box.max_lat", box_text(F.col("box")).alias("bbox"))


def capital_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """The search box around every capital with coordinates."""
    return boxes(TableFolder(spark, folder).capitals)


CAPITAL_BOXES_SQL = """
SELECT country_name, capital, min_lon, min_lat, max_lon, max_lat,
       concat_ws(',', regexp_replace(CAST(CAST(min_lon AS DECIMAL(12,4)) AS VARCHAR), '\\.?0+$', ''),
                      regexp_replace(CAST(CAST(min_lat AS DECIMAL(12,4)) AS VARCHAR), '\\.?0+$', ''),
                      regexp_replace(CAST(CAST(max_lon AS DECIMAL(12,4)) AS VARCHAR), '\\.?0+$', ''),
                      regexp_replace(CAST(CAST(max_lat AS DECIMAL(12,4)) AS VARCHAR), '\\.?0+$', ''))
       AS bbox
FROM (SELECT country_name, capital, round(longitude - 0.2, 4) AS min_lon,
             round(latitude - 0.2, 4) AS min_lat, round(longitude + 0.2, 4) AS max_lon,
             round(latitude + 0.2, 4) AS max_lat
      FROM capitals WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
"""


def catalogue(docs: DataFrame) -> DataFrame:
    """Current location documents with coordinates: the searchable catalogue."""
    return (documents.normalize_locations(docs)
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def near_capitals(matched: DataFrame, locations: DataFrame) -> DataFrame:
    """Catalogue locations inside each matched capital's box, any country."""
    capital_boxes = (matched.select("country_id", "capital", "latitude", "longitude")
                     .distinct()
                     .select("country_id", "capital",
                             bounding_box(F.col("latitude"), F.col("longitude")).alias("box")))
    points = locations.select(F.col("id").alias("location_id"), "latitude", "longitude",
                              F.col("country_id").alias("location_country_id"))
    pairs = points_in_boxes(points, capital_boxes)
    return pairs.select("country_id", "capital", "location_id", "latitude", "longitude",
                        "location_country_id").distinct()


def locations_near(t) -> DataFrame:
    return near_capitals(capitals_of(t.country_feed, t.capitals), catalogue(t.location_docs))


def locations_near_capitals(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue locations inside each capital's box."""
    return locations_near(TableFolder(spark, folder))


CATALOGUE_SQL = """
SELECT location_id AS id, doc.coordinates.latitude AS latitude,
       doc.coordinates.longitude AS longitude, doc.country.id AS country_id FROM (
  SELECT results[1].id AS location_id, results[1] AS doc,
         row_number() OVER (PARTITION BY results[1].id ORDER BY fetched_at DESC) AS rn
  FROM location_docs WHERE len(results) > 0 AND results[1].id IS NOT NULL)
WHERE rn = 1 AND doc.coordinates.latitude IS NOT NULL AND doc.coordinates.longitude IS NOT NULL
"""
LOCATIONS_NEAR_CAPITALS_SQL = f"""
SELECT DISTINCT k.country_id, k.capital, l.id AS location_id, l.latitude, l.longitude,
       l.country_id AS location_country_id
FROM ({COUNTRY_CAPITALS_SQL}) k JOIN ({CATALOGUE_SQL}) l
  ON l.longitude BETWEEN round(k.longitude - 0.2, 4) AND round(k.longitude + 0.2, 4)
 AND l.latitude BETWEEN round(k.latitude - 0.2, 4) AND round(k.latitude + 0.2, 4)
"""


def top_per_box(near: DataFrame, n: int = LOCATIONS_PER_BOX) -> DataFrame:
    """At most ``n`` locations per capital's box, the lowest ids.

    Planned as a per-group limit, so each task keeps at most ``n`` rows per
    box before the shuffle.
    """
    w = Window.partitionBy("country_id", "capital").orderBy("location_id")
    return (near.withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") <= n).drop("__rn"))


def top_locations_per_capital(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten locations per capital's box, the lowest ids."""
    return top_per_box(locations_near(TableFolder(spark, folder)))


TOP_LOCATIONS_PER_CAPITAL_SQL = f"""
SELECT country_id, capital, location_id, latitude, longitude, location_country_id FROM (
  SELECT *, row_number() OVER (PARTITION BY country_id, capital ORDER BY location_id) AS rn
  FROM ({LOCATIONS_NEAR_CAPITALS_SQL})) WHERE rn <= 10
"""


def coverage(countries: DataFrame, matched: DataFrame, near: DataFrame) -> DataFrame:
    """Each listed country with whether it has a capital and a nearby location."""
    with_cap = matched.select("country_id", "country_name").distinct().withColumn(
        "has_capital", F.lit(True))
    covered = (matched.select("country_id", "country_name", "capital")
               .join(near.select("country_id", "capital").distinct(),
                     ["country_id", "capital"], "left_semi")
               .select("country_id", "country_name").distinct()
               .withColumn("covered", F.lit(True)))
    return (countries.select("country_id", "country_name")
            .join(with_cap, ["country_id", "country_name"], "left")
            .join(covered, ["country_id", "country_name"], "left")
            .select("country_id", "country_name",
                    F.coalesce("has_capital", F.lit(False)).alias("has_capital"),
                    F.coalesce("covered", F.lit(False)).alias("covered")))


def coverage_of(t) -> DataFrame:
    countries = listed_countries(t.country_feed)
    matched = match_capitals(countries, t.capitals)
    near = near_capitals(matched, catalogue(t.location_docs))
    return coverage(countries, matched, near)


def country_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Listed countries with and without a location near their capital."""
    return coverage_of(TableFolder(spark, folder))


COUNTRY_COVERAGE_SQL = f"""
SELECT f.country_id, f.country_name,
       EXISTS (SELECT 1 FROM ({COUNTRY_CAPITALS_SQL}) k WHERE k.country_id = f.country_id
               AND k.country_name = f.country_name) AS has_capital,
       EXISTS (SELECT 1 FROM ({COUNTRY_CAPITALS_SQL}) k JOIN ({LOCATIONS_NEAR_CAPITALS_SQL}) n
               ON n.country_id = k.country_id AND n.capital = k.capital
               WHERE k.country_id = f.country_id AND k.country_name = f.country_name) AS covered
FROM ({FEED_COUNTRIES_SQL}) f
"""


def measuring_key_pollutants(near: DataFrame, docs: DataFrame,
                             pollutant_ids: list[int] = KEY_POLLUTANT_IDS) -> DataFrame:
    """Nearby locations whose current document lists a key pollutant sensor."""
    wanted = documents.with_any_pollutant(documents.current_documents(docs), pollutant_ids)
    return near.join(wanted.select("location_id"), "location_id", "left_semi").select(
        *near.columns)


def key_pollutant_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Nearby locations that measure PM10, PM2.5, O3 mass or NO2 mass."""
    t = TableFolder(spark, folder)
    return measuring_key_pollutants(locations_near(t), t.location_docs)


KEY_POLLUTANT_LOCATIONS_SQL = f"""
SELECT * FROM ({LOCATIONS_NEAR_CAPITALS_SQL}) n
WHERE location_id IN (
  SELECT location_id FROM (
    SELECT results[1].id AS location_id, results[1] AS doc,
           row_number() OVER (PARTITION BY results[1].id ORDER BY fetched_at DESC) AS rn
    FROM location_docs WHERE len(results) > 0 AND results[1].id IS NOT NULL)
  WHERE rn = 1 AND len(list_filter(doc.sensors, lambda s: s.parameter.id IN (1, 2, 3, 5))) > 0)
"""


def summary(countries: DataFrame, top: DataFrame) -> DataFrame:
    """One row: countries listed and found, ids saved, and the missing names.

    The names are gathered into one array; their number is bounded by the
    number of countries in the feed.
    """
    listed_ids = countries.select("country_id").distinct()
    found = top.select("country_id").distinct()
    missing = listed_ids.join(found, "country_id", "left_anti")
    names = countries.join(missing, "country_id", "left_semi").select("country_name").distinct()
    return names.agg(
        listed_ids.select(F.count(F.lit(1))).scalar().alias("countries_listed"),
        found.select(F.count(F.lit(1))).scalar().alias("countries_found"),
        top.select(F.count_distinct("location_id")).scalar().alias("ids_saved"),
        missing.select(F.count(F.lit(1))).scalar().alias("countries_missing"),
        F.sort_array(F.collect_list("country_name")).alias("missing_names"))


def discovery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report of a discovery run."""
    t = TableFolder(spark, folder)
    return summary(listed_countries(t.country_feed), top_per_box(locations_near(t)))


DISCOVERY_SUMMARY_SQL = f"""
WITH f AS ({FEED_COUNTRIES_SQL}), t AS ({TOP_LOCATIONS_PER_CAPITAL_SQL}),
     m AS (SELECT DISTINCT country_id FROM f WHERE country_id NOT IN (SELECT country_id FROM t))
SELECT (SELECT count(DISTINCT country_id) FROM f) AS countries_listed,
       (SELECT count(DISTINCT country_id) FROM t) AS countries_found,
       (SELECT count(DISTINCT location_id) FROM t) AS ids_saved,
       (SELECT count(*) FROM m) AS countries_missing,
       (SELECT coalesce(list_sort(list(DISTINCT country_name)), [])
        FROM f WHERE country_id IN (SELECT country_id FROM m)) AS missing_names
"""


def ordered_ids(countries: DataFrame, top: DataFrame) -> DataFrame:
    """Distinct kept ids, 0-based, by their country's first appearance in the
    feed, then id; each id at its first place."""
    first_seen = countries.groupBy("country_id").agg(F.min("first_seen").alias("first_seen"))
    placed = (top.join(first_seen, "country_id")
              .groupBy("location_id").agg(F.min("first_seen").alias("first_seen")))
    return with_position(placed, ["first_seen", "location_id"], "pos", start=0).select(
        "pos", "location_id")


def discover(spark: SparkSession, feed: DataFrame, capitals: DataFrame, docs: DataFrame,
             out_path: str) -> dict[str, DataFrame]:
    """Runs discovery and writes the ordered id list as text to ``out_path``.

    Returns the read-back id list and the report frames: the summary, the
    countries with no capital and the countries with no nearby location.
    """
    countries = listed_countries(feed)
    matched = match_capitals(countries, capitals)
    near = near_capitals(matched, catalogue(docs))
    top = top_per_box(near)
    idlist.write_id_list(ordered_ids(countries, top), out_path)
    cov = coverage(countries, matched, near)
    return {
        "ids": idlist.read_id_list(spark, out_path).withColumn("pos", F.col("pos").cast("int")),
        "summary": summary(countries, top),
        "no_capital": cov.where(~F.col("has_capital")),
        "no_location": cov.where(F.col("has_capital") & ~F.col("covered")),
    }


def location_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """The discovery job over a folder's feed, capitals and location documents."""
    t = TableFolder(spark, folder)
    return discover(spark, t.country_feed, t.capitals, t.location_docs,
                    new_work_dir(spark, "discovered-ids"))["ids"]


LOCATION_DISCOVERY_SQL = f"""
WITH f AS (SELECT c.id AS country_id, min(page * 100000 + pos) AS first_seen FROM (
             SELECT page, unnest(results) AS c, unnest(generate_series(0, len(results) - 1)) AS pos
             FROM country_feed) WHERE c.name IS NOT NULL GROUP BY 1),
     t AS ({TOP_LOCATIONS_PER_CAPITAL_SQL}),
     p AS (SELECT location_id, min(first_seen) AS first_seen FROM t JOIN f USING (country_id)
           GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY first_seen, location_id) - 1 AS INTEGER) AS pos,
       location_id FROM p
"""


def main(argv: list[str] | None = None) -> None:
    """Command line: discovery over landed files, paths as parameters."""
    parser = argparse.ArgumentParser(description="Discover locations near capitals.")
    parser.add_argument("--country-feed", required=True)
    parser.add_argument("--capitals", required=True)
    parser.add_argument("--location-docs", required=True)
    parser.add_argument("--out", required=True, help="folder for the id list")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    args = parser.parse_args(argv)
    spark = build_session("aerolens-discovery")
    feed, _ = read_landed(spark, args.country_feed, schemas.COUNTRY_FEED, args.format)
    docs, _ = read_landed(spark, args.location_docs, schemas.LOCATION_DOCS, args.format)
    capitals = spark.read.schema(schemas.CAPITALS).parquet(args.capitals)
    result = discover(spark, feed, capitals, docs, args.out)
    result["summary"].show(truncate=False)
    result["no_capital"].show(truncate=False)
    result["no_location"].show(truncate=False)


if __name__ == "__main__":
    main()
