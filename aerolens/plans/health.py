"""What the stored concentrations mean for people: a daily air quality index, and pollution episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerolens.functions.bands import PM25_BANDS
from aerolens.functions.geo import bounding_box
from aerolens.functions.timestamps import measured_day
from aerolens.operators.components import components
from aerolens.operators.readings import is_valid_value
from aerolens.operators.spatial import points_in_boxes
from aerolens.operators.staging import stored
from aerolens.sources.tables import TableFolder

# Daily means in µg/m³ by pollutant id (1 PM10, 2 PM2.5), and the index that each stands for.
INDEX_POINTS = {1: [0, 55, 155, 255, 355, 425, 605], 2: [0, 12, 35.5, 55.5, 150.5, 250.5, 500]}
INDEX_VALUES = [0, 50, 100, 150, 200, 300, 500]
SEVERITIES = [label for *_, label in PM25_BANDS]
UNHEALTHY = 55.5             # PM2.5 from which a day counts as polluted


def index_of(value: F.Column, points: list[float]) -> F.Column:
    """The index of a daily mean, on straight lines between the points; the last value beyond them."""
    found = F.lit(float(INDEX_VALUES[-1]))
    for low, high, start, end in reversed(list(zip(points, points[1:], INDEX_VALUES, INDEX_VALUES[1:]))):
        found = F.when(value < high, start + (value - low) * (end - start) / (high - low)).otherwise(found)
    return found


def severity_of(index: F.Column) -> F.Column:
    """The band of an air quality index, lower edges included."""
    found = F.lit(SEVERITIES[0])
    for start, label in zip(INDEX_VALUES[1:], SEVERITIES[1:]):
        found = F.when(index >= start, label).otherwise(found)
    return found


def daily_index(readings: DataFrame) -> DataFrame:
    """Each location's air quality index by day, and the pollutant that gives it."""
    index = F.lit(None).cast("double")
    for pollutant, points in INDEX_POINTS.items():
        index = F.when(F.col("pollutant_id") == pollutant, index_of(F.col("value"), points)).otherwise(index)
    rows = (readings.where(F.col("pollutant_id").isin(list(INDEX_POINTS)) & is_valid_value(F.col("value")))
            .select("location_id", measured_day(F.col("datetime")).alias("day"), index.alias("aqi"), "pollutant_id"))
    best = rows.groupBy("location_id", "day").agg(
        F.max("aqi").alias("aqi"), F.max_by("pollutant_id", F.struct("aqi", -F.col("pollutant_id"))).alias("pollutant_id"))
    return best.withColumn("severity", severity_of(F.col("aqi")))


def air_quality_index(spark: SparkSession, folder: str) -> DataFrame:
    """The daily air quality index of every stored location."""
    return daily_index(TableFolder(spark, folder).readings)


def _index_sql(points: list[float]) -> str:
    lines = "".join(f"WHEN value < {high} THEN {start} + (value - {low}) * {end - start} / {high - low} "
                    for low, high, start, end in zip(points, points[1:], INDEX_VALUES, INDEX_VALUES[1:]))
    return f"CASE {lines} ELSE 500.0 END"


AIR_QUALITY_INDEX_SQL = f"""
SELECT location_id, day, aqi, pollutant_id,
       CASE WHEN aqi < 50 THEN 'Good' WHEN aqi < 100 THEN 'Moderate' WHEN aqi < 150 THEN 'Unhealthy for Sensitive Groups'
            WHEN aqi < 200 THEN 'Unhealthy' WHEN aqi < 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS severity
FROM (SELECT *, row_number() OVER (PARTITION BY location_id, day ORDER BY aqi DESC, pollutant_id) AS rn FROM (
  SELECT location_id, pollutant_id, CAST(datetime - INTERVAL 1 MICROSECOND AS DATE) AS day,
         CAST(CASE pollutant_id WHEN 1 THEN {_index_sql(INDEX_POINTS[1])} ELSE {_index_sql(INDEX_POINTS[2])} END AS DOUBLE) AS aqi
  FROM aqi_readings WHERE pollutant_id IN (1, 2) AND value >= 0 AND NOT isnan(value)))
WHERE rn = 1
"""


def neighbours(locations: DataFrame) -> DataFrame:
    """Pairs of different locations (``one``, ``two``) of which either lies in the other's search box."""
    boxes = locations.select(F.col("id").alias("one"), bounding_box(F.col("latitude"), F.col("longitude")).alias("box"))
    inside = points_in_boxes(locations.select(F.col("id").alias("two"), "latitude", "longitude"), boxes).where("one != two")
    return inside.select(F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two")).distinct()


def episodes(readings: DataFrame, locations: DataFrame, threshold: float = UNHEALTHY) -> DataFrame:
    """Days on which neighbouring locations were polluted, joined in time and space.

    A polluted day of a location is linked to its next day if that is polluted too, and to the same day of
    its neighbours.  An episode is all that is linked, directly or through others.
    """
    polluted = F.col("pollutant_id") == 2
    days = (readings.where(polluted & (F.col("value") >= threshold) & ~F.isnan("value"))
            .groupBy("location_id", measured_day(F.col("datetime")).alias("day")).agg(F.max("value").alias("peak")))
    # The day comes first in a node's number, so an episode's least node tells its first day and location.
    days = stored(days.withColumn("node", F.unix_date("day").cast("long") * 2**32 + F.col("location_id")), "polluted")
    next_day = days.select((F.col("node") - 2**32).alias("a"), F.col("node").alias("b")).join(
        days.select(F.col("node").alias("a")), "a")
    near = (days.select(F.col("location_id").alias("one"), "day", F.col("node").alias("a")).join(neighbours(locations), "one")
            .join(days.select(F.col("location_id").alias("two"), "day", F.col("node").alias("b")), ["two", "day"]))
    found = components(next_day.select("a", "b").union(near.select("a", "b")))
    return (days.join(found, "node", "left").groupBy(F.coalesce("component", "node").alias("episode"))
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count_distinct("location_id").alias("n_locations"), F.count(F.lit(1)).alias("n_location_days"),
                 F.max("peak").alias("peak_value"))
            .select("first_day", F.expr("pmod(episode, 4294967296L)").alias("first_location_id"), "last_day",
                    "n_locations", "n_location_days", "peak_value"))


def pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """The episodes of unhealthy PM2.5 in the stored readings."""
    t = TableFolder(spark, folder)
    return episodes(t.readings, t.locations)


POLLUTION_EPISODES_SQL = """
WITH RECURSIVE d AS (
  SELECT location_id AS l, CAST(datetime - INTERVAL 1 MICROSECOND AS DATE) AS day, max(value) AS peak FROM aqi_readings
  WHERE pollutant_id = 2 AND value >= 55.5 AND NOT isnan(value) GROUP BY 1, 2),
box AS (SELECT id, latitude, longitude, round(longitude - 0.2, 4) AS x1, round(latitude - 0.2, 4) AS y1,
               round(longitude + 0.2, 4) AS x2, round(latitude + 0.2, 4) AS y2 FROM monitor_sites),
near AS (SELECT p.id AS one, b.id AS two FROM box p JOIN box b ON p.id <> b.id
         AND p.longitude BETWEEN b.x1 AND b.x2 AND p.latitude BETWEEN b.y1 AND b.y2),
link AS (
  SELECT a.l AS l1, a.day AS d1, b.l AS l2, b.day AS d2 FROM d a JOIN d b ON a.l = b.l AND abs(a.day - b.day) = 1
  UNION SELECT a.l, a.day, b.l, b.day FROM d a JOIN near ON a.l = one JOIN d b ON b.l = two AND a.day = b.day
  UNION SELECT a.l, a.day, b.l, b.day FROM d a JOIN near ON a.l = two JOIN d b ON b.l = one AND a.day = b.day),
reach AS (
  SELECT l, day, day AS fd, l AS fl FROM d
  UNION SELECT l2, d2, fd, fl FROM reach JOIN link ON l = l1 AND day = d1),
e AS (SELECT l, day, min((fd, fl)) AS first FROM reach GROUP BY 1, 2)
SELECT first[1] AS first_day, first[2] AS first_location_id, max(day) AS last_day, count(DISTINCT l) AS n_locations,
       count(*) AS n_location_days, max(peak) AS peak_value
FROM e JOIN d USING (l, day) GROUP BY first
"""
