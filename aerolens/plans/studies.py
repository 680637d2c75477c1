"""Studies beyond the dashboard: daily profiles, PM2.5 against wealth, missing days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from aerolens.functions.geo import bounding_box
from aerolens.functions.timestamps import measured_day
from aerolens.operators.readings import valid_readings
from aerolens.operators.spatial import points_in_boxes
from aerolens.plans.analytics import PM25_VS_GDP_SQL, pm25_against_gdp
from aerolens.sources.tables import TableFolder


# hours of the day --------------------------------------------------------

def hourly_profile(t) -> DataFrame:
    """Mean of the raw samples per country, pollutant and hour of the day.

    A re-sent copy counts once.  Both aggregations combine within each task
    first, so a station with very many samples is reduced before the shuffle.
    """
    samples = (valid_readings(t.raw_samples)
               .select("sensor_id", "location_id", "pollutant_id", "ts", "value").distinct())
    sites = t.locations.select(F.col("id").alias("location_id"), "country_id")
    countries = t.countries.select(F.col("id").alias("country_id"), "country_name")
    return (samples.join(sites, "location_id").join(countries, "country_id")
            .groupBy("country_id", "pollutant_id", F.hour("ts").alias("hour"), "country_name")
            .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n_samples")))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How each pollutant varies over the hours of the day in each country."""
    return hourly_profile(TableFolder(spark, folder))


HOUR_OF_DAY_PROFILE_SQL = """
SELECT l.country_id, s.pollutant_id, CAST(hour(s.ts) AS INTEGER) AS hour, c.country_name,
       avg(s.value) AS mean_value, count(*) AS n_samples
FROM (SELECT DISTINCT sensor_id, location_id, pollutant_id, ts, value FROM raw_samples
      WHERE value >= 0 AND NOT isnan(value)) s
JOIN monitor_sites l ON s.location_id = l.id JOIN country_facts c ON l.country_id = c.id
GROUP BY 1, 2, 3, 4
"""


# PM2.5 against GDP -------------------------------------------------------

def _shared_rank(value: str, *group: str) -> Column:
    """Rank within a group; tied values share the average of their ranks."""
    ties = F.count(F.lit(1)).over(Window.partitionBy(*group, value))
    return F.rank().over(Window.partitionBy(*group).orderBy(value)) + (ties - 1) / 2


def rank_correlation(points: DataFrame, x: str, y: str, *group: str) -> DataFrame:
    """Spearman's rank correlation of ``x`` and ``y`` per group, or over all rows."""
    ranked = points.withColumns({"__x": _shared_rank(x, *group), "__y": _shared_rank(y, *group)})
    spread = F.stddev_pop("__x") * F.stddev_pop("__y")
    return ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_countries"),
        (F.covar_pop("__x", "__y") / F.nullif(spread, F.lit(0.0))).alias("rank_correlation"))


def pm25_gdp_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether PM2.5 falls as GDP per capita rises: worldwide (no region) and by region.

    There is one point per country, so ranking them all in one task is bounded.
    """
    points = (pm25_against_gdp(TableFolder(spark, folder))
              .where(F.col("gdp_per_capita").isNotNull() & ~F.isnan("gdp_per_capita")))
    world = rank_correlation(points, "avg_pm25", "gdp_per_capita").select(
        F.lit(None).cast("string").alias("region"), "n_countries", "rank_correlation")
    return world.unionByName(rank_correlation(points.where("region is not null"), "avg_pm25",
                                              "gdp_per_capita", "region"))


def _correlation_sql(region: str, where: str, group: str, by: str) -> str:
    rank = ("rank() OVER ({by} ORDER BY {v}) + (count(*) OVER (PARTITION BY {keys}{v}) - 1) / 2.0")
    keys = "region, " if by else ""
    x, y = (rank.format(by=by, v=v, keys=keys) for v in ("avg_pm25", "gdp_per_capita"))
    return f"""
SELECT {region} AS region, count(*) AS n_countries,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
            THEN covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) END AS rank_correlation
FROM (SELECT region, {x} AS x, {y} AS y FROM ({PM25_VS_GDP_SQL})
      WHERE gdp_per_capita IS NOT NULL AND NOT isnan(gdp_per_capita) {where}) {group}
"""


PM25_GDP_CORRELATION_SQL = (
    _correlation_sql("CAST(NULL AS VARCHAR)", "", "", "") + "UNION ALL"
    + _correlation_sql("region", "AND region IS NOT NULL", "GROUP BY region", "PARTITION BY region"))


# missing days ------------------------------------------------------------

def neighbours(sites: DataFrame) -> DataFrame:
    """Pairs of a location and another one inside its search box."""
    boxes = sites.select(F.col("id").alias("location_id"),
                         bounding_box(F.col("latitude"), F.col("longitude")).alias("box"))
    points = sites.select(F.col("id").alias("neighbour_id"), "latitude", "longitude")
    return (points_in_boxes(points, boxes).where("neighbour_id != location_id")
            .select("location_id", "neighbour_id"))


def missing_day_estimates(facts: DataFrame, sites: DataFrame) -> DataFrame:
    """Each series' days without a reading, estimated from neighbouring locations.

    Only measured values enter an estimate, never other estimates.
    """
    daily = (facts.where(~F.isnan("value"))
             .groupBy("location_id", "pollutant_id", measured_day(F.col("datetime")).alias("day"))
             .agg(F.avg("value").alias("value")))
    following = F.lead("day").over(Window.partitionBy("location_id", "pollutant_id").orderBy("day"))
    missing = (daily.withColumn("next", following).where(F.datediff("next", "day") > 1)
               .select("location_id", "pollutant_id",
                       F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day")))
    near = daily.withColumnRenamed("location_id", "neighbour_id")
    return (missing.join(neighbours(sites), "location_id", "left")
            .join(near, ["neighbour_id", "pollutant_id", "day"], "left")
            .groupBy("location_id", "pollutant_id", "day")
            .agg(F.avg("value").alias("estimate"), F.count("value").alias("n_neighbours")))


def estimate_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates for the days missing from each location's pollutant series."""
    t = TableFolder(spark, folder)
    return missing_day_estimates(t.readings, t.locations)


ESTIMATE_MISSING_DAYS_SQL = """
WITH d AS (SELECT location_id, pollutant_id, CAST(datetime - INTERVAL 1 MICROSECOND AS DATE) AS day,
                  avg(value) AS value FROM aqi_readings WHERE NOT isnan(value) GROUP BY 1, 2, 3),
r AS (SELECT location_id, pollutant_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day
      FROM d GROUP BY 1, 2),
m AS (SELECT location_id, pollutant_id, CAST(day AS DATE) AS day FROM r
      EXCEPT SELECT location_id, pollutant_id, day FROM d),
n AS (SELECT a.id AS location_id, b.id AS neighbour_id FROM monitor_sites a JOIN monitor_sites b
      ON a.id != b.id
     AND b.longitude BETWEEN round(a.longitude - 0.2, 4) AND round(a.longitude + 0.2, 4)
     AND b.latitude BETWEEN round(a.latitude - 0.2, 4) AND round(a.latitude + 0.2, 4))
SELECT m.location_id, m.pollutant_id, m.day, avg(d.value) AS estimate, count(d.value) AS n_neighbours
FROM m LEFT JOIN n ON n.location_id = m.location_id
LEFT JOIN d ON d.location_id = n.neighbour_id AND d.pollutant_id = m.pollutant_id AND d.day = m.day
GROUP BY 1, 2, 3
"""
