"""Reports over the stored readings and their dimensions.

These are the example reads of the model: the enriched fact view, daily
country averages, PM2.5 against GDP, per-country counts and rankings, and
single-country reports.  Country-level reports default to the country of the
home station, the monitoring site (location 7001 by default) a user follows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from aerolens.functions.timestamps import measured_day
from aerolens.functions.numeric import rounded_mean
from aerolens.operators.enrich import (ENRICHED_COLUMNS, country_of_location, enrich_readings,
                                       readings_with_country)
from aerolens.operators.ordering import with_dense_rank
from aerolens.plans.sqltext import ENRICHED_SQL, STATION_COUNTRY_SQL, mean_sql
from aerolens.sources.tables import TableFolder

# The home monitoring station: single-country reports and the explorer default to its country.
HOME_STATION = 7001
# PM2.5: its pollutant id and its name in the pollutant catalogue.
PM25_ID = 2
PM25_NAME = "pm25"
# PM2.5 readings at or above this are left out of the GDP comparison.
PM25_GDP_CUTOFF = 300


def enriched(t) -> DataFrame:
    return enrich_readings(t.readings, t.locations, t.countries, t.pollutants)


def station_country(t, location_id: int = HOME_STATION) -> Column:
    """Scalar: the name of a station's country."""
    return country_of_location(t.locations, t.countries, location_id)


def _country(t, country) -> Column:
    if country is None:
        return station_country(t)
    return country if isinstance(country, Column) else F.lit(country)


# enriched readings -------------------------------------------------------

def enriched_view(t) -> DataFrame:
    return enriched(t).select(*ENRICHED_COLUMNS)


def enriched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored reading with its location, country and pollutant."""
    return enriched_view(TableFolder(spark, folder))


ENRICHED_READINGS_SQL = f"""
SELECT datetime, location_id, pollutant_id, value, min_val, max_val, sd, country_id,
       country_name, locality, pollutant, units, display_name
FROM ({ENRICHED_SQL})
"""


# latest timestamp --------------------------------------------------------

def latest(readings: DataFrame) -> DataFrame:
    """One row: the latest stored reading time (NULL for an empty table)."""
    return readings.agg(F.max("datetime").alias("latest"))


def latest_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table's high-water mark."""
    return latest(TableFolder(spark, folder).readings)


LATEST_TIMESTAMP_SQL = "SELECT max(datetime) AS latest FROM aqi_readings"


# daily country averages --------------------------------------------------

def average_by_country_day(t, by_units: bool = False) -> DataFrame:
    """Daily mean (2 places) per country and pollutant name, optionally units.

    Grouping by name averages one pollutant measured in two units together;
    ``by_units`` keeps them apart.  No unit conversion is made.
    """
    keys = [F.col("datetime"), F.col("country_name").alias("country"), F.col("pollutant")]
    if by_units:
        keys.append(F.col("units"))
    return enriched(t).groupBy(*keys).agg(rounded_mean(F.col("value"), 2).alias("avg_value"))


def daily_country_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Daily average per country and pollutant name: the dashboard's base table."""
    return average_by_country_day(TableFolder(spark, folder))


def daily_country_avg_by_units(spark: SparkSession, folder: str) -> DataFrame:
    """Daily average per country, pollutant name and units."""
    return average_by_country_day(TableFolder(spark, folder), by_units=True)


DAILY_COUNTRY_AVG_SQL = f"""
SELECT datetime, country_name AS country, pollutant, {mean_sql('value', 2)} AS avg_value
FROM ({ENRICHED_SQL}) GROUP BY 1, 2, 3
"""

DAILY_COUNTRY_AVG_BY_UNITS_SQL = f"""
SELECT datetime, country_name AS country, pollutant, units, {mean_sql('value', 2)} AS avg_value
FROM ({ENRICHED_SQL}) GROUP BY 1, 2, 3, 4
"""


# PM2.5 against GDP -------------------------------------------------------

def pm25_against_gdp(t, cutoff: float = PM25_GDP_CUTOFF) -> DataFrame:
    """Mean PM2.5 (by name, below ``cutoff``) per country beside GDP and region.

    Over all time; groups whose rounded mean is not positive are left out.
    """
    rows = enriched(t).where((F.col("pollutant") == PM25_NAME) & (F.col("value") < cutoff))
    return (rows.groupBy(F.col("country_name").alias("country"), "pollutant",
                         "gdp_per_capita", "region")
            .agg(rounded_mean(F.col("value"), 2).alias("avg_pm25"))
            .where(F.col("avg_pm25") > 0)
            .select("country", "pollutant", "avg_pm25", "gdp_per_capita", "region"))


def pm25_vs_gdp(spark: SparkSession, folder: str) -> DataFrame:
    """Mean PM2.5 per country over all time, beside GDP per capita and region."""
    return pm25_against_gdp(TableFolder(spark, folder))


PM25_VS_GDP_SQL = f"""
SELECT * FROM (
  SELECT country_name AS country, pollutant, {mean_sql('value', 2)} AS avg_pm25,
         gdp_per_capita, region
  FROM ({ENRICHED_SQL}) WHERE pollutant = 'pm25' AND value < 300
  GROUP BY country_name, pollutant, gdp_per_capita, region)
WHERE avg_pm25 > 0
"""


# one country over the last month -----------------------------------------

def trailing_month_by_locality(t, country=None, months: int = 1) -> DataFrame:
    """Mean (3 places), count and last time per locality and pollutant.

    Rows of one country within ``[M - months, M]``, where M is the latest
    reading time of the whole table; the month step keeps the time of day.
    """
    m = latest(t.readings).scalar()
    lo = m - F.expr(f"INTERVAL {int(months)} MONTH")
    rows = enriched(t).where((F.col("country_name") == _country(t, country))
                             & (F.col("datetime") >= lo) & (F.col("datetime") <= m))
    return (rows.groupBy("locality", "pollutant")
            .agg(rounded_mean(F.col("value"), 3).alias("avg_value"),
                 F.count(F.lit(1)).alias("n_readings"),
                 F.max("datetime").alias("last_datetime")))


def locality_trailing_avg(spark: SparkSession, folder: str) -> DataFrame:
    """The home station's country: last month's means per locality."""
    return trailing_month_by_locality(TableFolder(spark, folder))


LOCALITY_TRAILING_AVG_SQL = f"""
SELECT locality, pollutant, {mean_sql('value', 3)} AS avg_value, count(*) AS n_readings,
       max(datetime) AS last_datetime
FROM ({ENRICHED_SQL})
WHERE country_name = {STATION_COUNTRY_SQL}
  AND datetime BETWEEN (SELECT max(datetime) FROM aqi_readings) - INTERVAL 1 MONTH
                   AND (SELECT max(datetime) FROM aqi_readings)
GROUP BY locality, pollutant
"""


# per-country counts and ranking ------------------------------------------

def readings_per_country(t) -> DataFrame:
    """Stored readings (non-NULL values) per country; countries without any are absent."""
    return (readings_with_country(t.readings, t.locations, t.countries)
            .groupBy("country_id", "country_name")
            .agg(F.count("value").alias("n_readings")))


def country_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored readings per country."""
    return readings_per_country(TableFolder(spark, folder))


COUNTRY_READING_COUNTS_SQL = """
SELECT l.country_id, c.country_name, count(a.value) AS n_readings
FROM aqi_readings a JOIN monitor_sites l ON a.location_id = l.id
JOIN country_facts c ON l.country_id = c.id
GROUP BY 1, 2
"""


def pm25_ranking(t, pollutant_id: int = PM25_ID) -> DataFrame:
    """Countries by mean PM2.5 (pollutant chosen by id), dense rank 1 = highest."""
    rows = readings_with_country(t.readings.where(F.col("pollutant_id") == pollutant_id),
                                 t.locations, t.countries)
    means = (rows.groupBy("country_id", "country_name")
             .agg(rounded_mean(F.col("value"), 2).alias("avg_pm25"),
                  F.count(F.lit(1)).alias("n_readings"))
             .where(F.col("avg_pm25") > 0))
    return with_dense_rank(means, "avg_pm25", "rank", descending=True).select(
        "country_id", "country_name", "avg_pm25", "n_readings", "rank")


def country_pm25_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Countries ranked by mean PM2.5, with reading counts."""
    return pm25_ranking(TableFolder(spark, folder))


COUNTRY_PM25_RANKING_SQL = f"""
SELECT *, CAST(dense_rank() OVER (ORDER BY avg_pm25 DESC) AS INTEGER) AS rank FROM (
  SELECT l.country_id, c.country_name, {mean_sql('a.value', 2)} AS avg_pm25,
         count(*) AS n_readings
  FROM aqi_readings a JOIN monitor_sites l ON a.location_id = l.id
  JOIN country_facts c ON l.country_id = c.id
  WHERE a.pollutant_id = 2 GROUP BY 1, 2)
WHERE avg_pm25 > 0
"""


# pollutants of one country -----------------------------------------------

def pollutants_measured_in(t, country=None) -> DataFrame:
    """Pollutants with at least one registered sensor in the country.

    Chained semi joins: countries of that name, their locations, sensors at
    those locations, pollutants of those sensors.  A repeated country name
    matches all its countries.
    """
    countries = t.countries.where(F.col("country_name") == _country(t, country)).select(
        F.col("id").alias("country_id"))
    locations = t.locations.join(countries, "country_id", "left_semi").select(
        F.col("id").alias("location_id"))
    sensors = t.sensors.join(locations, "location_id", "left_semi").select(
        F.col("pollutant_id").alias("id"))
    return t.pollutants.join(sensors, "id", "left_semi").select(
        "id", "name", "display_name", "units")


def pollutants_in_country(spark: SparkSession, folder: str) -> DataFrame:
    """The pollutants some sensor measures in the home station's country."""
    return pollutants_measured_in(TableFolder(spark, folder))


POLLUTANTS_IN_COUNTRY_SQL = f"""
SELECT id, name, display_name, units FROM pollutant_params
WHERE id IN (SELECT pollutant_id FROM sensor_registry WHERE location_id IN (
  SELECT id FROM monitor_sites WHERE country_id IN (
    SELECT id FROM country_facts WHERE country_name = {STATION_COUNTRY_SQL})))
"""


# a country's latest readings ---------------------------------------------

def country_at_latest(t, country=None) -> DataFrame:
    """A country's readings at the table-wide latest time; empty if it lags."""
    m = latest(t.readings).scalar()
    return (enriched(t).where((F.col("country_name") == _country(t, country))
                              & (F.col("datetime") == m))
            .select("datetime", "location_id", "pollutant", "value"))


def latest_country_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The home station's country at the table-wide latest timestamp."""
    return country_at_latest(TableFolder(spark, folder))


LATEST_COUNTRY_READINGS_SQL = f"""
SELECT datetime, location_id, pollutant, value FROM ({ENRICHED_SQL})
WHERE country_name = {STATION_COUNTRY_SQL}
  AND datetime = (SELECT max(datetime) FROM aqi_readings)
"""


# first PM2.5 readings ----------------------------------------------------

def first_positive_pm25(t, n: int = 50, pollutant_id: int = PM25_ID) -> DataFrame:
    """The first ``n`` positive PM2.5 readings by country name, time and location.

    A top-k: each task keeps its best ``n`` before the final merge.
    """
    rows = readings_with_country(
        t.readings.where((F.col("pollutant_id") == pollutant_id) & (F.col("value") > 0)),
        t.locations, t.countries)
    return (rows.orderBy(F.col("country_name").asc_nulls_first(), "datetime", "location_id")
            .limit(n)
            .select(F.col("country_name").alias("country"), "datetime", "location_id",
                    "value", "min_val", "max_val", "sd"))


def pm25_first_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 50 positive PM2.5 readings, by country name and time."""
    return first_positive_pm25(TableFolder(spark, folder))


PM25_FIRST_READINGS_SQL = """
SELECT c.country_name AS country, a.datetime, a.location_id, a.value, a.min_val, a.max_val, a.sd
FROM aqi_readings a JOIN monitor_sites l ON a.location_id = l.id
JOIN country_facts c ON l.country_id = c.id
WHERE a.pollutant_id = 2 AND a.value > 0
ORDER BY c.country_name COLLATE "C" ASC NULLS FIRST, a.datetime, a.location_id
LIMIT 50
"""


# monthly PM2.5 trend ------------------------------------------------------

def monthly_pm25(t) -> DataFrame:
    """Mean PM2.5 (by name, 2 places) per country and calendar month, with the
    change from the country's previous month with data.

    The window runs per country over its months only, after aggregation, so
    no partition holds more than one row per month.
    """
    rows = enriched(t).where(F.col("pollutant") == PM25_NAME)
    monthly = (rows.groupBy(F.col("country_name").alias("country"),
                            F.trunc(measured_day(F.col("datetime")), "month").alias("month"))
               .agg(rounded_mean(F.col("value"), 2).alias("avg_pm25"),
                    F.count(F.lit(1)).alias("n_readings")))
    prev = F.lag("avg_pm25").over(Window.partitionBy("country").orderBy("month"))
    return (monthly.withColumn("prev_avg_pm25", prev)
            .withColumn("change", F.round(F.col("avg_pm25") - F.col("prev_avg_pm25"), 2)))


def pm25_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean PM2.5 per country and its change from the previous month."""
    return monthly_pm25(TableFolder(spark, folder))


PM25_MONTHLY_TREND_SQL = f"""
SELECT *, round(avg_pm25 - prev_avg_pm25, 2) AS change FROM (
  SELECT *, lag(avg_pm25) OVER (PARTITION BY country ORDER BY month) AS prev_avg_pm25 FROM (
    SELECT country_name AS country,
           CAST(date_trunc('month', datetime - INTERVAL 1 SECOND) AS DATE) AS month,
           {mean_sql('value', 2)} AS avg_pm25, count(*) AS n_readings
    FROM ({ENRICHED_SQL}) WHERE pollutant = 'pm25' GROUP BY 1, 2))
"""


# gaps in the stored series ------------------------------------------------

def gaps(readings: DataFrame) -> DataFrame:
    """Runs of missing days in each (location, pollutant) series.

    Between two consecutive stored readings whose dates are more than a day
    apart, the dates strictly between them are missing.  ``lead`` runs per
    series; a series holds one row per day, so its window partition is
    bounded by the calendar.
    """
    w = Window.partitionBy("location_id", "pollutant_id").orderBy("datetime")
    days = readings.select("location_id", "pollutant_id", "datetime",
                           measured_day(F.col("datetime")).alias("day"))
    nxt = days.withColumn("next_day", F.lead("day").over(w))
    return (nxt.where(F.datediff("next_day", "day") > 1)
            .select("location_id", "pollutant_id",
                    F.date_add("day", 1).alias("gap_from"),
                    F.date_sub("next_day", 1).alias("gap_to"),
                    (F.datediff("next_day", "day") - 1).alias("days_missing")))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing days in every stored location and pollutant series."""
    return gaps(TableFolder(spark, folder).readings)


READING_GAPS_SQL = """
SELECT location_id, pollutant_id, day + 1 AS gap_from, next_day - 1 AS gap_to,
       CAST(next_day - day - 1 AS INTEGER) AS days_missing FROM (
  SELECT location_id, pollutant_id, CAST(datetime - INTERVAL 1 SECOND AS DATE) AS day,
         lead(CAST(datetime - INTERVAL 1 SECOND AS DATE)) OVER (PARTITION BY location_id, pollutant_id
                                            ORDER BY datetime) AS next_day
  FROM aqi_readings)
WHERE next_day - day > 1
"""


# implausible values ------------------------------------------------------

# Readings before a value that form its baseline, the fewest that count, and
# how many standard deviations from their mean make a value an outlier.
OUTLIER_BASELINE = 30
OUTLIER_MIN_BASELINE = 7
OUTLIER_SIGMAS = 4.0


def outliers(readings: DataFrame, baseline: int = OUTLIER_BASELINE,
             min_baseline: int = OUTLIER_MIN_BASELINE,
             sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Stored readings far outside their own series' recent range.

    Per (location, pollutant) series, the baseline is the ``baseline``
    readings before each one; a reading with at least ``min_baseline`` of
    them whose value lies more than ``sigmas`` sample standard deviations from
    their mean is flagged.  The frame is bounded, so each row looks back at a
    fixed number of rows whatever the series length.
    """
    w = (Window.partitionBy("location_id", "pollutant_id").orderBy("datetime")
         .rowsBetween(-baseline, -1))
    scored = readings.select(
        "location_id", "pollutant_id", "datetime", "value",
        F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_samp("value").over(w).alias("baseline_sd"),
        F.count("value").over(w).alias("baseline_n"))
    z = (F.col("value") - F.col("baseline_mean")) / F.col("baseline_sd")
    return (scored.where((F.col("baseline_n") >= min_baseline) & (F.col("baseline_sd") > 0))
            .withColumn("z_score", z)
            .where(F.abs(F.col("z_score")) > sigmas))


def reading_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings more than four standard deviations from the previous
    thirty readings of their series."""
    return outliers(TableFolder(spark, folder).readings)


READING_OUTLIERS_SQL = """
SELECT *, (value - baseline_mean) / baseline_sd AS z_score FROM (
  SELECT location_id, pollutant_id, datetime, value,
         avg(value) OVER w AS baseline_mean, stddev_samp(value) OVER w AS baseline_sd,
         count(value) OVER w AS baseline_n
  FROM aqi_readings
  WINDOW w AS (PARTITION BY location_id, pollutant_id ORDER BY datetime
               ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
WHERE baseline_n >= 7 AND baseline_sd > 0 AND abs((value - baseline_mean) / baseline_sd) > 4.0
"""


# date steps ----------------------------------------------------------------

def date_steps(readings: DataFrame) -> DataFrame:
    """The date arithmetic the jobs use, applied to the latest reading time.

    One row: the latest time, one day before it, a week before and after it,
    one calendar month before it (time of day kept, clamped to month end) and
    its date.  NULLs for an empty table.
    """
    m = F.max("datetime")
    return readings.agg(
        m.alias("latest"),
        (m - F.expr("INTERVAL 1 DAY")).alias("day_before"),
        (m - F.expr("INTERVAL 7 DAYS")).alias("week_before"),
        (m + F.expr("INTERVAL 7 DAYS")).alias("week_after"),
        (m - F.expr("INTERVAL 1 MONTH")).alias("month_before"),
        F.to_date(m).alias("latest_date"))


def date_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """The day, week and month steps from the fact table's latest reading."""
    return date_steps(TableFolder(spark, folder).readings)


DATE_ARITHMETIC_SQL = """
SELECT max(datetime) AS latest, max(datetime) - INTERVAL 1 DAY AS day_before,
       max(datetime) - INTERVAL 7 DAYS AS week_before,
       max(datetime) + INTERVAL 7 DAYS AS week_after,
       max(datetime) - INTERVAL 1 MONTH AS month_before,
       CAST(max(datetime) AS DATE) AS latest_date
FROM aqi_readings
"""


# stored-table scans ------------------------------------------------------

def readings_between(readings: DataFrame, lo: str, hi: str) -> DataFrame:
    """Readings with ``lo <= datetime <= hi``, both inclusive, unchanged."""
    return readings.where(F.col("datetime").between(F.lit(lo).cast("timestamp_ntz"),
                                                    F.lit(hi).cast("timestamp_ntz")))


def date_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings of March 2024 (1 March 00:00 to 31 March 00:00)."""
    return readings_between(TableFolder(spark, folder).readings,
                            "2024-03-01 00:00:00", "2024-03-31 00:00:00")


DATE_RANGE_FILTER_SQL = """
SELECT * FROM aqi_readings
WHERE datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'
"""


def readings_of_pollutant(spark: SparkSession, readings: DataFrame,
                          pollutant_id: int) -> DataFrame:
    """A parameterised SQL query over the stored facts, with declared types."""
    view = f"aqi_scan_{uuid.uuid4().hex[:12]}"
    readings.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} WHERE pollutant_id = :pollutant",
                     args={"pollutant": pollutant_id})


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stored PM2.5 facts (pollutant id 2) through a parameterised query."""
    return readings_of_pollutant(spark, TableFolder(spark, folder).readings, PM25_ID)


TABLE_SCAN_SQL = "SELECT * FROM aqi_readings WHERE pollutant_id = 2"
