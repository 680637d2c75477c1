"""The dashboard's data: daily country averages reshaped for its panels.

One base table (daily averages per country and pollutant name) feeds every
panel.  It is one shuffle over the facts; everything after works on that
aggregate, whose size is countries x pollutants x days.  Only the pivot's
column names (the pollutant catalogue's names) reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from aerolens.functions import bands
from aerolens.functions.timestamps import measured_day
from aerolens.operators.ordering import with_position
from aerolens.operators.staging import stored
from aerolens.plans.analytics import (PM25_NAME, average_by_country_day, enriched,
                                      pm25_against_gdp, station_country)
from aerolens.plans.sqltext import ENRICHED_SQL, STATION_COUNTRY_SQL, mean_sql
from aerolens.sources.tables import Narrowed, TableFolder

DAILY_KEY = ["datetime", "country", "pollutant"]
# Fewer countries than this at the latest time widens the snapshot to a day.
SNAPSHOT_MIN_COUNTRIES = 6
# Countries shown on each side of the snapshot's extremes.
EXTREMES_PER_SIDE = 3
# The explorer chart's headroom above the series peak.
PEAK_HEADROOM = 1.15
# Days added on each side of a date range that is a single instant.
SINGLE_INSTANT_PADDING_DAYS = 7


# cleaning ----------------------------------------------------------------

def drop_negatives(daily: DataFrame) -> DataFrame:
    """Blanks negative averages and drops rows with a missing key."""
    return (daily.dropna(subset=DAILY_KEY)
            .withColumn("avg_value", F.when(F.col("avg_value") < 0, F.lit(None).cast("double"))
                        .otherwise(F.col("avg_value")))
            .select(*DAILY_KEY, "avg_value"))


def clean_daily(t) -> DataFrame:
    return drop_negatives(average_by_country_day(t))


def drop_negative_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Daily country averages, negatives blanked, incomplete keys dropped."""
    return clean_daily(TableFolder(spark, folder))


CLEAN_DAILY_SQL = f"""
SELECT datetime, country_name AS country, pollutant,
       CASE WHEN {mean_sql('value', 2)} >= 0 THEN {mean_sql('value', 2)} END AS avg_value
FROM ({ENRICHED_SQL})
WHERE datetime IS NOT NULL AND country_name IS NOT NULL AND pollutant IS NOT NULL
GROUP BY 1, 2, 3
"""
DROP_NEGATIVE_AVERAGES_SQL = CLEAN_DAILY_SQL


def collapse(daily: DataFrame) -> DataFrame:
    """One row per (datetime, country, pollutant): the mean of its values."""
    return daily.groupBy(*DAILY_KEY).agg(F.avg("avg_value").alias("avg_value"))


def collapse_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated daily rows averaged into one (a no-op on clean input)."""
    return collapse(clean_daily(TableFolder(spark, folder)))


COLLAPSE_DUPLICATES_SQL = f"""
SELECT datetime, country, pollutant, avg(avg_value) AS avg_value FROM ({CLEAN_DAILY_SQL})
GROUP BY 1, 2, 3
"""


# wide table --------------------------------------------------------------

def pollutant_names(pollutants: DataFrame) -> list[str]:
    """Sorted distinct pollutant names of the catalogue (a small dimension)."""
    rows = pollutants.where(F.col("name").isNotNull()).select("name").distinct().collect()
    return sorted(r["name"] for r in rows)


def value_column(name: str) -> Column:
    """A pollutant's column; names may hold dots, as in 'pm2.5', or quotes."""
    return F.col("`" + name.replace("`", "``") + "`")


def pivot_daily(daily: DataFrame, names: list[str]) -> DataFrame:
    """One row per (datetime, country), one column per pollutant name."""
    return (daily.groupBy("datetime", "country").pivot("pollutant", names)
            .agg(F.avg("avg_value")).select("datetime", "country", *map(value_column, names)))


def wide_daily(t) -> tuple[DataFrame, list[str]]:
    names = pollutant_names(t.pollutants)
    return pivot_daily(clean_daily(t), names), names


def pollutant_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """The wide daily table: a column per pollutant name, NULL where absent."""
    return wide_daily(TableFolder(spark, folder))[0]


def pivot_sql(names: list[str]) -> str:
    cols = ", ".join(f"max(CASE WHEN pollutant = '{n}' THEN avg_value END) AS \"{n}\""
                     for n in names)
    return f"SELECT datetime, country, {cols} FROM ({CLEAN_DAILY_SQL}) GROUP BY 1, 2"


# The catalogue's pollutant names, sorted: the wide table's value columns.
PIVOT_COLUMNS = ["co", "no2", "o3", "pm1", "pm10", "pm25", "relativehumidity", "so2",
                 "temperature"]
POLLUTANT_PIVOT_SQL = pivot_sql(PIVOT_COLUMNS)


# country picker and explorer ---------------------------------------------

def countries_listed(daily: DataFrame) -> DataFrame:
    """Distinct countries with data and their 1-based code-point order."""
    names = daily.where(F.col("country").isNotNull()).select("country").distinct()
    return with_position(names, ["country"], "position")


def country_list(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted list of countries with data, for the country picker."""
    return countries_listed(clean_daily(TableFolder(spark, folder)))


COUNTRY_LIST_SQL = f"""
SELECT country, CAST(row_number() OVER (ORDER BY country COLLATE "C") AS INTEGER) AS position
FROM (SELECT DISTINCT country FROM ({CLEAN_DAILY_SQL}) WHERE country IS NOT NULL)
"""


def default_selection(t) -> DataFrame:
    """The explorer's default countries: the home station's country and
    the named country with the lowest id."""
    station = t.countries.where(F.col("country_name") == station_country(t)).select(
        F.col("country_name").alias("country"))
    lowest_id = t.countries.where(F.col("country_name").isNotNull()).select(F.min("id")).scalar()
    lowest = t.countries.where(F.col("id") == lowest_id).select(
        F.col("country_name").alias("country"))
    return station.unionByName(lowest).distinct()


def select_rows(wide: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of the chosen countries (a semi join to the small chosen set)."""
    return wide.join(chosen.select("country"), "country", "left_semi").select(*wide.columns)


def selected_wide(t) -> tuple[DataFrame, list[str]]:
    chosen = default_selection(t).withColumnRenamed("country", "country_name")
    # Only the chosen countries' readings are averaged.
    few = Narrowed(t, countries=t.countries.join(chosen, "country_name", "left_semi")
                   .select(t.countries.columns))
    return wide_daily(few)


def select_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The wide daily rows of the default explorer countries."""
    return selected_wide(TableFolder(spark, folder))[0]


SELECTED_COUNTRIES_SQL = f"""
SELECT {STATION_COUNTRY_SQL} AS country
UNION SELECT country_name FROM country_facts
      WHERE id = (SELECT min(id) FROM country_facts WHERE country_name IS NOT NULL)
"""
SELECT_COUNTRIES_SQL = f"""
SELECT * FROM ({POLLUTANT_PIVOT_SQL}) WHERE country IN ({SELECTED_COUNTRIES_SQL})
"""


def pollutants_with_values(wide: DataFrame, names: list[str]) -> DataFrame:
    """The value columns holding at least one non-NULL value, one row each."""
    counts = wide.agg(*[F.count(value_column(n)).alias(n) for n in names])
    pairs = F.array(*[F.struct(F.lit(n).alias("pollutant"), value_column(n).alias("n")) for n in names])
    return (counts.select(F.explode(pairs).alias("p"))
            .where(F.col("p.n") > 0).select("p.pollutant"))


def drop_empty_pollutants(spark: SparkSession, folder: str) -> DataFrame:
    """The pollutants on offer for the default explorer countries."""
    wide, names = selected_wide(TableFolder(spark, folder))
    return pollutants_with_values(wide, names)


DROP_EMPTY_POLLUTANTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS pollutant FROM ({SELECT_COUNTRIES_SQL}) HAVING count(\"{n}\") > 0"
    for n in PIVOT_COLUMNS)


def ordered_series(wide: DataFrame) -> DataFrame:
    """The explorer table with its 1-based order by country, then time."""
    return with_position(wide, ["country", "datetime"], "row_number")


def country_series(spark: SparkSession, folder: str) -> DataFrame:
    """The default explorer countries' wide rows, ordered by country and time."""
    return ordered_series(selected_wide(TableFolder(spark, folder))[0])


COUNTRY_SERIES_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY country COLLATE "C", datetime) AS INTEGER)
          AS row_number
FROM ({SELECT_COUNTRIES_SQL})
"""


def rows_of_countries_with(wide: DataFrame, pollutant: str) -> DataFrame:
    """All rows of the countries with at least one value of ``pollutant``.

    The qualifying countries are aggregated first (one row per country) and
    semi-joined back, so no country's rows are gathered in one place.
    """
    qualifying = (wide.groupBy("country").agg(F.count(value_column(pollutant)).alias("__n"))
                  .where(F.col("__n") > 0).select("country"))
    return (wide.join(qualifying, "country", "left_semi")
            .select("datetime", "country", value_column(pollutant).alias("value")))


def pm25_rows(t) -> DataFrame:
    value = F.avg(F.when(F.col("pollutant") == PM25_NAME, F.col("avg_value")))
    series = clean_daily(t).groupBy("datetime", "country").agg(value.alias(PM25_NAME))
    return rows_of_countries_with(series, PM25_NAME)


def countries_with_pollutant(spark: SparkSession, folder: str) -> DataFrame:
    """Every wide row of the countries with some PM2.5 value."""
    return pm25_rows(TableFolder(spark, folder))


COUNTRIES_WITH_POLLUTANT_SQL = f"""
SELECT datetime, country, pm25 AS value FROM ({POLLUTANT_PIVOT_SQL})
WHERE country IN (SELECT country FROM ({POLLUTANT_PIVOT_SQL}) GROUP BY country
                  HAVING count(pm25) > 0)
"""


def date_bounds(rows: DataFrame, padding_days: int = SINGLE_INSTANT_PADDING_DAYS) -> DataFrame:
    """``(lo, hi)`` of the rows' times; a single instant is widened each way."""
    pad = F.expr(f"INTERVAL {int(padding_days)} DAYS")
    b = rows.agg(F.min("datetime").alias("lo"), F.max("datetime").alias("hi"))
    same = F.col("lo") == F.col("hi")
    return b.select(F.when(same, F.col("lo") - pad).otherwise(F.col("lo")).alias("lo"),
                    F.when(same, F.col("hi") + pad).otherwise(F.col("hi")).alias("hi"))


def series_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The explorer chart's starting date range for PM2.5."""
    return date_bounds(pm25_rows(TableFolder(spark, folder)))


SERIES_DATE_BOUNDS_SQL = f"""
SELECT CASE WHEN lo = hi THEN lo - INTERVAL 7 DAYS ELSE lo END AS lo,
       CASE WHEN lo = hi THEN hi + INTERVAL 7 DAYS ELSE hi END AS hi
FROM (SELECT min(datetime) AS lo, max(datetime) AS hi FROM ({COUNTRIES_WITH_POLLUTANT_SQL}))
"""


def peak_between(rows: DataFrame, lo: str, hi: str, headroom: float = PEAK_HEADROOM) -> DataFrame:
    """One row: ``headroom`` times the largest value within ``[lo, hi]``."""
    inside = rows.where(F.col("datetime").between(F.lit(lo).cast("timestamp_ntz"),
                                                  F.lit(hi).cast("timestamp_ntz")))
    return inside.agg((F.max("value") * headroom).alias("peak"))


def series_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Upper edge of the PM2.5 explorer chart for March 2024."""
    return peak_between(pm25_rows(TableFolder(spark, folder)),
                        "2024-03-01 00:00:00", "2024-03-31 00:00:00")


SERIES_PEAK_SQL = f"""
SELECT max(value) * 1.15 AS peak FROM ({COUNTRIES_WITH_POLLUTANT_SQL})
WHERE datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'
"""


# latest snapshot ---------------------------------------------------------

def latest_snapshot(daily: DataFrame, pollutant: str = PM25_NAME,
                    min_countries: int = SNAPSHOT_MIN_COUNTRIES) -> DataFrame:
    """A pollutant's non-NULL averages at the latest time of any pollutant.

    With fewer than ``min_countries`` rows at that time, the last day
    (``[M - 1 day, M]``) is used instead, so a country may appear twice.
    Both the latest time and the count are scalar subqueries.
    """
    m = daily.select(F.max("datetime")).scalar()
    candidates = daily.where((F.col("pollutant") == pollutant) & F.col("avg_value").isNotNull())
    n_at_m = candidates.where(F.col("datetime") == m).select(F.count(F.lit(1))).scalar()
    lo = F.when(n_at_m >= min_countries, m).otherwise(m - F.expr("INTERVAL 1 DAY"))
    return (candidates.where((F.col("datetime") >= lo) & (F.col("datetime") <= m))
            .select("datetime", "country", "avg_value"))


def named_readings(t) -> DataFrame:
    """Stored readings that reach the dashboard: country and pollutant have names."""
    return enriched(t).where("datetime is not null and country_name is not null and pollutant is not null")


def last_day(t) -> Narrowed:
    """The tables with only the readings of the day up to the dashboard's latest time.

    No snapshot reaches further back, so older readings are not averaged for it.
    """
    latest = named_readings(t).select(F.max("datetime")).scalar()
    return Narrowed(t, readings=t.readings.where(F.col("datetime") >= latest - F.expr("INTERVAL 1 DAY")))


def latest_pm25(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 by country at the latest timestamp, or over the last day."""
    return latest_snapshot(clean_daily(last_day(TableFolder(spark, folder))))


LATEST_PM25_SQL = f"""
WITH d AS ({CLEAN_DAILY_SQL}),
     c AS (SELECT * FROM d WHERE pollutant = 'pm25' AND avg_value IS NOT NULL),
     m AS (SELECT max(datetime) AS m FROM d),
     n AS (SELECT count(*) AS n FROM c, m WHERE c.datetime = m.m)
SELECT datetime, country, avg_value FROM c, m, n
WHERE c.datetime <= m.m
  AND c.datetime >= CASE WHEN n.n >= 6 THEN m.m ELSE m.m - INTERVAL 1 DAY END
"""


def extremes(snapshot: DataFrame, k: int = EXTREMES_PER_SIDE) -> DataFrame:
    """The ``k`` lowest and ``k`` highest snapshot rows, both sides ascending.

    Each side is a top-k; positions are numbered within the at most ``k``
    rows of a side.  With fewer than ``2k`` rows the sides overlap.
    """
    asc = [F.col("avg_value").asc(), F.col("country").asc(), F.col("datetime").asc()]
    desc = [F.col("avg_value").desc(), F.col("country").desc(), F.col("datetime").desc()]
    low = snapshot.orderBy(*asc).limit(k).withColumn("side", F.lit("lowest"))
    high = snapshot.orderBy(*desc).limit(k).withColumn("side", F.lit("highest"))
    w = Window.partitionBy("side").orderBy(*asc)
    return (low.unionByName(high)
            .withColumn("position", F.row_number().over(w))
            .select("side", "position", "country", "datetime",
                    F.round("avg_value", 2).alias("value")))


def pm25_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The three cleanest and three most polluted entries of the snapshot."""
    return extremes(latest_snapshot(clean_daily(last_day(TableFolder(spark, folder)))))


PM25_EXTREMES_SQL = f"""
WITH s AS ({LATEST_PM25_SQL}),
     r AS (SELECT *, row_number() OVER (ORDER BY avg_value, country COLLATE "C", datetime) AS a,
                  row_number() OVER (ORDER BY avg_value DESC, country COLLATE "C" DESC,
                                     datetime DESC) AS d FROM s)
SELECT 'lowest' AS side, CAST(a AS INTEGER) AS position, country, datetime,
       round(avg_value, 2) AS value FROM r WHERE a <= 3
UNION ALL
SELECT 'highest', CAST(row_number() OVER (ORDER BY avg_value, country COLLATE "C", datetime)
                       AS INTEGER), country, datetime, round(avg_value, 2)
FROM r WHERE d <= 3
"""


def report_date_of(rows: DataFrame) -> DataFrame:
    """One row: the latest time written as the dashboard prints dates."""
    return rows.agg(bands.report_date(F.max("datetime")).alias("report_date"))


def format_report_date(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot's date, e.g. 'Sunday, December 01, 2024'."""
    return report_date_of(named_readings(TableFolder(spark, folder)))


FORMAT_REPORT_DATE_SQL = f"""
SELECT strftime(max(datetime), '%A, %B %d, %Y') AS report_date FROM ({CLEAN_DAILY_SQL})
"""


def severity_of(daily: DataFrame, pollutant: str = PM25_NAME) -> DataFrame:
    """Each daily average of a pollutant with its health band."""
    return (daily.where(F.col("pollutant") == pollutant)
            .select("datetime", "country", "avg_value",
                    bands.pm25_severity(F.col("avg_value")).alias("severity")))


def pm25_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily PM2.5 country averages with their health band."""
    return severity_of(clean_daily(TableFolder(spark, folder)))


PM25_SEVERITY_SQL = f"""
SELECT datetime, country, avg_value,
  CASE WHEN avg_value >= 0 AND avg_value < 12 THEN 'Good'
       WHEN avg_value >= 12 AND avg_value < 35.5 THEN 'Moderate'
       WHEN avg_value >= 35.5 AND avg_value < 55.5 THEN 'Unhealthy for Sensitive Groups'
       WHEN avg_value >= 55.5 AND avg_value < 150.5 THEN 'Unhealthy'
       WHEN avg_value >= 150.5 AND avg_value < 250.5 THEN 'Very Unhealthy'
       WHEN avg_value >= 250.5 AND avg_value <= 500 THEN 'Hazardous' END AS severity
FROM ({CLEAN_DAILY_SQL}) WHERE pollutant = 'pm25'
"""


def exceedance_days(daily: DataFrame, threshold: float = 35.5,
                    pollutant: str = PM25_NAME) -> DataFrame:
    """Per country and calendar month: days with a daily average of the
    pollutant at or above ``threshold`` (35.5 µg/m³ opens the PM2.5 band
    'Unhealthy for Sensitive Groups'), out of the days with a value."""
    rows = daily.where((F.col("pollutant") == pollutant) & F.col("avg_value").isNotNull())
    # A day may have several period ends; its highest average counts.
    days = (rows.groupBy("country", measured_day(F.col("datetime")).alias("day"))
            .agg(F.max("avg_value").alias("avg_value")))
    return (days.groupBy("country", F.trunc("day", "month").alias("month"))
            .agg(F.count_if(F.col("avg_value") >= threshold).alias("days_exceeding"),
                 F.count(F.lit(1)).alias("days_with_data"),
                 F.max("avg_value").alias("worst_day_value")))


def pm25_exceedance_days(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count of days each country's PM2.5 average is unhealthy for
    sensitive groups or worse."""
    return exceedance_days(clean_daily(TableFolder(spark, folder)))


PM25_EXCEEDANCE_DAYS_SQL = f"""
SELECT country, CAST(date_trunc('month', day) AS DATE) AS month,
       count(*) FILTER (WHERE worst >= 35.5) AS days_exceeding,
       count(*) AS days_with_data, max(worst) AS worst_day_value
FROM (SELECT country, CAST(datetime - INTERVAL 1 SECOND AS DATE) AS day, max(avg_value) AS worst
      FROM ({CLEAN_DAILY_SQL}) WHERE pollutant = 'pm25' AND avg_value IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2
"""


def capped(daily: DataFrame, ceilings: dict | None = None) -> DataFrame:
    """Daily averages capped at per-pollutant ceilings (opt-in)."""
    return daily.select(*DAILY_KEY[:3], bands.cap_value(F.col("pollutant"), F.col("avg_value"),
                                                        ceilings).alias("avg_value"))


def cap_values(spark: SparkSession, folder: str) -> DataFrame:
    """Daily averages with the dashboard's ceilings applied."""
    return capped(clean_daily(TableFolder(spark, folder)))


CAP_VALUES_SQL = f"""
SELECT datetime, country, pollutant,
  CASE WHEN pollutant IN ('pm25', 'pm10') AND avg_value > 500 THEN 500
       WHEN pollutant = 'o3' AND avg_value > 400 THEN 400
       WHEN pollutant = 'co' AND avg_value > 20000 THEN 20000
       WHEN pollutant = 'no2' AND avg_value > 250 THEN 250
       WHEN pollutant = 'so2' AND avg_value > 300 THEN 300
       ELSE avg_value END AS avg_value
FROM ({CLEAN_DAILY_SQL})
"""


def labels(pollutants: DataFrame) -> DataFrame:
    """Chart label per pollutant name from its lowest-id row: 'name (units)'."""
    best = (pollutants.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.min_by(F.struct("id", "display_name", "units"), F.col("id")).alias("p")))
    return best.select("name", F.col("p.id").alias("id"),
                       F.concat(F.col("p.display_name"), F.lit(" ("), F.col("p.units"),
                                F.lit(")")).alias("label"))


def pollutant_label(spark: SparkSession, folder: str) -> DataFrame:
    """Chart label per pollutant name, as 'display name (units)'."""
    return labels(TableFolder(spark, folder).pollutants)


POLLUTANT_LABEL_SQL = """
SELECT name, id, display_name || ' (' || units || ')' AS label FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY id) AS rn
  FROM pollutant_params WHERE name IS NOT NULL) WHERE rn = 1
"""


# one refresh -------------------------------------------------------------

def refresh(t) -> dict[str, DataFrame]:
    """All panels of one refresh, sharing one base table, which is written once."""
    base = stored(clean_daily(t), "daily-averages")
    names = pollutant_names(t.pollutants)
    wide = pivot_daily(collapse(base), names)
    snapshot = latest_snapshot(base)
    return {
        "daily": base,
        "wide": wide,
        "snapshot": snapshot,
        "extremes": extremes(snapshot),
        "report_date": report_date_of(base),
        "pm25_vs_gdp": pm25_against_gdp(t),
    }


def refresh_panels(t) -> DataFrame:
    """One refresh as one long table: ``(panel, country, datetime, label, value)``.

    ``label`` is the panel's text field (side and position, report date or
    region) and ``value`` its number.
    """
    p = refresh(t)
    date_text = p["report_date"].select("report_date")
    snapshot = p["snapshot"].select(
        F.lit("snapshot").alias("panel"), "country", "datetime",
        F.lit(None).cast("string").alias("label"), F.col("avg_value").alias("value"))
    ext = p["extremes"].select(
        F.lit("extremes").alias("panel"), "country", "datetime",
        F.concat_ws(":", "side", F.col("position").cast("string")).alias("label"), "value")
    gdp = p["pm25_vs_gdp"].select(
        F.lit("pm25_vs_gdp").alias("panel"), "country",
        F.lit(None).cast("timestamp_ntz").alias("datetime"),
        F.col("region").alias("label"), F.col("avg_pm25").alias("value"))
    title = date_text.select(
        F.lit("report_date").alias("panel"), F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("timestamp_ntz").alias("datetime"),
        F.col("report_date").alias("label"), F.lit(None).cast("double").alias("value"))
    daily = p["daily"].select(F.lit("daily").alias("panel"), "country", "datetime",
                              F.col("pollutant").alias("label"), F.col("avg_value").alias("value"))
    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("label"), value_column(n).alias("value"))
                                for n in p["wide"].columns[2:]])).alias("cell")
    wide = (p["wide"].select(F.lit("wide").alias("panel"), "country", "datetime", cells)
            .select("panel", "country", "datetime", "cell.label", "cell.value"))
    coverage = (p["wide"].groupBy("country")
                .agg(F.count_distinct(measured_day(F.col("datetime"))).cast("double").alias("value"),
                     F.max("datetime").alias("datetime"))
                .select(F.lit("days_with_data").alias("panel"), "country", "datetime",
                        F.lit(None).cast("string").alias("label"), "value"))
    return (snapshot.unionByName(ext).unionByName(gdp).unionByName(title)
            .unionByName(coverage).unionByName(daily).unionByName(wide))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One dashboard refresh: daily averages, the wide table cell by cell, snapshot,
    extremes, report date, GDP table and days with data per country, computed from one shared base table."""
    return refresh_panels(TableFolder(spark, folder))
