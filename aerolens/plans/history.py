"""Earlier years from a public archive of raw samples, and what they say about PM2.5 and GDP."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerolens.functions.text import fold_name
from aerolens.functions.timestamps import measured_day, parse_local_timestamp, period_end_of_day
from aerolens.operators.merge import ensure_envelope
from aerolens.operators.staging import stored
from aerolens.plans.analytics import PM25_GDP_CUTOFF
from aerolens.plans.ingest import store_from
from aerolens.plans.measurements import PARSED_LOCAL_SQL
from aerolens.schemas import READING_COLUMNS, READING_KEY
from aerolens.session import delete_work_dir, new_work_dir
from aerolens.sources.store import Store
from aerolens.sources.tables import TableFolder

PM25_ID = 2


def fold_units(units: F.Column) -> F.Column:
    """Units for comparing: trimmed, case-folded, and ``ug/m3`` spelled as ``µg/m³``."""
    folded = fold_name(units)
    return F.when(folded == "ug/m3", fold_name(F.lit("µg/m³"))).otherwise(folded)


def checked_samples(samples: DataFrame, locations: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Archive samples with their pollutant and time, and the reasons against using them (or NULL)."""
    catalogue = (pollutants.groupBy(fold_name(F.col("name")).alias("p"), fold_units(F.col("units")).alias("u"))
                 .agg(F.min("id").alias("pollutant_id")))
    known = locations.select(F.col("id").alias("location_id"), F.lit(True).alias("known")).distinct()
    rows = (samples.withColumn("datetime", parse_local_timestamp(F.col("local")))
            .withColumn("p", fold_name(F.col("parameter"))).withColumn("u", fold_units(F.col("units")))
            .join(catalogue, ["p", "u"], "left").join(known, "location_id", "left"))
    checks = {"datetime_unreadable": F.col("datetime").isNull(), "value_null": F.col("value").isNull(),
              "value_nan": F.isnan("value"), "value_negative": F.col("value") < 0,
              "location_unknown": F.col("known").isNull(), "pollutant_unknown": F.col("pollutant_id").isNull()}
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(reason)) for reason, failed in checks.items()]))
    return (rows.withColumn("reasons", F.when(F.size(reasons) > 0, reasons))
            .select(*samples.columns, "datetime", "pollutant_id", "reasons"))


def daily_readings(samples: DataFrame) -> DataFrame:
    """One reading per key and calendar date; of several sensors, the one with the highest id counts.

    Samples that agree in sensor, time and value count once.
    """
    keys = ["location_id", "sensor_id", "pollutant_id"]
    days = (samples.select(*keys, "datetime", "value").distinct()
            .groupBy(*keys, period_end_of_day(F.col("datetime")).alias("datetime"))
            .agg(F.avg("value").alias("value"), F.min("value").alias("min_val"), F.max("value").alias("max_val"),
                 F.stddev_samp("value").alias("sd")))
    values = [c for c in READING_COLUMNS if c not in READING_KEY]
    best = days.groupBy(*READING_KEY).agg(F.max_by(F.struct(*values), "sensor_id").alias("r"))
    return best.select(*READING_KEY, "r.*")


def missing_readings(samples: DataFrame, facts: DataFrame) -> DataFrame:
    """The archive's daily readings for keys that the facts lack; ``samples`` are checked ones."""
    return (daily_readings(samples.where("reasons is null"))
            .join(facts.select(*READING_KEY), READING_KEY, "left_anti"))


def extend_history(store: Store, samples: DataFrame, load_id: str | None = None) -> int:
    """Add the archive's daily readings for keys that the store lacks; returns how many.

    Rejected samples go to quarantine with their reasons.  A second run adds nothing.
    """
    spark = store.spark
    work = new_work_dir(spark, "archive")
    checked = stored(checked_samples(samples, store.locations, store.pollutants), "samples", work)
    store.quarantine("archive_samples", checked.where("reasons is not null"), load_id or uuid.uuid4().hex[:12])
    new = stored(missing_readings(checked, store.facts()), "new", work)
    # No more dates than the calendar has.
    dates = [row[0] for row in new.select(F.to_date("datetime")).distinct().collect()]
    if dates:
        store.write_facts(store.facts(dates=dates).unionByName(ensure_envelope(new)))
    added = new.count()
    delete_work_dir(spark, work)
    return added


def archive_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The stored facts extended by the archive's earlier years, in a copy of the store."""
    t = TableFolder(spark, folder)
    store = store_from(spark, t, dimensions=("monitor_sites", "pollutant_params"))
    extend_history(store, t.table("archive_samples"))
    return store.readings


def _units_sql(column: str) -> str:
    return f"replace(replace(lower(trim({column})), 'μ', 'µ'), 'ug/m3', 'µg/m³')"


ARCHIVE_BACKFILL_SQL = f"""
WITH s AS (
  SELECT DISTINCT location_id, sensor_id, value, CAST({PARSED_LOCAL_SQL.format(s='local')} AS TIMESTAMP) AS datetime,
         (SELECT min(id) FROM pollutant_params p WHERE lower(trim(p.name)) = lower(trim(parameter))
            AND {_units_sql('p.units')} = {_units_sql('a.units')}) AS pollutant_id
  FROM archive_samples a WHERE value >= 0 AND NOT isnan(value) AND location_id IN (SELECT id FROM monitor_sites)),
d AS (
  SELECT CAST(CAST(datetime AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS datetime, location_id, pollutant_id, sensor_id,
         avg(value) AS value, min(value) AS min_val, max(value) AS max_val, stddev_samp(value) AS sd
  FROM s WHERE datetime IS NOT NULL AND pollutant_id IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT datetime, location_id, pollutant_id, value, min_val, max_val, sd FROM (
  SELECT *, row_number() OVER (PARTITION BY datetime, location_id, pollutant_id ORDER BY sensor_id DESC) AS rn FROM d) d
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM aqi_readings a WHERE a.datetime = d.datetime
                             AND a.location_id = d.location_id AND a.pollutant_id = d.pollutant_id)
UNION ALL SELECT * FROM aqi_readings
"""


def change_in_percent(before: F.Column, after: F.Column) -> F.Column:
    """The change relative to the earlier value; NULL where that is missing or 0."""
    return F.when(before != 0, 100 * (after - before) / before)


def pm25_and_gdp_by_year(facts: DataFrame, locations: DataFrame, countries: DataFrame, gdp: DataFrame) -> DataFrame:
    """Each country's mean PM2.5 and GDP per capita by year, with the changes since the year before.

    PM2.5 is compared over the calendar months that both years have, so a part year compares fairly.
    """
    day, usable = measured_day(F.col("datetime")), (F.col("value") < PM25_GDP_CUTOFF) & ~F.isnan("value")
    months = (facts.where((F.col("pollutant_id") == PM25_ID) & usable)
              .join(locations.select(F.col("id").alias("location_id"), "country_id"), "location_id")
              .groupBy("country_id", F.year(day).alias("year"), F.month(day).alias("month"))
              .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")))
    months = stored(months, "months")
    before = months.select("country_id", (F.col("year") + 1).alias("year"), "month",
                           F.col("total").alias("old_total"), F.col("n").alias("old_n"))
    shared = F.col("old_n").isNotNull()
    years = (months.join(before, ["country_id", "year", "month"], "left").groupBy("country_id", "year")
             .agg((F.sum("total") / F.sum("n")).alias("avg_pm25"),
                  (F.sum(F.when(shared, F.col("total"))) / F.sum(F.when(shared, F.col("n")))).alias("now"),
                  (F.sum("old_total") / F.sum("old_n")).alias("then")))
    income = gdp.select(F.col("country_id").cast("int"), "year", F.nanvl("gdp_per_capita", F.lit(None)).alias("gdp_per_capita"))
    earlier = income.select("country_id", (F.col("year") + 1).alias("year"), F.col("gdp_per_capita").alias("old_gdp"))
    return (years.join(countries.select(F.col("id").alias("country_id"), "country_name", "region"), "country_id")
            .join(income, ["country_id", "year"], "left").join(earlier, ["country_id", "year"], "left")
            .select("country_id", "year", "country_name", "region", "avg_pm25", "gdp_per_capita",
                    change_in_percent(F.col("then"), F.col("now")).alias("pm25_change"),
                    change_in_percent(F.col("old_gdp"), F.col("gdp_per_capita")).alias("gdp_change")))


def pm25_gdp_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 against GDP per capita by country and year, the archive's years included."""
    t = TableFolder(spark, folder)
    archive = missing_readings(checked_samples(t.table("archive_samples"), t.locations, t.pollutants), t.readings)
    return pm25_and_gdp_by_year(t.readings.unionByName(archive), t.locations, t.countries, t.table("gdp_by_year"))


PM25_GDP_BY_YEAR_SQL = f"""
WITH r AS (
  SELECT country_id, year(datetime - INTERVAL 1 MICROSECOND) AS year, month(datetime - INTERVAL 1 MICROSECOND) AS month, value
  FROM ({ARCHIVE_BACKFILL_SQL}) f JOIN monitor_sites s ON f.location_id = s.id
  WHERE pollutant_id = 2 AND value < 300 AND NOT isnan(value)),
g AS (SELECT country_id, year, CASE WHEN isnan(gdp_per_capita) THEN NULL ELSE gdp_per_capita END AS gdp FROM gdp_by_year),
y AS (
  SELECT country_id, year, avg(value) AS avg_pm25,
         avg(value) FILTER (WHERE EXISTS (SELECT 1 FROM r o WHERE o.country_id = r.country_id
                                          AND o.year = r.year - 1 AND o.month = r.month)) AS now,
         (SELECT avg(value) FROM r o WHERE o.country_id = r.country_id AND o.year = r.year - 1
            AND o.month IN (SELECT month FROM r m WHERE m.country_id = r.country_id AND m.year = r.year)) AS old
  FROM r GROUP BY country_id, year)
SELECT y.country_id, y.year, country_name, region, avg_pm25, g.gdp AS gdp_per_capita,
       CASE WHEN old <> 0 THEN 100 * (now - old) / old END AS pm25_change,
       CASE WHEN o.gdp <> 0 THEN 100 * (g.gdp - o.gdp) / o.gdp END AS gdp_change
FROM y JOIN country_facts c ON y.country_id = c.id
LEFT JOIN g ON g.country_id = y.country_id AND g.year = y.year
LEFT JOIN g o ON o.country_id = y.country_id AND o.year = y.year - 1
"""
