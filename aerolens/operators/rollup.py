"""Daily rollup of raw sensor samples.

Usable samples have a value that is neither NULL nor NaN (negative values
count).  A re-sent copy (same sensor, time and value) is one sample.  Each
(sensor, location, pollutant, local day) gives one row stamped with the day's
period end, the next midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from aerolens.functions.timestamps import period_end_of_day

ROLLUP_KEY = ["datetime", "sensor_id", "location_id", "pollutant_id"]


def usable_samples(samples: DataFrame) -> DataFrame:
    """Samples with a value that is neither NULL nor NaN."""
    return samples.where(F.col("value").isNotNull() & ~F.isnan("value"))


def distinct_samples(samples: DataFrame, by_day: bool = False) -> DataFrame:
    """Usable samples with re-sent copies collapsed, stamped with their period end.

    With ``by_day``, samples are first brought together by day and sensor.  What follows by
    these two, such as the rollup or a write by day, then needs no further shuffle.
    """
    stamped = (usable_samples(samples).select("sensor_id", "location_id", "pollutant_id", "ts", "value")
               .withColumn("datetime", period_end_of_day(F.col("ts"))))
    if by_day:
        stamped = stamped.repartitionByRange("datetime", "sensor_id")
    return stamped.dropDuplicates(["datetime", "sensor_id", "ts", "value"])


def rollup_aggregates() -> list[F.Column]:
    """Mean, extremes, sample standard deviation and count of a day's samples."""
    return [
        F.avg("value").alias("value"),
        F.min("value").alias("min_val"),
        F.max("value").alias("max_val"),
        F.stddev_samp("value").alias("sd"),
        F.count("value").alias("n_samples"),
    ]


def daily_rollup(samples: DataFrame, by_day: bool = False) -> DataFrame:
    """Daily mean, min, max, sample sd and sample count per sensor and day.

    Deduplication and the rollup are two hash aggregates; both combine
    map-side, so a sensor or location holding a large share of the samples
    is reduced inside each task before it is shuffled.  ``by_day`` shuffles the
    samples once instead, by day and sensor.
    """
    return (distinct_samples(samples, by_day)
            .groupBy(*ROLLUP_KEY).agg(*rollup_aggregates())
            .select(*ROLLUP_KEY, "value", "min_val", "max_val", "sd", "n_samples"))
