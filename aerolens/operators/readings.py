"""Measurement responses to reading rows.

A landed measurement response is one sensor's daily rollups for a request.
Unnesting keeps, beside the fact columns, the envelope that orders competing
rows for one key: the fetch time, the sensor's list position and the result's
array position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from aerolens.functions.numeric import nan_to_null
from aerolens.functions.timestamps import parse_local_timestamp

MEASURE_COLUMNS = ["value", "min_val", "max_val", "sd"]
ENVELOPE = ["fetched_at", "sensor_pos", "result_pos"]


def nonempty_responses(docs: DataFrame) -> DataFrame:
    """Responses that exist and found something, with their result count."""
    return (docs.where(F.size("results") > 0)
            .select("fetched_at", "sensor_id", "sensor_pos", "location_id",
                    F.size("results").alias("n_results")))


def flatten_measurements(docs: DataFrame) -> DataFrame:
    """One row per result element; NULL or empty arrays give nothing.

    The location comes from the request row; values are kept as given.
    """
    exploded = docs.select(
        "fetched_at", "sensor_id", "sensor_pos", "location_id",
        F.posexplode("results").alias("result_pos", "r"))
    return exploded.select(
        "fetched_at", "sensor_id", "sensor_pos", "location_id",
        F.col("result_pos").cast("int").alias("result_pos"),
        parse_local_timestamp(F.col("r.period.datetime_to.local")).alias("datetime"),
        F.col("r.parameter.id").alias("pollutant_id"),
        F.col("r.value").alias("value"),
        F.col("r.summary.min").alias("min_val"),
        F.col("r.summary.max").alias("max_val"),
        F.col("r.summary.sd").alias("sd"),
    )


def is_valid_value(value) -> F.Column:
    """A value the model stores: present, not NaN and not negative."""
    return value.isNotNull() & ~F.isnan(value) & (value >= 0)


def valid_readings(flat: DataFrame) -> DataFrame:
    """Readings with a non-negative value; zero stays, NULL and NaN go."""
    return flat.where(is_valid_value(F.col("value")))


def coerce_types(flat: DataFrame) -> DataFrame:
    """NaN becomes NULL in every measurement column; no row is dropped."""
    return flat.select(*[nan_to_null(F.col(c)).alias(c) if c in MEASURE_COLUMNS else F.col(c)
                         for c in flat.columns])


def keyed_batch(flat: DataFrame) -> DataFrame:
    """Valid readings that can carry a fact key (datetime and pollutant known)."""
    return valid_readings(flat).where(F.col("datetime").isNotNull()
                                      & F.col("pollutant_id").isNotNull())


def in_date_range(ts_col: str, date_from=None, date_to=None) -> F.Column:
    """Rows whose timestamp's date lies in ``[date_from, date_to]``; open ends allowed."""
    day = F.to_date(F.col(ts_col))
    cond = F.col(ts_col).isNotNull()
    if date_from is not None:
        cond = cond & (day >= _as_date(date_from))
    if date_to is not None:
        cond = cond & (day <= _as_date(date_to))
    return cond


def _as_date(value):
    if isinstance(value, F.Column):
        return value.cast("date")
    return F.lit(str(value)).cast("date")


def sensor_readings(flat: DataFrame, location_id: int, date_from, date_to) -> DataFrame:
    """All sensors' valid readings of one location in a date range, as one table."""
    return (valid_readings(flat)
            .where((F.col("location_id") == F.lit(location_id))
                   & in_date_range("datetime", date_from, date_to))
            .select("sensor_id", "datetime", "pollutant_id", *MEASURE_COLUMNS))


def earliest_per_sensor(flat: DataFrame, n: int) -> DataFrame:
    """Opt-in cap: the first ``n`` valid readings of each sensor by time.

    ``row_number`` under a ``<=`` filter plans as a per-group limit, so each
    task keeps at most ``n`` rows per sensor before the shuffle.
    """
    w = Window.partitionBy("sensor_id").orderBy("datetime", "fetched_at", "result_pos")
    return (valid_readings(flat).where(F.col("datetime").isNotNull())
            .withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") <= n)
            .select("sensor_id", "location_id", "datetime", "fetched_at", "result_pos",
                    "pollutant_id", "value"))
