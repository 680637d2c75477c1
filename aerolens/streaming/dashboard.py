"""The dashboard's daily country averages, kept current as responses land.

Each micro-batch first goes through the load into the stored facts, where a
revised reading replaces the earlier one.  Then only the dates that it holds
are averaged anew, from the stored facts, and replaced in a table partitioned by
date.  A replayed micro-batch leads to the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerolens.operators.readings import flatten_measurements
from aerolens.plans.analytics import average_by_country_day
from aerolens.sources.snapshots import path_exists
from aerolens.sources.store import Store, overwrite_partitions
from aerolens.sources.tables import Narrowed
from aerolens.streaming.measurements import run_load_stream

AVERAGES_SCHEMA = "datetime timestamp_ntz, country string, pollutant string, avg_value double, day date"


def _renew(t, facts: DataFrame, path: str) -> None:
    averages = average_by_country_day(Narrowed(t, readings=facts)).withColumn("day", F.to_date("datetime"))
    overwrite_partitions(facts.sparkSession, averages, path, "day", ["country", "datetime"], stage=False)


def run_dashboard_stream(spark: SparkSession, landing: str, store: Store, t, path: str, checkpoint: str,
                         fmt: str = "parquet", files_per_batch: int | None = None,
                         bytes_per_batch: int | None = None) -> DataFrame:
    """Load what has landed into ``store`` and return the averages kept at ``path``.

    ``t`` holds the static tables: the id list, the location documents, and the
    locations, countries and pollutants that the dashboard shows.
    """
    # Spark leaves this mark when a write is complete, so a first build that was stopped is repeated.
    if not path_exists(spark, f"{path}/_SUCCESS"):
        _renew(t, store.readings, path)

    def renew_dates(batch: DataFrame) -> None:
        dates = [r[0] for r in flatten_measurements(batch).where("datetime is not null")
                 .select(F.to_date("datetime")).distinct().collect()]
        if dates:
            _renew(t, store.facts(dates=dates), path)

    run_load_stream(spark, landing, store, t.worklist, t.location_docs, checkpoint, fmt,
                    files_per_batch, bytes_per_batch, after_batch=renew_dates)
    return spark.read.schema(AVERAGES_SCHEMA).parquet(path).drop("day")
