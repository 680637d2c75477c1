"""A folder of Parquet tables, read with declared schemas.

The folder holds the stored model (``aqi_readings``, ``monitor_sites``,
``country_facts``, ``pollutant_params``, ``sensor_registry``) and the landed
inputs (``measurement_docs``, ``location_docs``, ``raw_samples``,
``worklist``, ``country_feed``, ``capitals``, ``archive_samples``, ``gdp_by_year``), one ``<name>.parquet`` each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerolens import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "aqi_readings": schemas.READINGS,
    "monitor_sites": schemas.LOCATIONS,
    "country_facts": schemas.COUNTRIES,
    "pollutant_params": schemas.POLLUTANTS,
    "sensor_registry": schemas.SENSORS,
    "raw_samples": schemas.RAW_SAMPLES,
    "measurement_docs": schemas.MEASUREMENT_DOCS,
    "location_docs": schemas.LOCATION_DOCS,
    "worklist": schemas.WORKLIST,
    "country_feed": schemas.COUNTRY_FEED,
    "capitals": schemas.CAPITALS,
    "archive_samples": schemas.ARCHIVE_SAMPLES,
    "gdp_by_year": schemas.GDP_BY_YEAR,
}


class TableFolder:
    """Typed access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    # stored model
    @property
    def readings(self) -> DataFrame:
        return self.table("aqi_readings")

    @property
    def locations(self) -> DataFrame:
        return self.table("monitor_sites")

    @property
    def countries(self) -> DataFrame:
        return self.table("country_facts")

    @property
    def pollutants(self) -> DataFrame:
        return self.table("pollutant_params")

    @property
    def sensors(self) -> DataFrame:
        return self.table("sensor_registry")

    # landed inputs
    @property
    def raw_samples(self) -> DataFrame:
        return self.table("raw_samples")

    @property
    def measurement_docs(self) -> DataFrame:
        return self.table("measurement_docs")

    @property
    def location_docs(self) -> DataFrame:
        return self.table("location_docs")

    @property
    def worklist(self) -> DataFrame:
        return self.table("worklist")

    @property
    def country_feed(self) -> DataFrame:
        return self.table("country_feed")

    @property
    def capitals(self) -> DataFrame:
        return self.table("capitals")


class Narrowed:
    """The same tables with some of them replaced, for reports on part of the data."""

    def __init__(self, tables, **replaced: DataFrame):
        self._tables = tables
        self.__dict__.update(replaced)

    def __getattr__(self, name: str) -> DataFrame:
        return getattr(self._tables, name)
