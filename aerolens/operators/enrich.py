"""Readings joined to their dimensions.

The dimensions are small next to the fact table; Spark's size-based join
selection broadcasts them from their file statistics, and the fact table is
never shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def enrich_readings(readings: DataFrame, locations: DataFrame, countries: DataFrame,
                    pollutants: DataFrame) -> DataFrame:
    """Inner join of readings to location, country and pollutant.

    Readings whose location, country or pollutant is missing drop out.
    """
    loc = locations.select(F.col("id").alias("location_id"), "country_id", "locality")
    ctry = countries.select(F.col("id").alias("country_id"), "country_name",
                            "gdp_per_capita", "region")
    pol = pollutants.select(F.col("id").alias("pollutant_id"),
                            F.col("name").alias("pollutant"), "units", "display_name")
    return (readings.join(loc, "location_id").join(ctry, "country_id")
            .join(pol, "pollutant_id"))


ENRICHED_COLUMNS = ["datetime", "location_id", "pollutant_id", "value", "min_val", "max_val",
                    "sd", "country_id", "country_name", "locality", "pollutant", "units",
                    "display_name"]


def readings_with_country(readings: DataFrame, locations: DataFrame,
                          countries: DataFrame) -> DataFrame:
    """Readings joined to their location's country (no pollutant join)."""
    loc = locations.select(F.col("id").alias("location_id"), "country_id")
    ctry = countries.select(F.col("id").alias("country_id"), "country_name")
    return readings.join(loc, "location_id").join(ctry, "country_id")


def country_of_location(locations: DataFrame, countries: DataFrame, location_id: int):
    """Scalar column: the country name of one location's country."""
    return (locations.where(F.col("id") == F.lit(location_id))
            .join(countries, locations["country_id"] == countries["id"])
            .select(F.max(countries["country_name"]))
            .scalar())
