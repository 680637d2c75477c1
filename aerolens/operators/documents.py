"""Location documents to the dimension tables.

A landed location response answers a request for one location id with its
first result; later results are ignored.  The *current* document of a location
is its latest such response.  Picking the latest is an aggregation
(``max_by`` per id), so every task pre-aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def first_results(docs: DataFrame) -> DataFrame:
    """``(fetched_at, doc)`` for each row with a non-empty results array."""
    return (docs.where(F.size("results") > 0)
            .select("fetched_at", F.get(F.col("results"), 0).alias("doc")))


def current_documents(docs: DataFrame) -> DataFrame:
    """``(location_id, fetched_at, doc)``: each location id's latest first result.

    Rows tied on the fetch time are landed copies, so any of them will do.
    """
    firsts = first_results(docs).where(F.col("doc.id").isNotNull())
    return (firsts.groupBy(F.col("doc.id").alias("location_id"))
            .agg(F.max_by("doc", "fetched_at").alias("doc"),
                 F.max("fetched_at").alias("fetched_at")))


def locations_from(current: DataFrame) -> DataFrame:
    """The locations table rows of current documents, locality as given."""
    return current.select(
        F.col("location_id").alias("id"),
        F.col("doc.coordinates.latitude").alias("latitude"),
        F.col("doc.coordinates.longitude").alias("longitude"),
        F.col("doc.country.id").alias("country_id"),
        F.col("doc.locality").alias("locality"),
    )


def normalize_locations(docs: DataFrame) -> DataFrame:
    """One row per location id from its current document."""
    return locations_from(current_documents(docs))


def countries_from(firsts: DataFrame) -> DataFrame:
    """One ``(id, country_name)`` per country id; the latest name wins.

    Ties on the fetch time go to the higher location id.  Names are kept as
    given, NULL included.
    """
    return (firsts.where(F.col("doc.country.id").isNotNull())
            .groupBy(F.col("doc.country.id").alias("id"))
            .agg(F.max_by(F.col("doc.country.name"),
                          F.struct(F.col("fetched_at"), F.col("doc.id"))).alias("country_name")))


def normalize_countries(docs: DataFrame) -> DataFrame:
    """Country rows from every non-empty location response's first result."""
    return countries_from(first_results(docs))


def sensor_elements(current: DataFrame) -> DataFrame:
    """Each sensor element of current documents with its 0-based list position."""
    return current.select(
        "location_id", "fetched_at",
        F.posexplode("doc.sensors").alias("sensor_pos", "s"))


def sensors_from(current: DataFrame) -> DataFrame:
    """The sensors table with list positions; one row per sensor id.

    A sensor listed by several current documents keeps the latest document,
    then the higher location id.
    """
    elems = sensor_elements(current).where(F.col("s.id").isNotNull())
    order = F.struct("fetched_at", "location_id", "sensor_pos")
    best = (elems.groupBy(F.col("s.id").alias("id"))
            .agg(F.max_by(F.struct(F.col("s.parameter.id").alias("pollutant_id"),
                                   F.col("location_id"),
                                   F.col("sensor_pos").cast("int").alias("sensor_pos")),
                          order).alias("w")))
    return best.select("id", "w.pollutant_id", "w.location_id", "w.sensor_pos")


def normalize_sensors(docs: DataFrame) -> DataFrame:
    """Sensors of each location's current document, list positions kept."""
    return sensors_from(current_documents(docs))


def pollutants_from(current: DataFrame) -> DataFrame:
    """One row per parameter id; the latest description wins.

    Order: the document's fetch time, then the higher location id, then the
    later list position.  Text is kept exactly as given.
    """
    elems = sensor_elements(current).where(F.col("s.parameter.id").isNotNull())
    order = F.struct("fetched_at", "location_id", "sensor_pos")
    best = (elems.groupBy(F.col("s.parameter.id").alias("id"))
            .agg(F.max_by(F.struct("s.parameter.name", "s.parameter.units",
                                   "s.parameter.display_name"), order).alias("p")))
    return best.select("id", "p.name", "p.units", "p.display_name")


def normalize_pollutants(docs: DataFrame) -> DataFrame:
    """The pollutants table from the sensors of current documents."""
    return pollutants_from(current_documents(docs))


def with_any_pollutant(current: DataFrame, pollutant_ids: list[int]) -> DataFrame:
    """Current documents listing at least one sensor of the given pollutants."""
    wanted = F.array(*[F.lit(int(p)).cast("bigint") for p in pollutant_ids])
    return current.where(F.exists("doc.sensors",
                                  lambda s: F.array_contains(wanted, s["parameter"]["id"])))
