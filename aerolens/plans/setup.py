"""Setting up a new deployment: discovery, the saved id list and the first full load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolens.operators.staging import stored
from aerolens.plans.discovery import LOCATION_DISCOVERY_SQL, discover
from aerolens.plans.ingest import LandedInputs, load_sql, run_load
from aerolens.session import new_work_dir
from aerolens.sources.idlist import read_id_tokens
from aerolens.sources.store import Store
from aerolens.sources.tables import TableFolder


def set_up(t, store: Store, list_path: str, start: str = "2024-01-01") -> dict[str, DataFrame]:
    """Discover locations, save their ids to ``list_path`` and load their history.

    Returns the load's report and the discovered locations that gave no reading.
    """
    found = discover(store.spark, t.country_feed, t.capitals, t.location_docs, list_path)
    inputs = LandedInputs(read_id_tokens(store.spark, list_path), t.location_docs, t.measurement_docs)
    report = run_load(store.spark, store, inputs, start=start, all_documents=True)
    silent = found["ids"].join(store.readings, "location_id", "left_anti")
    return {"report": report, "silent": stored(silent, "silent-locations")}


def first_run(spark: SparkSession, folder: str) -> DataFrame:
    """The facts of a new store after discovery and the first load."""
    root = new_work_dir(spark, "deployment")
    store = Store(spark, f"{root}/store")
    set_up(TableFolder(spark, folder), store, f"{root}/ids")
    return store.readings


FIRST_RUN_SQL = load_sql(
    "CAST(datetime AS DATE) >= DATE '2024-01-01'", "TRUE",
    "(SELECT * FROM aqi_readings WHERE FALSE)", "SELECT NULL", "TRUE",
    listed=LOCATION_DISCOVERY_SQL, known_pollutants="SELECT NULL")
