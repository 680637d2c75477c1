"""The daily load that opens only files landed since the last one.

The store keeps a list of the landed files that loads have taken in.  A load lists the
landing folder, leaves out the files on that list and reads the others whole, however old
their readings are.  The facts and the list are published together, so a load that stops
midway is repeated with the same files, and a second run finds nothing new.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerolens import schemas
from aerolens.plans.ingest import LandedInputs, run_load
from aerolens.session import build_session
from aerolens.sources.idlist import read_id_tokens
from aerolens.sources.landed import read_landed
from aerolens.sources.store import Store


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """The data files (``path``) below a landing folder; their contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing)
            .where(~F.col("path").rlike("/[_.][^/]*$")).select("path"))


def new_files(spark: SparkSession, store: Store, landing: str) -> list[str]:
    """The landed files that no load has taken in: those of a day or so, by name."""
    return sorted(row.path for row in landed_files(spark, landing)
                  .join(store.consumed_files(), "path", "left_anti").collect())


def load_new_files(spark: SparkSession, store: Store, landing: str, worklist: DataFrame, location_docs: DataFrame,
                   fmt: str = "parquet", load_id: str | None = None) -> tuple[list[str], DataFrame | None]:
    """Load every response in the new files; returns the files and the load's report.

    Of several readings for one key the latest fetched wins, also against what the store holds.
    Without a new file nothing happens and there is no report.
    """
    paths = new_files(spark, store, landing)
    if not paths:
        return [], None
    docs, unreadable = read_landed(spark, paths, schemas.MEASUREMENT_DOCS, fmt)
    files = spark.createDataFrame([(path,) for path in paths], "path string")
    report = run_load(spark, store, LandedInputs(worklist, location_docs, docs), use_window=False, load_id=load_id, consumed=files)
    store.quarantine("unreadable_measurements", unreadable, load_id or report.first()["load_id"])
    return paths, report


def main(argv: list[str] | None = None) -> None:
    """Command line: load what has landed since the last run."""
    parser = argparse.ArgumentParser(description="Load newly landed measurement files.")
    parser.add_argument("--store", required=True)
    parser.add_argument("--landing", required=True, help="folder of measurement responses")
    parser.add_argument("--worklist", required=True, help="id list text file or folder")
    parser.add_argument("--location-docs", required=True)
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--compact", action="store_true", help="merge small files of the facts afterwards")
    args = parser.parse_args(argv)
    spark = build_session("aerolens-load-new-files")
    store = Store(spark, args.store)
    docs, _ = read_landed(spark, args.location_docs, schemas.LOCATION_DOCS, args.format)
    paths, report = load_new_files(spark, store, args.landing, read_id_tokens(spark, args.worklist), docs, args.format)
    print(f"{len(paths)} new files")
    if report is not None:
        report.show(truncate=False)
    if args.compact:
        for folder in store.compact():
            print(f"no longer current: {folder}")


if __name__ == "__main__":
    main()
