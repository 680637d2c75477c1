"""The recurring load as a restartable stream over landed measurement files.

Each micro-batch of newly landed responses goes through the same load as the
batch job (validation, quarantine, dimension upserts, fact merge) with no
date window: the checkpoint, not the stored high-water mark, tracks what has
been read.  The fact merge keeps the latest row per key by its envelope, so
the final table does not depend on how files are split into micro-batches,
on restarts, or on a response landing twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolens import schemas
from aerolens.plans.ingest import LandedInputs, run_load
from aerolens.session import build_session
from aerolens.sources.idlist import read_id_tokens
from aerolens.sources.landed import landed_stream, read_landed
from aerolens.sources.store import Store


def start_load_stream(spark: SparkSession, landing: str, store: Store, worklist: DataFrame,
                      location_docs: DataFrame, checkpoint: str, fmt: str = "parquet",
                      files_per_batch: int | None = None, bytes_per_batch: int | None = None,
                      after_batch: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Starts the stream; it processes everything landed so far, then stops.

    The id list and location documents are static tables.  Rejected rows of
    each micro-batch are quarantined under the stream and epoch id, so a replayed
    epoch replaces its own rejects.  ``after_batch`` is called with each micro-batch
    once it is loaded.
    """
    reports: list = []
    # A stream is known by its checkpoint, so two streams keep their rejects apart.
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        inputs = LandedInputs(worklist, location_docs, batch)
        report = run_load(spark, store, inputs, use_window=False, load_id=f"{stream}-epoch-{epoch_id}")
        reports.append(report.collect())
        if after_batch:
            after_batch(batch)
        batch.unpersist()

    query = (landed_stream(spark, landing, schemas.MEASUREMENT_DOCS, fmt, files_per_batch, bytes_per_batch)
             .writeStream.foreachBatch(load_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.reports = reports
    return query


def run_load_stream(spark: SparkSession, landing: str, store: Store, worklist: DataFrame,
                    location_docs: DataFrame, checkpoint: str, fmt: str = "parquet",
                    files_per_batch: int | None = None, bytes_per_batch: int | None = None,
                    after_batch: Callable[[DataFrame], None] | None = None) -> list:
    """Runs the stream to the end of what has landed; returns the batch reports."""
    query = start_load_stream(spark, landing, store, worklist, location_docs, checkpoint, fmt,
                              files_per_batch, bytes_per_batch, after_batch)
    query.awaitTermination()
    return query.reports


def main(argv: list[str] | None = None) -> None:
    """Command line: run the load stream over what has landed, then stop."""
    import argparse

    parser = argparse.ArgumentParser(description="Merge newly landed measurement files.")
    parser.add_argument("--store", required=True)
    parser.add_argument("--landing", required=True, help="folder of measurement responses")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--worklist", required=True)
    parser.add_argument("--location-docs", required=True)
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--bytes-per-batch", type=int, help="size of a micro-batch's files; default: all")
    args = parser.parse_args(argv)
    spark = build_session("aerolens-load-stream")
    docs, _ = read_landed(spark, args.location_docs, schemas.LOCATION_DOCS, args.format)
    reports = run_load_stream(spark, args.landing, Store(spark, args.store),
                              read_id_tokens(spark, args.worklist), docs, args.checkpoint,
                              args.format, bytes_per_batch=args.bytes_per_batch)
    for rows in reports:
        for row in rows:
            print(row.asDict())


if __name__ == "__main__":
    main()
