"""Daily rollup of raw samples as a stream, late samples revising their days.

Each micro-batch adds its samples to a table partitioned by day, then rolls up
the days it touched anew, from all their samples.  Samples may arrive however
late, and the stream itself keeps no state.  A replayed micro-batch replaces
the samples it wrote before, so nothing counts twice.
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolens import schemas
from aerolens.operators.rollup import daily_rollup, distinct_samples
from aerolens.session import build_session
from aerolens.sources.landed import landed_stream
from aerolens.sources.snapshots import path_exists

ROLLUP_SCHEMA = ("datetime timestamp_ntz, sensor_id bigint, location_id bigint, "
                 "pollutant_id bigint, value double, min_val double, max_val double, "
                 "sd double, n_samples bigint")
SAMPLE_SCHEMA = ("sensor_id bigint, location_id bigint, pollutant_id bigint, ts timestamp_ntz, "
                 "value double, day date, part string")


def read_rollup(spark: SparkSession, output: str) -> DataFrame:
    """The rollup table written by the stream (empty before its first batch)."""
    if not path_exists(spark, f"{output}/daily"):
        return spark.createDataFrame([], ROLLUP_SCHEMA)
    return spark.read.schema(ROLLUP_SCHEMA + ", day date").parquet(f"{output}/daily").drop("day")


def _roll_up_into(spark: SparkSession, output: str, stream: str):
    def roll_up(batch: DataFrame, epoch_id: int) -> None:
        part = f"{stream}-{epoch_id}"
        (distinct_samples(batch, by_day=True).withColumn("day", F.to_date("datetime")).drop("datetime")
         .withColumn("part", F.lit(part))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "part").parquet(f"{output}/samples"))
        samples = spark.read.schema(SAMPLE_SCHEMA).parquet(f"{output}/samples")
        # No more days than the calendar has; as literals they prune partitions.
        days = [r.day for r in samples.where(F.col("part") == part).select("day").distinct().collect()]
        if days:
            rolled = daily_rollup(samples.where(F.col("day").isin(days)), by_day=True)
            (rolled.withColumn("day", F.to_date("datetime")).sortWithinPartitions("day", "sensor_id", "datetime")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day").parquet(f"{output}/daily"))

    return roll_up


def start_rollup_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        fmt: str = "parquet", files_per_batch: int | None = None,
                        bytes_per_batch: int | None = None) -> StreamingQuery:
    """Starts the rollup stream; it processes everything landed, then stops."""
    samples = landed_stream(spark, landing, schemas.RAW_SAMPLES, fmt, files_per_batch, bytes_per_batch)
    # A stream is known by its checkpoint, so two streams keep their samples apart.
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]
    return (samples.writeStream.foreachBatch(_roll_up_into(spark, output.rstrip("/"), stream))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def run_rollup_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                      fmt: str = "parquet", files_per_batch: int | None = None,
                      bytes_per_batch: int | None = None) -> DataFrame:
    """Runs the rollup stream to the end of what has landed; returns the table."""
    start_rollup_stream(spark, landing, output, checkpoint, fmt, files_per_batch,
                        bytes_per_batch).awaitTermination()
    return read_rollup(spark, output.rstrip("/"))


def main(argv: list[str] | None = None) -> None:
    """Command line: roll up newly landed raw samples, then stop."""
    parser = argparse.ArgumentParser(description="Keep the daily rollup of raw samples current.")
    parser.add_argument("--landing", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--bytes-per-batch", type=int, help="size of a micro-batch's files; default: all")
    args = parser.parse_args(argv)
    spark = build_session("aerolens-rollup-stream")
    run_rollup_stream(spark, args.landing, args.output, args.checkpoint, args.format,
                      bytes_per_batch=args.bytes_per_batch)


if __name__ == "__main__":
    main()
