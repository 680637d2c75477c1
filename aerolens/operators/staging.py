"""Tables that a job writes for itself, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolens.session import new_work_dir


def stored(df: DataFrame, purpose: str, within: str | None = None) -> DataFrame:
    """Write a frame below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: what follows reads the files, also after executors
    are lost, and several readers see the same rows.  ``within`` names a work
    folder that the caller made and deletes when it is done.
    """
    spark = df.sparkSession
    path = f"{within}/{purpose}" if within else f"{new_work_dir(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
