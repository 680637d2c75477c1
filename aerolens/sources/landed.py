"""Landed API responses, read with declared schemas.

Responses land as JSON Lines (one response per line) or as Parquet.  JSON
lines are parsed with the declared schema; a line that does not parse is kept
aside with its text and file instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def read_landed(spark: SparkSession, path: str | list[str], schema: T.StructType,
                fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)`` of landed responses at ``path``.

    ``rejects`` holds ``(source_file, text)`` of JSON lines that could not be
    parsed; for Parquet it is always empty.
    """
    if fmt == "parquet":
        records = spark.read.schema(schema).parquet(*([path] if isinstance(path, str) else path))
        rejects = spark.createDataFrame([], "source_file string, text string")
        return records, rejects
    if fmt != "json":
        raise ValueError(f"unsupported landed format: {fmt}")
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    lines = (spark.read.text(path)
             .select(F.col("value"), F.col("_metadata.file_path").alias("source_file"))
             .where(F.trim("value") != ""))
    parsed = lines.select(
        "source_file", "value",
        F.from_json("value", with_corrupt, {"mode": "PERMISSIVE",
                                            "columnNameOfCorruptRecord": CORRUPT}).alias("r"))
    good = F.col("r").isNotNull() & F.col(f"r.{CORRUPT}").isNull()
    records = parsed.where(good).select(*[F.col(f"r.{c}").alias(c) for c in schema.fieldNames()])
    rejects = parsed.where(~good).select("source_file", F.col("value").alias("text"))
    return records, rejects


def landed_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> DataFrame:
    """Newly landed files as a stream, cut into micro-batches by size or by files."""
    reader = spark.readStream.schema(schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    elif files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.format(fmt).load(path)


def write_landed_json(df: DataFrame, path: str) -> None:
    """Writes responses as JSON Lines, the landing format of the API client."""
    df.write.mode("overwrite").json(path)
