"""Intermediate tables of the text operators, kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolens.session import delete_work_dir, new_work_dir

# Whether Spark deletes the shuffle files of a job at its end.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# For each running :func:`settled`, the folders of tables written since it began.
_needed: list[list[str]] = []


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: what follows reads the files, also after executors
    are lost, and several readers share one computation.  The shuffle files of the
    write are deleted when it ends, as nothing reads them again.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, purpose)
    if _needed:
        _needed[-1].append(folder)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(f"{folder}/rows")
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def settled(make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Write what ``make`` returns, then delete the tables that it wrote on the way."""
    _needed.append([])
    try:
        frame = make()
    finally:
        folders = _needed.pop()
    result = stored(frame, purpose)
    for folder in folders:
        delete_work_dir(frame.sparkSession, folder)
    return release_shuffles(result)


def release_shuffles(df: DataFrame) -> DataFrame:
    """Let Spark delete the shuffle files of finished jobs now; returns the frame as it is.

    Spark deletes them when the JVM of its driver has collected the plans that wrote
    them, which can be long after a job that shuffled as much as the input.
    """
    df.sparkSession._jvm.System.gc()
    return df


def least_hashed(rows: DataFrame, n: int, seed: int) -> DataFrame:
    """At most ``n`` of the ids in a frame, those with the least hashes.

    Ids are first kept below a hash that about ``n`` of them lie under, so the number of
    rows that are brought together depends on neither the table nor its partitions.
    Repeated ids count once, which can leave fewer than ``n``.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    share = (n + 6 * n**0.5) / max(1, rows.count())
    if share < 1:
        rows = rows.where(order < int((share - 0.5) * 2**64))
    return rows.select("doc_id").distinct().orderBy(order, "doc_id").limit(n)


COMMON = 1000                # a key is very common if it holds more than one in COMMON rows


def join_counted(rows: DataFrame, counted: DataFrame, key: str, total: int) -> DataFrame:
    """Join rows to a table with one row per key and ``n``, the number of rows with that key.

    Rows of very common keys are not brought together: fewer than COMMON keys can
    each hold more than one in COMMON of the ``total`` rows, so those are broadcast.
    """
    common = F.col("n") * COMMON > total
    few = F.broadcast(counted.where(common))
    return rows.join(few, key).unionByName(
        rows.join(few.select(key), key, "left_anti").join(counted.where(~common), key))


MOST_MARKS = 2**25           # bits of the largest set of marks, about 16 MB


def likely_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Leave out most rows whose ``key`` is not in ``wanted``, so that a join moves fewer.

    Every wanted key sets one of at least eight bits for each of them, up to MOST_MARKS, and
    these are broadcast.  No row with a wanted key is lost; a few others share a bit with one and
    stay, so a join must follow.  ``wanted`` is read twice.
    """
    bits = min(MOST_MARKS, 2 ** (8 * wanted.count() + 63).bit_length())
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(bits))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    marks = (wanted.select(word.alias("_word"), bit.alias("_bit"))
             .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks")))
    return rows.join(F.broadcast(marks), (word == F.col("_word")) & (F.getbit("_marks", bit) == 1), "left_semi")


def texts_of(docs: DataFrame) -> DataFrame:
    """The ids and texts of documents; rows without an id are left out."""
    return docs.select("doc_id", "text").where("doc_id is not null")


def in_arrow(df: DataFrame, rows: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
             schema: str | StructType) -> DataFrame:
    """Apply a function of one Arrow batch to every batch of a frame."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rows(batch)
    return df.mapInArrow(run, schema)
