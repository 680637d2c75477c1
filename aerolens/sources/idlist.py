"""The work list of location ids a load iterates over.

Tokens are raw CSV cells.  A token is an id when, trimmed, it is one or more
ASCII digits within the unsigned 32-bit range; anything else ('', 'n/a',
'123.0') is skipped.  Lists are read from one-id-per-line text, from
comma-separated lines, or from the indexed form this module writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerolens.functions.text import strip_space
from aerolens.operators.ordering import with_position
from aerolens.schemas import MAX_UNSIGNED_INT


def token_to_id(token: F.Column) -> F.Column:
    """The id a token denotes, or NULL when it is not an id."""
    trimmed = strip_space(token)
    as_number = F.when(trimmed.rlike(r"^[0-9]+$"), trimmed).try_cast("decimal(38,0)")
    return F.when(as_number <= F.lit(MAX_UNSIGNED_INT), as_number.cast("bigint"))


def parse_id_tokens(tokens: DataFrame) -> DataFrame:
    """``(pos, location_id)`` for the tokens that are ids; repeats kept."""
    return (tokens.select("pos", token_to_id(F.col("token")).alias("location_id"))
            .where(F.col("location_id").isNotNull()))


# First line of the lists this module writes.
HEADER = "pos,location_id"


def read_id_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(pos, token)`` of a text list, in any form a load may be given.

    A list that starts with the header carries its positions, as written by
    :func:`write_id_list`.  Any other list has one id per line or
    comma-separated lines; positions then follow the file order: file, byte
    offset of the split, line within the split, cell within the line.
    """
    text = spark.read.text(path)
    if not text.where(F.col("value") == HEADER).isEmpty():
        return spark.read.schema("pos bigint, token string").option("header", True).csv(path)
    lines = text.select("value",
                        F.col("_metadata.file_path").alias("__file"),
                        F.col("_metadata.file_block_start").alias("__block"),
                        F.monotonically_increasing_id().alias("__line"))
    cells = lines.select("__file", "__block", "__line",
                         F.posexplode(F.split("value", ",")).alias("__cell", "token"))
    ordered = with_position(cells, ["__file", "__block", "__line", "__cell"], "pos", start=0)
    return ordered.select(F.col("pos").cast("bigint"), "token")


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """``(pos, location_id)`` of an id list file or folder, in either form."""
    return parse_id_tokens(read_id_tokens(spark, path))


def distinct_in_order(ids: DataFrame) -> DataFrame:
    """Each id once, at its first position, renumbered from 0."""
    first = ids.groupBy("location_id").agg(F.min("pos").alias("__first"))
    return with_position(first, ["__first", "location_id"], "pos", start=0).select(
        "pos", "location_id")


def write_id_list(ids: DataFrame, path: str) -> None:
    """Writes ``(pos, location_id)`` as header-led CSV text.

    Each row carries its position, so the list can be written by many tasks
    and read back in order.
    """
    (ids.select(F.col("pos").cast("int"), F.col("location_id").cast("bigint"))
     .write.mode("overwrite").option("header", True).csv(path))
