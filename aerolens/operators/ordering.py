"""Global positions and ranks.

``with_position`` numbers rows in a total order without moving them all into
one task: rows are range-partitioned on the order, numbered inside each
partition, and offset by the row counts of the partitions before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from aerolens.operators.staging import stored


def with_position(df: DataFrame, order: list[Column | str], name: str,
                  start: int = 1) -> DataFrame:
    """Adds ``name``: the row's position in ``order``, counting from ``start``.

    The range partitions are written once, each row with its partition's
    number, so that numbering and counting see the same partitions: range
    bounds are sampled, and a second evaluation could draw others.  The order
    must be total (ties broken) for positions to be deterministic.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    part = "__part"
    placed = stored(df.repartitionByRange(*cols).withColumn(part, F.spark_partition_id()), "positions")
    # One row per range partition: bounded by the partition count.
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
               .select(part, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset")))
    local = F.row_number().over(Window.partitionBy(part).orderBy(*cols))
    return (placed.withColumn("__local", local).join(F.broadcast(offsets), part)
            .withColumn(name, (F.col("__offset") + F.col("__local") + (start - 1)).cast("int"))
            .drop(part, "__local", "__offset"))


def with_dense_rank(df: DataFrame, value: str, name: str, descending: bool = False) -> DataFrame:
    """Adds ``name``: the dense rank of ``value`` (1 for the first distinct value).

    Distinct values are numbered with ``with_position`` and joined back.  The
    frame is written once, so what it is made from is not read twice.
    """
    df = stored(df, "ranked")
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranks = with_position(df.select(value).distinct(), [order], name)
    return df.join(ranks, value, "left")
