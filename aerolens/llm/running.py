"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_ROWS = 4096


def running_total(rows: DataFrame, group: str, value: Column, ids: list[str],
                  seed: int = 0) -> DataFrame:
    """Add ``before``: the sum of ``value`` over a group's earlier rows.

    Rows are ordered by a seeded hash of ``ids``, so the order is random but
    repeatable.  A group is cut along that order into cells of about CELL_ROWS
    rows; totals of cells are added up first, then rows within a cell.  No task
    needs a whole group, and ``before`` with a value of 1 numbers a group's
    rows from 0 without gaps.  There must be few distinct groups, none of them
    null: their sizes are broadcast.  ``rows`` is read three times.
    """
    cells = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("_cells"))
    spread = (F.col("_order") / F.lit(2.0**64) + 0.5) * F.col("_cells")
    placed = (rows.withColumn("_order", F.xxhash64(F.lit(seed), *ids))
              .withColumn("_value", value.cast("long"))
              .join(F.broadcast(cells), group)
              .withColumn("_cell", F.least(spread.cast("long"), F.col("_cells") - 1)))
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    totals = (placed.groupBy(group, "_cell").agg(F.sum("_value").alias("_sum"))
              .select(group, "_cell", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base")))
    inside = (Window.partitionBy(group, "_cell").orderBy("_order", *ids)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("_within", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(totals, [group, "_cell"])
            .withColumn("before", F.col("_base") + F.col("_within"))
            .drop("_order", "_value", "_cells", "_cell", "_base", "_within"))
