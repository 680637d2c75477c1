"""Points inside boxes, as an equi-join on grid cells.

A plain range join has no equality to hash on and plans as a nested loop.
Instead every point gets the grid cell it lies in, every box is exploded
into the few cells it overlaps, the two meet on the cell id, and the exact
bounds are checked afterwards.  Each point lies in exactly one cell, so no
pair is produced twice.  Edges are inclusive; there is no wrap at 180.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Grid cell side in degrees; at least the box side, so a box spans at most
# two cells along each axis.
CELL_DEGREES = 0.5


def _cell(c: F.Column, cell: float) -> F.Column:
    return F.floor(c / F.lit(cell)).cast("long")


def points_in_boxes(points: DataFrame, boxes: DataFrame, cell: float = CELL_DEGREES,
                    lat: str = "latitude", lon: str = "longitude",
                    box: str = "box") -> DataFrame:
    """Pairs of a point row and a box row with the point inside the box.

    ``boxes`` carries a struct column ``box`` with ``min_lon``, ``min_lat``,
    ``max_lon`` and ``max_lat``; its other columns are kept.  Boxes are
    expected to be small next to ``cell``; a larger box is still handled
    exactly, it just spans more cells.
    """
    b = F.col(box)
    box_cells = (boxes
                 .withColumn("__cx", F.explode(F.sequence(_cell(b["min_lon"], cell),
                                                          _cell(b["max_lon"], cell))))
                 .withColumn("__cy", F.explode(F.sequence(_cell(b["min_lat"], cell),
                                                          _cell(b["max_lat"], cell)))))
    pts = (points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
           .withColumn("__cx", _cell(F.col(lon), cell))
           .withColumn("__cy", _cell(F.col(lat), cell)))
    joined = pts.join(box_cells, ["__cx", "__cy"])
    inside = (F.col(lon).between(b["min_lon"], b["max_lon"])
              & F.col(lat).between(b["min_lat"], b["max_lat"]))
    return joined.where(inside).drop("__cx", "__cy")
