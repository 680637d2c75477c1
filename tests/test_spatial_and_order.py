"""The grid join equals the plain range join; positions equal a sort."""

import random

from pyspark.sql import DataFrame, functions as F

from aerolens.functions.geo import bounding_box
from aerolens.operators.ordering import with_dense_rank, with_position
from aerolens.operators.spatial import points_in_boxes
from aerolens.plans import discovery
from aerolens.sources.tables import TableFolder


def points_in_boxes_plain(points: DataFrame, boxes: DataFrame, lat: str = "latitude",
                          lon: str = "longitude", box: str = "box") -> DataFrame:
    """The same pairs by a plain range join; for checking the grid join."""
    b = boxes[box]
    cond = (points[lon].between(b["min_lon"], b["max_lon"])
            & points[lat].between(b["min_lat"], b["max_lat"]))
    return points.join(boxes, cond)


def _pairs(df):
    return sorted((r["pid"], r["bid"]) for r in df.select("pid", "bid").collect())


def test_grid_join_equals_range_join_on_random_points(spark):
    rnd = random.Random(7)
    centres = [(rnd.uniform(-60, 60), rnd.uniform(-179.9, 179.9)) for _ in range(40)]
    centres += [(10.0, 179.9), (0.0, 0.0), (-0.25, -0.25)]
    points = []
    for i, (lat, lon) in enumerate(centres):
        for j in range(15):
            points.append((i * 100 + j, lat + rnd.uniform(-0.3, 0.3), lon + rnd.uniform(-0.3, 0.3)))
        # points exactly on the box edges count
        points.append((i * 100 + 50, round(lat + 0.2, 4), round(lon - 0.2, 4)))
    points.append((99999, None, 1.0))
    pts = spark.createDataFrame(points, "pid long, latitude double, longitude double")
    boxes = spark.createDataFrame([(i, lat, lon) for i, (lat, lon) in enumerate(centres)],
                                  "bid long, lat double, lon double").select(
        "bid", bounding_box(F.col("lat"), F.col("lon")).alias("box"))
    grid = points_in_boxes(pts, boxes)
    plain = points_in_boxes_plain(pts, boxes)
    assert _pairs(grid) == _pairs(plain)
    assert len(_pairs(grid)) > 40


def test_grid_join_plan_has_no_nested_loop(spark, sf001):
    plan = discovery.locations_near_capitals(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_discovery_on_tables_equals_plain_range_join(spark, sf001):
    t = TableFolder(spark, sf001)
    matched = discovery.capitals_of(t.country_feed, t.capitals)
    cat = discovery.catalogue(t.location_docs)
    grid = discovery.near_capitals(matched, cat)
    boxes = matched.select("country_id", "capital", bounding_box(F.col("latitude"),
                                                                 F.col("longitude")).alias("box"))
    pts = cat.select(F.col("id").alias("location_id"), "latitude", "longitude")
    plain = points_in_boxes_plain(pts, boxes).select("country_id", "capital",
                                                     "location_id").distinct()
    key = ["country_id", "capital", "location_id"]
    assert sorted(tuple(r) for r in grid.select(*key).collect()) == \
        sorted(tuple(r) for r in plain.select(*key).collect())


def test_with_position_matches_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(9)
    got = sorted((r["pos"], r["a"], r["b"]) for r in
                 with_position(df, ["a", "b"], "pos", start=0).collect())
    want = [(i, a, b) for i, (a, b) in enumerate(sorted(rows))]
    assert got == want


def test_dense_rank(spark):
    df = spark.createDataFrame([("x", 3.0), ("y", 5.0), ("z", 3.0), ("w", 1.0)], "k string, v double")
    got = {r["k"]: r["rank"] for r in with_dense_rank(df, "v", "rank", descending=True).collect()}
    assert got == {"y": 1, "x": 2, "z": 2, "w": 3}


def test_positions_of_a_long_table_with_another_column(spark):
    df = spark.range(2_000_000).select((F.col("id") * 7919 % 2_000_003).alias("a"),
                                       F.concat(F.lit("row"), "id").alias("carried"))
    numbered = with_position(df, ["a"], "pos")
    found = numbered.agg(F.count_distinct("pos"), F.min("pos"), F.max("pos"), F.count("carried")).first()
    assert tuple(found) == (2_000_000, 1, 2_000_000, 2_000_000)
    after = numbered.select("a", F.col("pos") + 1).toDF("before", "pos").join(numbered, "pos")
    assert after.where("before >= a").isEmpty()
