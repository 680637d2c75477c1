"""The rollup by day and sensor shuffles its samples once."""

import datetime as dt

from pyspark.sql import functions as F

from aerolens.operators.rollup import daily_rollup

SCHEMA = "sensor_id long, location_id long, pollutant_id long, ts timestamp_ntz, value double"


def test_rollup_by_day_shuffles_once(spark):
    day = dt.datetime(2024, 3, 1)
    rows = [(i % 5, i % 5, 2, day + dt.timedelta(hours=i // 3), float(i % 4)) for i in range(300)]
    samples = spark.createDataFrame(rows + rows[:50] + [(None, 1, 2, day, 1.0), (1, 1, 2, None, 1.0)], SCHEMA)
    rolled = daily_rollup(samples, by_day=True)
    assert rolled._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    # The order in which values are added up may change a mean or deviation in its last digits.
    plain = lambda df: sorted(map(str, df.withColumns({c: F.round(c, 9) for c in ("value", "sd")}).collect()))
    assert plain(rolled) == plain(daily_rollup(samples))
