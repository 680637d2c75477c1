"""Declared schemas of the stored model and of the landed inputs.

Every read names its schema, so a drifting file cannot change column types
silently and Parquet scans read only the columns a plan uses.
"""

from pyspark.sql import types as T

# Stored model ------------------------------------------------------------

READINGS = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("pollutant_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("min_val", T.DoubleType()),
    T.StructField("max_val", T.DoubleType()),
    T.StructField("sd", T.DoubleType()),
])
READING_COLUMNS = [f.name for f in READINGS.fields]
READING_KEY = ["datetime", "location_id", "pollutant_id"]

LOCATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country_id", T.IntegerType()),
    T.StructField("locality", T.StringType()),
])

COUNTRIES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("gdp_per_capita", T.DoubleType()),
    T.StructField("region", T.StringType()),
])

POLLUTANTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("display_name", T.StringType()),
])

SENSORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pollutant_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
])

# Landed inputs -----------------------------------------------------------

RAW_SAMPLES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("pollutant_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
])

MEASUREMENT_RESULT = T.StructType([
    T.StructField("value", T.DoubleType()),
    T.StructField("parameter", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("period", T.StructType([
        T.StructField("datetime_to", T.StructType([T.StructField("local", T.StringType())])),
    ])),
    T.StructField("summary", T.StructType([
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("sd", T.DoubleType()),
    ])),
])

MEASUREMENT_DOCS = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("sensor_pos", T.IntegerType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("results", T.ArrayType(MEASUREMENT_RESULT)),
])

SENSOR_PARAMETER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("display_name", T.StringType()),
])

LOCATION_RESULT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("locality", T.StringType()),
    T.StructField("coordinates", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("country", T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("sensors", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("parameter", SENSOR_PARAMETER),
    ]))),
])

LOCATION_DOCS = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("results", T.ArrayType(LOCATION_RESULT)),
])

COUNTRY_FEED = T.StructType([
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("code", T.StringType()),
    ]))),
])

CAPITALS = T.StructType([
    T.StructField("country_name", T.StringType()),
    T.StructField("capital", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

WORKLIST = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("token", T.StringType()),
])

ARCHIVE_SAMPLES = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("local", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

GDP_BY_YEAR = T.StructType([
    T.StructField("country_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("gdp_per_capita", T.DoubleType()),
])

# Flattened measurement rows: the fact columns plus the ordering envelope
# (when the response was fetched, the sensor's list position and the result's
# array position) that decides which of several rows for one key wins.
FLAT_READINGS = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("sensor_pos", T.IntegerType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("result_pos", T.IntegerType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("pollutant_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("min_val", T.DoubleType()),
    T.StructField("max_val", T.DoubleType()),
    T.StructField("sd", T.DoubleType()),
])

# Column rules of the stored tables: maximum text lengths and id ranges.
MAX_UNSIGNED_INT = 4294967295
MAX_UNSIGNED_SMALLINT = 65535
TEXT_LIMITS = {
    "locality": 50,
    "country_name": 50,
    "region": 30,
    "pollutant_name": 30,
    "units": 10,
    "display_name": 20,
}
