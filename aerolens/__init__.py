"""Air-quality analytics on Spark.

Turns landed location and measurement responses into a small validated model
(countries, pollutants, locations, sensors and daily readings), keeps it current
with incremental batch or streaming merges, discovers monitoring locations near
capital cities and answers the dashboard's questions, all with DataFrames,
Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
