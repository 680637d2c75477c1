"""Query plans over the model: analytics, dashboard, discovery and loads.

Functions named after a report take ``(spark, folder)`` and read the folder's
tables; the functions they call take DataFrames (or a table source with
``readings``, ``locations``, ``countries``, ``pollutants`` and ``sensors``).
"""
