"""Jobs and queries over a raw data root.

Each function takes a ``SparkSession`` and the folder holding the raw tables
(``archive_trips.parquet``, ``ops_trips.parquet``, ``weather_payloads.parquet``
and ``weather_files.parquet``) and returns a lazy ``DataFrame``.
"""
