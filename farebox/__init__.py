"""farebox: Spark-native trip analytics.

Loads taxi trips from Parquet and JDBC sources and weather observations from
JSON, cleans and deduplicates trips, rolls them up by day and hour, joins daily
totals to weather, publishes partitioned mart tables and answers reports over
them.  Every operator is a ``DataFrame -> DataFrame`` function built from
native Spark expressions, so Catalyst plans the work and it runs unchanged on
one laptop core or a thousand executors.
"""

__all__ = ["session"]
