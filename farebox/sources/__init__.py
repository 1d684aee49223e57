"""Sources and sinks: Parquet and JSON folders, JDBC databases, marts and the catalog."""
