"""Document sinks: search clusters, Parquet-backed indices, Spark tables and request files."""
