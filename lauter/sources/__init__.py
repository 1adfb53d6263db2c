"""Sources and sinks: the paginated API, bronze directories, Parquet tables and scratch space."""
