"""Sources and sinks: declared JSON datasets, Parquet tables and message topics."""
