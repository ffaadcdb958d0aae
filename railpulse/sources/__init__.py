"""Sources and sinks: raw Parquet tables, landed feed responses, JDBC."""
