"""Readers and writers: tables, delimited and text files, message topics,
JDBC and partitioned Parquet sinks."""
