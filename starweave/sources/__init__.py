"""Readers and writers: tables, CSV, partitioned Parquet layouts, JDBC, workbooks."""
