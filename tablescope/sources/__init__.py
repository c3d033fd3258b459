"""Readers and writers: Parquet tables, uploaded files, JDBC databases, SQLite files, workbooks."""
