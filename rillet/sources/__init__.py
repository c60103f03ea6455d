"""Readers and writers: Parquet tables, text and delimited files, JDBC and catalog tables."""
