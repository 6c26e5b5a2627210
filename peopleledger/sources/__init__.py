"""Readers and writers: Parquet tables, CSV and JSON landing files, clustered layouts."""
