"""Readers and writers for Parquet tables, sensor folders, databases and job output folders."""
