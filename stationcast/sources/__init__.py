"""Readers and writers: Parquet tables, raw logger directories, hourly CSV and updatable tables."""
