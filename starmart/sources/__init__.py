"""Readers and writers: CSV exports, raw CSV lines, Parquet exports, databases and the stored warehouse."""
