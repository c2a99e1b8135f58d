"""Readers and writers for feeds, meter log directories, Parquet tables and the catalog."""
