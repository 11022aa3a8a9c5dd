"""Readers for source data: delimited extract files and Parquet snapshots."""
