"""Readers for monthly Parquet files, CSV files and datasets."""
