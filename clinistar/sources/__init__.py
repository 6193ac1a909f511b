"""Readers: Parquet source tables, CSV extracts and the raw-zone inventory."""
