"""Readers for the input tables, from Parquet files, file streams and databases."""
