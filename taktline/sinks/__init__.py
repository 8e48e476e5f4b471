"""Idempotent writers for Parquet tables and database tables."""
