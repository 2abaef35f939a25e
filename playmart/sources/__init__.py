"""Readers for raw JSON files and Parquet datasets, and type casting for raw records."""
