"""Readers and writers: Parquet tables, CSV, GeoJSON."""
