"""Readers and writers for Parquet, CSV, chart JSON, saved models and updatable tables."""
