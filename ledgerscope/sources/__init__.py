"""Readers and writers for catalog tables, CSV files and job-managed Parquet tables."""
