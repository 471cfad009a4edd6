"""Readers and writers: declared-schema raw tables, CSV, Parquet and catalog staging tables."""
