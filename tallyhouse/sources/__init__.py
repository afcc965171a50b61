"""Readers and writers for Parquet tables, CSV files, workbooks, report folders and updatable tables."""
