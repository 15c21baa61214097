"""Readers: stored Parquet tables and spreadsheet workbooks."""
