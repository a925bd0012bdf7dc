"""Readers for source data: Parquet tables, workbooks, packed exports and CSV time series."""
