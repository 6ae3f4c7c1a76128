"""Readers for Parquet tables, raw CSV exports and the daily JSON drop folders."""
