"""Readers for Parquet tables, download folders, ZIP archives and CSV logs."""
