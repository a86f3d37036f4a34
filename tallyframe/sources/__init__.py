"""Readers and writers of files: declared and inferred CSV, multi-line CSV, zipped CSV,
spreadsheet workbooks, and CSV and Parquet sinks."""
