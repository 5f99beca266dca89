"""Readers and writers for CSV, JSON and Markdown source files, Parquet tables and shared scratch space."""
