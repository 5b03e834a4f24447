"""Readers (log CSV, plain text, Parquet tables), writers and shared storage helpers."""
