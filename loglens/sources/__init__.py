"""Readers and writers: Parquet tables, raw text logs, reports and daily files."""
