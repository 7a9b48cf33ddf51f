"""Readers and writers: Parquet tables, CSV, JSON documents, JDBC, workbooks, payload fetchers."""
