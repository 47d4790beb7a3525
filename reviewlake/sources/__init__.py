"""Readers and writers: Parquet tables, text lines, record lines and key/value report folders."""
