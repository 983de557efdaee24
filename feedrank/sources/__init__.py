"""Readers and writers: Parquet tables, the raw text corpus and JDBC stores."""
