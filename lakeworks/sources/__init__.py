"""Readers: Parquet tables with declared schemas, landed files, JDBC."""
