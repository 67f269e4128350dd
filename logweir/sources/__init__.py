"""Readers and writers for JSON Lines files, partitioned Parquet exports and tables with atomic commits."""
