"""Readers and writers: declared schemas, Parquet inputs, text exports, the landing zone and stored tables."""
