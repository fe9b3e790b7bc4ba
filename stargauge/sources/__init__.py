"""Readers, parsers and the versioned Parquet table store."""
