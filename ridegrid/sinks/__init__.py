"""Parquet dataset sinks that keep the stored rows distinct across loads."""
