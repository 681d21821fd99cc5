"""Scans of the input tables and files, and parallel ingest of remote files."""
