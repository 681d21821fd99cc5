"""Structured Streaming forms of the enrichment, manifest and weather jobs."""
