"""Structured Streaming versions of the catalog load, catalog search and column counts."""
