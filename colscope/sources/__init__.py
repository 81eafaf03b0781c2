"""Readers for the source tables, metadata documents and catalog tables, and file sinks."""
