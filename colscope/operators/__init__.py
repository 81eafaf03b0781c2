"""DataFrame operators: profiling, enrichment, catalog loading, search and review."""
