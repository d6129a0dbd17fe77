"""DataFrame -> DataFrame steps: message parsing, lookups, enrichment, marts and checks."""
