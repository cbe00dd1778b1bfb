"""DataFrame -> DataFrame steps: enrichment, dedupe, upsert, marts and reports."""
