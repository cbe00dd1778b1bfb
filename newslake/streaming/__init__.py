"""Structured Streaming jobs: Bronze ingest, Silver upsert, Gold refresh, monitors."""
