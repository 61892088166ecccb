"""Structured Streaming jobs: archive ingest and staging of the extraction log."""
