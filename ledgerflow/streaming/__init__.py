"""Structured Streaming jobs: continuous ingest and refresh of the month-end tables."""
