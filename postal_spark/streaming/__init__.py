"""Structured Streaming jobs: lookup enrichment, deduplication, windowed counts,
miss tracking and loading releases as they land."""
