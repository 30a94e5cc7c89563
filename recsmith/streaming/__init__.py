"""Structured Streaming jobs: rating-log ingest, running play totals, review month counts."""
