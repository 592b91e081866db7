"""Structured Streaming versions of the staging, enrichment and state jobs."""
