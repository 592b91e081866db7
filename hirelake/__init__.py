"""Spark jobs that turn landed job postings into analysis-ready tables."""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
