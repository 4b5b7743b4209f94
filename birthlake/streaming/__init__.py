"""Structured Streaming versions of ingestion, loading and monitoring."""
