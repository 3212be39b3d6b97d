"""Structured Streaming versions of the ingestion and audit jobs."""
