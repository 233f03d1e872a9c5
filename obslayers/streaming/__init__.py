"""Structured Streaming versions of ingestion and the gold tables."""
