"""Continuous ingestion and summary upkeep with Structured Streaming."""
