"""Structured Streaming ingestion of landed sales files."""
