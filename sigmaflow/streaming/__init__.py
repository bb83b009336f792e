"""Structured Streaming ingestion of landed download batches."""
