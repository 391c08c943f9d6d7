"""Structured Streaming jobs that keep the fact table and its derived tables current."""
