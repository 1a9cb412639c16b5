"""Structured Streaming forms of the cleaning jobs."""
