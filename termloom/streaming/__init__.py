"""Structured Streaming jobs that incrementally update documents, indexes, search results and alerts."""
