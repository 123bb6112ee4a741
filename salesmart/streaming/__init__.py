"""Structured Streaming jobs that maintain the stored tables incrementally."""
