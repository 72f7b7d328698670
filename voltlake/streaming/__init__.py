"""Structured Streaming jobs, each restartable from its checkpoint."""
