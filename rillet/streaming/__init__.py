"""Streaming runners and restartable jobs on Structured Streaming."""
