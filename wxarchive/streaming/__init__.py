"""Incremental loading of landed observation files with Structured Streaming."""
