"""Structured Streaming jobs: the archive, silver calls, gold windows and alerts."""
