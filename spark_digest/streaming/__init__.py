"""Structured Streaming jobs that update stored results exactly once, even across restarts."""
