"""Structured Streaming jobs that update stored tables incrementally and recover after restarts."""
