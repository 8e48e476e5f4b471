"""Streaming jobs that update tables incrementally and correct them for late-arriving data."""
