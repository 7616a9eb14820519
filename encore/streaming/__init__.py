"""Structured Streaming jobs that land and summarise responses and pages as they arrive."""
