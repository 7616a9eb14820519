"""Readers of the landed tables and lookup files, and the snapshot sinks."""
