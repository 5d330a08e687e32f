"""Readers of the landed tables and table sinks."""
