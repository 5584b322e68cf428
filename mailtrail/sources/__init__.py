"""Readers of the landed feeds and stored tables, and the table sinks."""
