"""Readers of the stored tables and a small versioned table store for job outputs."""

from authlens.sources.tables import read_table, read_stream

__all__ = ["read_table", "read_stream"]
