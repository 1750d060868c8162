"""Readers: tables, text lines, topics, lookup hashes and sequences."""

from eventlane.sources.tables import read_table

__all__ = ["read_table"]
