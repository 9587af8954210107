"""Readers and writers with fixed schemas."""

from chordstats.sources.tables import read_table, table_path
