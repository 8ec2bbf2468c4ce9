"""Schemas and I/O for tables, CSV exports and small JSON files."""
