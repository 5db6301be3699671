"""Readers for the catalog, settings and feed files."""
