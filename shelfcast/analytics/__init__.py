"""Analytical queries over catalogs, feeds and saved states."""
