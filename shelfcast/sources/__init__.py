"""Readers that load stored tables, raw exports and API responses into typed DataFrames."""
