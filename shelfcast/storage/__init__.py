"""Atomically written directories and Parquet tables on the shared file system."""
