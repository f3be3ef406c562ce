"""Lightweight models trained on catalog data to suggest values missing from a shop's catalog."""
