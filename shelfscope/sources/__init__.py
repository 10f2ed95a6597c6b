"""Readers for snapshot files and writers for the model tables."""
