"""Stateful processing of delivered files: a batch-by-batch store and
Structured Streaming jobs over files as they land."""
