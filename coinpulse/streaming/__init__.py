"""Structured Streaming versions of the pipeline: landed rows are processed as they arrive."""
