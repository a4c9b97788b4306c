"""Structured Streaming jobs for delivered files and the record-level update feed."""
