"""Batch jobs that write tables: the monthly refresh, layer builds, publishing and incremental updates."""
