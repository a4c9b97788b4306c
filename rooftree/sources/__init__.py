"""Readers and writers for input tables, wide CSV, JSON snapshots, stored tables and relational databases."""
