"""Execution plan utilities: lineage truncation, caching and broadcast sizing."""
