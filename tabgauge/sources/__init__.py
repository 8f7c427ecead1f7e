"""Readers and writers for datasets, reports and incrementally maintained tables."""
