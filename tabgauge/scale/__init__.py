"""Ordering, join and persistence utilities that distribute large or skewed data across tasks."""
