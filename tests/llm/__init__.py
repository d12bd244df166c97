"""Corpus operator tests. All texts, pages and conversations used in them are synthetic."""
