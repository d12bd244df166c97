"""Catalogue-only transformations: weights, price history, data quality and bundle structure."""
