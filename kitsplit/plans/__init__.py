"""Transformations from bundle sales (parents) to item rows (children). None modifies a table."""
