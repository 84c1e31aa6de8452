"""Approximate queries: distinct counts, quantiles, heavy hitters and set similarity."""
