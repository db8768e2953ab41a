"""Utilities that preserve parallelism on skewed data."""
