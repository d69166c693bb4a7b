"""Whole jobs: read tables from a data folder, run operators, store results."""
