"""Readers and writers for source tables, published datasets, CSV extracts and databases."""
