"""Readers and writers for input tables, CSV files, stored tables, scratch space and databases."""
