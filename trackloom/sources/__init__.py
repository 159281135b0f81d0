"""Readers and writers for input tables, CSV files, page stores and published datasets."""
