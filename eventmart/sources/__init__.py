"""Readers and writers for the landing folder, Parquet layers, catalog tables and scratch space."""
