"""Readers and writers for raw text files, the service's Parquet tables, and versioned output tables."""
