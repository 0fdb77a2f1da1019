"""Readers for files, catalog tables and landed HTTP responses."""
