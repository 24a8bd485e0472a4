"""Readers and writers: CSV, catalog tables, SQL databases and scratch storage."""
