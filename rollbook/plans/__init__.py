"""Batch jobs for university records, composed from the operators and sources."""
