"""Readers and writers for input tables, raw text formats, job outputs and versioned tables."""
