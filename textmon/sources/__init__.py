"""Readers and writers for tables, text files, reports and saved state."""
