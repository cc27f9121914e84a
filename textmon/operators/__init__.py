"""Reusable DataFrame transformations that depend on column names but not on storage paths."""
