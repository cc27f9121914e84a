"""Test data, assertion helpers and single-machine reference implementations of the jobs."""
