"""Scalar column expressions that return one value per input row."""
