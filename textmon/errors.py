"""Exceptions raised when a job's input is missing or invalid."""


class SchemaError(ValueError):
    """A required column is missing from a table or has the wrong type."""


class DataCheckError(ValueError):
    """A table failed a data quality check that the job is configured to enforce."""


class ModelError(ValueError):
    """A model is missing, cannot be fitted, or does not meet the release criteria."""


class StageError(RuntimeError):
    """Required output from an upstream stage is missing or was built from different input."""
