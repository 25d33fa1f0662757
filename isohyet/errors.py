"""Exceptions that abort a job."""

from pyspark.sql import DataFrame


class GateError(RuntimeError):
    """Raised when incomplete or invalid data must block the next step. ``findings`` contains all violations."""

    def __init__(self, message: str, findings: DataFrame | None = None):
        super().__init__(message)
        self.findings = findings


class ArchiveUnavailable(RuntimeError):
    """Raised when the weather archive fails its health check."""


class WriteConflictError(RuntimeError):
    """Raised when a concurrent writer modified the table first. No data is lost, and the job is safe to retry."""
