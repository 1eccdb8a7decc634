"""Exceptions that stop a batch. Each is raised only after its diagnostics have been persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame


class BatchFailedError(RuntimeError):
    """A batch was fully processed but failed its checks."""


class FileValidationError(BatchFailedError):
    """Some files in a batch failed validation. ``failed`` holds the ``file_path`` and ``verdict`` of each."""

    def __init__(self, message: str, failed: DataFrame) -> None:
        super().__init__(message)
        self.failed = failed


class StaleChangeSetError(BatchFailedError):
    """A change set was built against a different version of the history table than the merge target."""


class BatchAlreadyFinishedError(RuntimeError):
    """A batch was finished by an earlier run and will not be overwritten."""
