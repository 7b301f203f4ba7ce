"""Exceptions that callers can handle."""


class InvalidInput(ValueError):
    """Raised when an input table is invalid."""


class MissingArtifact(FileNotFoundError):
    """Raised when a required model, record or table has not been published."""


class ExportVerificationError(RuntimeError):
    """Raised when the data read back from an export does not match the rows that were written."""
