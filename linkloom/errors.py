"""Exceptions that abort a job. Messages include counts and reasons, but never payloads."""


class LinkloomError(Exception):
    """Base class for all exceptions explicitly raised by this library."""


class SettingsError(LinkloomError, ValueError):
    """The job configuration is invalid."""


class MissingInputError(LinkloomError, FileNotFoundError):
    """A required input file or table does not exist."""


class RegistryError(LinkloomError):
    """The source registry is incomplete or is not a one-to-one mapping."""


class MalformedInputError(LinkloomError):
    """Malformed lines were found in strict mode."""


class ReconciliationError(LinkloomError):
    """Output row counts do not reconcile with input line counts."""


class PublishConflictError(LinkloomError):
    """A concurrent writer published a version of the table first."""
