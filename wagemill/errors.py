"""Exceptions that fail a job. Individual invalid records are quarantined and never raise."""


class JobError(RuntimeError):
    """Base class for data and configuration errors raised by this package."""


class EmptyInputError(JobError):
    """A required input has no rows or files."""


class RowCountError(JobError):
    """Row counts do not match between two stages."""


class TooManyRowsError(JobError):
    """A table that must be small, such as the model registry, exceeds its row limit."""


class StaleVersionError(JobError):
    """A writer's version is older than its target table's, typically after checkpoint loss."""
