"""Exceptions raised to abort a job."""


class ChargelakeError(Exception):
    """Base class for errors raised by this library."""


class MissingInputError(ChargelakeError):
    """Raised when a required directory, table or column does not exist."""


class DataQualityError(ChargelakeError):
    """Raised when rows fail a blocking data quality check."""
