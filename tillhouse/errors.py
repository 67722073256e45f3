"""Custom exceptions raised by the library."""


class DataError(Exception):
    """Raised when data violates a constraint that the job must not bypass."""


class UnknownSourceError(LookupError):
    """Raised when a source name is not tracked in the watermark table."""
