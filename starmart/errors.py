"""Custom exceptions raised by jobs."""


class LoadError(Exception):
    """Raised when a job cannot continue. The message gives the reason."""


class HeaderMismatch(LoadError):
    """Raised when a CSV export is missing a column declared in its table schema."""


class CheckFailed(LoadError):
    """Raised when one or more data quality checks fail."""
