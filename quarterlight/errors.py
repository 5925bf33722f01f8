"""Exceptions raised by jobs. Each message identifies what is missing or invalid."""


class JobError(Exception):
    """Base class for job failures that the user can fix."""


class MissingInputError(JobError, FileNotFoundError):
    """Raised when an input file, folder or table doesn't exist."""


class InvalidInputError(JobError, ValueError):
    """Raised when a setting or an input's structure is invalid."""


class EmptyCoreError(JobError):
    """Raised when the dataset is requested before the core tables are populated."""


class TooFewRowsError(JobError):
    """Raised when the dataset has too few labelled rows to train on."""


class VendorError(JobError, ConnectionError):
    """Raised when the vendor fails to return data required to start a download."""


class ConcurrentWriteError(JobError, FileExistsError):
    """Raised when another process has written to the store since it was opened."""
