"""Exceptions that jobs raise to avoid writing potentially invalid data."""


class ChartlakeError(Exception):
    """Base class for all errors explicitly raised by this library."""


class InvalidDateError(ChartlakeError, ValueError):
    """A date parameter is not a valid date in YYYY-MM-DD format."""


class NoSnapshotsError(ChartlakeError):
    """No snapshots exist for the requested dates."""


class NoCategoriesError(ChartlakeError):
    """The landing store has no category list, so that every video would be uncategorised."""


class UnreadableFileError(ChartlakeError):
    """A snapshot file could not be read during a strict load."""


class WriteRefusedError(ChartlakeError):
    """The rows being written do not match the target table or the partitions to overwrite."""


class SharedStorageError(ChartlakeError):
    """A cluster session is not configured with a directory that all executors can access."""
