"""Exceptions raised by tierhouse."""


class TierhouseError(Exception):
    """Base class for all tierhouse exceptions."""


class UnknownSource(TierhouseError, ValueError):
    """The source ID does not exist in the control table."""


class IncompleteRegistration(TierhouseError, ValueError):
    """A registration is missing a required field."""


class SourceReadError(TierhouseError):
    """A source has no files, uses an unknown format, or is missing its required watermark column."""


class LoadStopped(TierhouseError):
    """A multi-source job was aborted after a source failed; `results` holds the partial results."""

    def __init__(self, message: str, results: list):
        super().__init__(message)
        self.results = results


class InvalidRuleError(TierhouseError, ValueError):
    """A rule set cannot be parsed, or references a table or column that does not exist."""


class DataQualityError(TierhouseError):
    """The data failed a blocking data quality check."""


class SchemaConflictError(TierhouseError):
    """A column has two types that cannot be widened to a common type."""


class MergeConflictError(TierhouseError):
    """Multiple source rows in a batch match the same target row."""


class VersionNotFoundError(TierhouseError, ValueError):
    """The table version does not exist or is no longer retained."""


class ConcurrentWriteError(TierhouseError):
    """A concurrent writer committed first."""
