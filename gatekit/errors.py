"""Exceptions raised when data fails validation."""


class DataError(Exception):
    """Base class for errors caused by invalid data rather than by the job itself."""


class SchemaError(DataError, ValueError):
    """The input is missing required columns or has types incompatible with the target table."""


class QualityGateError(DataError):
    """A batch or file failed its quality gate and was not loaded."""


class DataTestError(DataError):
    """A stored table failed one of its data tests."""
