"""Exceptions for failures that the user can act on."""


class TailwatchError(Exception):
    """Base class for all errors raised explicitly by this library."""


class ConfigError(TailwatchError, ValueError):
    """A parameter is out of range."""


class SchemaError(TailwatchError):
    """A required column is missing or has an incompatible type."""


class InvalidInputError(TailwatchError):
    """The input has invalid rows that cannot be skipped, e.g. a malformed line in strict mode."""


class StoreError(TailwatchError):
    """An output folder is not in the state that the job requires."""
