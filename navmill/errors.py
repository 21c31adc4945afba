"""Exceptions for invalid input that the caller can correct."""


class InputError(ValueError):
    """Raised when a required file, table or column is missing or invalid."""
