"""Exceptions for missing or invalid job input."""


class MissingTableError(FileNotFoundError):
    """A required table or file is missing or was only partially written."""


class InvalidInputError(ValueError):
    """The input exists but is unusable: missing columns, unparseable dates or too few rows."""
