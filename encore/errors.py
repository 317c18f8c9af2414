"""Exception raised by jobs on invalid input."""


class InputError(ValueError):
    """Raised when a source, column, stored model or setting is missing or invalid."""
