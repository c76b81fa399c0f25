"""Exceptions that callers are expected to handle."""

from collections.abc import Sequence


class InvalidRequest(ValueError):
    """Raised when an analysis is requested with invalid arguments."""


class UnknownId(InvalidRequest):
    """Raised when a request references users or products that have no reviews."""

    def __init__(self, column: str, ids: Sequence[str]) -> None:
        super().__init__(f"no review has {column} {', '.join(map(repr, ids))}")
        self.column = column
        self.ids = list(ids)
