"""Exceptions that callers are expected to catch and handle individually."""

from collections.abc import Iterable, Mapping


class WarehouseError(Exception):
    """Base error for aborted jobs. Previously published data remains readable."""


class MissingFeedError(WarehouseError):
    """Raised when one or more feed files are missing."""

    def __init__(self, paths: Iterable[str]):
        self.paths = tuple(paths)
        super().__init__(f"missing feed files: {', '.join(self.paths)}")


class MissingColumnError(WarehouseError):
    """Raised when a source file is missing columns required by its feed schema."""

    def __init__(self, path: str, columns: Iterable[str]):
        self.columns = tuple(columns)
        super().__init__(f"{path} lacks the columns {', '.join(self.columns)}")


class MalformedFileError(WarehouseError):
    """Raised when a source file cannot be parsed as a table."""

    def __init__(self, path: str, reason: str):
        super().__init__(f"{path} has {reason}")


class InvalidDateError(WarehouseError):
    """Raised when source data contains invalid create, start or end dates."""

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(counts)
        details = ", ".join(
            f"{column} ({count} rows)" for column, count in self.counts.items()
        )
        super().__init__(f"invalid dates in {details}")


class MissingTableError(WarehouseError):
    """Raised when required upstream tables have not been loaded."""

    def __init__(self, folder: str, tables: Iterable[str]):
        self.tables = tuple(tables)
        super().__init__(f"tables not loaded yet in {folder}: {', '.join(self.tables)}")
