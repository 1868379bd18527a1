"""A commit log of numbered JSON files, used to commit all data that the library stores."""

import json
from bisect import bisect_left
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from quartercast.sources.files import SharedPath


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has written to the same location first."""


class JournalEntry(NamedTuple):
    """A single journal record. Entry 0 has no content and represents an empty journal."""

    number: int
    content: dict[str, Any]


class Journal:
    """An append-only log of immutable, atomically written entries.

    Writers write data to new folders and then commit those folders here, so a crash at any point
    leaves either the old state or the new one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = SharedPath(spark, path)

    def latest(self) -> JournalEntry:
        """Return the latest entry. Numbers are contiguous, so no folder listing is needed."""
        limit = 1
        while not self._is_free(limit):
            limit *= 2
        return self.entry(
            bisect_left(range(limit), True, limit // 2 + 1, key=self._is_free) - 1
        )

    def entry(self, number: int | None) -> JournalEntry:
        """Return the entry with the given number, or the latest entry if ``number`` is None."""
        if number is None:
            return self.latest()
        return JournalEntry(
            number, json.loads(self._file(number).read_text()) if number else {}
        )

    def record(self, content: dict[str, Any], after: JournalEntry) -> JournalEntry:
        """Commit the entry that follows ``after``; raise ``ConcurrentWriteError`` if it exists."""
        number = after.number + 1
        try:
            self._file(number).create_text(json.dumps(content))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another run has written to {self._folder}"
            ) from error
        return JournalEntry(number, content)

    def _is_free(self, number: int) -> bool:
        return not self._file(number).is_file()

    def _file(self, number: int) -> SharedPath:
        return self._folder / f"{number:012d}.json"
