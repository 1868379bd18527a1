"""A lease-based lock for an output folder. The lock expires if its holder is killed."""

from __future__ import annotations

import threading
import time
from contextlib import suppress

from pyspark.sql import SparkSession

from quartercast.sources.journal import ConcurrentWriteError, JournalEntry, Journal

DEFAULT_LEASE_SECONDS = 60.0
_RENEWALS_PER_LEASE_PERIOD = 4


class Lease:
    """Context manager that grants exclusive access to one run at a time.

    The holder renews the lease in a background thread. A competing run raises
    ``ConcurrentWriteError`` if it sees a renewal, or acquires the lease after a full lease period
    without one. No timestamps are compared across machines, so clock skew has no effect.
    """

    def __init__(
        self, spark: SparkSession, path: str, seconds: float = DEFAULT_LEASE_SECONDS
    ) -> None:
        self._path = path
        self._journal = Journal(spark, path)
        self._seconds = seconds
        self._entry = JournalEntry(0, {})
        self._writing = threading.Lock()
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)

    def __enter__(self) -> Lease:
        self._entry = self._await_vacancy()
        self.renew()
        self._renewer.start()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._released.set()
        self._renewer.join()
        with suppress(ConcurrentWriteError):
            self._hold_for(0)

    def renew(self) -> None:
        """Renew the lease now; raise ``ConcurrentWriteError`` if another run has acquired it."""
        self._hold_for(self._seconds)

    def _hold_for(self, seconds: float) -> None:
        with self._writing:
            self._entry = self._journal.record({"seconds": seconds}, after=self._entry)

    def _keep_renewing(self) -> None:
        with suppress(ConcurrentWriteError):
            while not self._released.wait(self._seconds / _RENEWALS_PER_LEASE_PERIOD):
                self.renew()

    def _await_vacancy(self) -> JournalEntry:
        initial_entry = latest_entry = self._journal.latest()
        lease_seconds = initial_entry.content.get("seconds", 0)
        deadline = time.monotonic() + lease_seconds
        while latest_entry == initial_entry and time.monotonic() < deadline:
            time.sleep(min(1.0, lease_seconds / _RENEWALS_PER_LEASE_PERIOD))
            latest_entry = self._journal.latest()
        if latest_entry != initial_entry and latest_entry.content["seconds"]:
            raise ConcurrentWriteError(f"Another run holds {self._path}")
        return latest_entry
