"""Coordinate streaming appends with batch jobs that reload a table's date partitions."""

import datetime as dt
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from chartlake.storage.ledger import Ledger
from chartlake.storage.merge import finish_rewrite
from chartlake.storage.table import Table


class StreamProgress:
    """Track the last started micro-batch and the batch at which each date was reloaded."""

    def __init__(self, table: Table):
        self._table = table

    def has_stream(self) -> bool:
        """Return whether a stream has ever started writing to the table."""
        return Ledger(self._table).get("begun") is not None

    def is_done(self, batch_id: int) -> bool:
        """Return whether a micro-batch has been committed."""
        return Ledger(self._table).has(f"stream_{batch_id}")

    @contextmanager
    def batch(self, batch_id: int) -> Iterator[tuple[bool, dict[str, int]]]:
        """Mark a micro-batch as started on entry and as committed on success.

        Yields whether the batch is a replay, and a mapping from each reloaded date to the last
        batch whose files the reload replaced.
        """
        ledger = finish_rewrite(self._table)
        is_replay = ledger.get("begun") == batch_id
        ledger.record(begun=batch_id)
        yield is_replay, ledger.get("reloaded", {})
        ledger.record(f"stream_{batch_id}")

    @contextmanager
    def reloading(self, dates: Collection[dt.date]) -> Iterator[None]:
        """Track a reload of the given dates.

        Dates are recorded up front, as even a failed reload may write files ahead of the stream.
        """
        ledger = finish_rewrite(self._table)
        batch_id = ledger.get("begun")
        date_keys = [str(date) for date in dates]
        if batch_id is not None:
            ledger.record(
                reloaded=dict.fromkeys(date_keys, -1) | ledger.get("reloaded", {})
            )
        yield
        if batch_id is not None:
            ledger.record(
                reloaded=ledger.get("reloaded") | dict.fromkeys(date_keys, batch_id)
            )
