"""Commit metadata that a table's writer persists between batches."""

import json
from typing import Any

from chartlake.storage.table import Table


class Ledger:
    """A small key-value store in a table's ``_ledger`` directory, updated atomically.

    Writes alternate between two files and readers use the latest complete revision, so an
    interrupted write preserves the previous state. Batches are identified by name. Those named
    ``FEED_NUMBER`` arrive in increasing order, so only each feed's high-water mark is stored and
    the ledger stays bounded for long-running streams.
    """

    def __init__(self, table: Table):
        self._files = table.files
        self._folder = f"{table.path}/_ledger"
        states = filter(
            None, (self._files.read_note(f"{self._folder}/{slot}") for slot in (0, 1))
        )
        initial = {"revision": 0, "batches": {}}
        self._values = max(
            map(json.loads, states), key=lambda s: s["revision"], default=initial
        )

    def get(self, key: str, default: Any = None) -> Any:
        """Return the value stored for ``key``, or ``default`` if it is missing."""
        return self._values.get(key, default)

    def has(self, batch: str | None) -> bool:
        """Return whether a batch has been committed; always false for an unnamed batch."""
        if batch is None:
            return False
        feed, batch_number = _parse_batch_name(batch)
        return self._values["batches"].get(feed, -1) >= batch_number

    def batches(self) -> list[str]:
        """Return the committed batch names, collapsing a feed's numbered batches to ``FEED_``."""
        return list(self._values["batches"])

    def record(self, batch: str | None = None, **updates: Any) -> None:
        """Atomically store ``updates`` and mark ``batch``, if given, as committed."""
        batches = self._values["batches"] | dict(
            [_parse_batch_name(batch)] if batch else []
        )
        revision = self._values["revision"] + 1
        new_state = self._values | updates | {"revision": revision, "batches": batches}
        self._files.write_note(f"{self._folder}/{revision % 2}", json.dumps(new_state))
        self._values = new_state


def _parse_batch_name(batch: str) -> tuple[str, int]:
    feed, _, suffix = batch.rpartition("_")
    return (f"{feed}_", int(suffix)) if suffix.isdigit() else (batch, 0)
