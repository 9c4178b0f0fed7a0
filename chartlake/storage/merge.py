"""Crash-safe, exactly-once rewrites of table partitions.

A rewrite reads the partitions it overwrites, so it cannot be recomputed after a partial write.
New partitions are therefore written to the table's ``_staged`` directory, which readers ignore,
and then copied into the table. The next rewrite completes any interrupted copy.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from chartlake.operators.frames import cached, distinct_values
from chartlake.storage.ledger import Ledger
from chartlake.storage.table import TablePart, Table

# Called with the existing rows and the incoming changes.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def merge_batch(
    table: Table,
    batch: str,
    changes: DataFrame,
    merge_fn: MergeFunction,
    find_affected: MergeFunction | None = None,
) -> None:
    """Overwrite the partitions affected by a batch with ``merge_fn(existing, changes)``.

    A batch whose name is already committed is skipped. ``changes`` must include the table's
    partition column. If changes can affect rows in other partitions, pass ``find_affected`` to
    select those existing rows.
    """
    ledger = finish_rewrite(table)
    if ledger.has(batch):
        return
    if ledger.get("is_new") or not table.partitions():
        # The initial load needs no staging: there is no data to lose, and a retry starts over.
        ledger.record(is_new=True)
        table.replace_all(merge_fn(table.empty(), changes))
        ledger.record(batch, is_new=False)
        return
    with cached(changes):
        affected = changes.select(table.partition_by)
        if find_affected:
            affected = affected.union(
                find_affected(table.read(), changes).select(table.partition_by)
            )
        partitions = distinct_values(affected, table.partition_by)
        rewrite_partitions(
            table, partitions, lambda existing: merge_fn(existing, changes), batch
        )


def rewrite_partitions(
    table: Table,
    partitions: Collection,
    transform: Callable[[DataFrame], DataFrame],
    batch: str | None = None,
) -> None:
    """Rewrite the given partitions with ``transform``. A named batch is applied only once.

    Successive batches reuse the staging directory. An unnamed rewrite clears it afterwards.
    """
    ledger = finish_rewrite(table)
    if ledger.has(batch):
        return
    if partitions:
        rewritten = transform(table.read_partitions(partitions))
        table.check_fit(rewritten)
        _staging_part(table).overwrite(rewritten)
    if partitions or batch:
        ledger.record(batch, staged=[str(partition) for partition in partitions])
        finish_rewrite(table)
    if partitions and not batch:
        _staging_part(table).overwrite(table.empty())


def finish_rewrite(table: Table) -> Ledger:
    """Copy any pending staged partitions into the table and return its ledger."""
    ledger = Ledger(table)
    if staged_partitions := ledger.get("staged"):
        table.replace_partitions(_staging_part(table).read(), staged_partitions)
        ledger.record(staged=[])
    return ledger


def _staging_part(table: Table) -> TablePart:
    return table.part("_staged/rows")
