"""Append-only log of per-key state, with efficient lookups for long-running streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.frames import build_range_filter
from chartlake.operators.joins import join_on_keys
from chartlake.storage.lake import Lake
from chartlake.storage.merge import rewrite_partitions


class BatchLog:
    """An append-only table queried by a numeric key.

    Each batch writes a small file, so batches are partitioned into segments. Each full segment is
    compacted once into a few files sorted by the key.
    """

    batches_per_segment = 128

    def __init__(self, lake: Lake, name: str, columns: str, key: str):
        self.table = lake.table(
            name, f"{columns}, batch_id bigint, segment int", "segment"
        )
        self._key = key

    def record(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return all logged rows for its keys, each with its ``batch_id``.

        A replayed batch is appended again, so callers must tolerate duplicates.
        """
        segment, offset = divmod(batch_id, self.batches_per_segment)
        if segment > 0 and offset == 0:
            self._pack(segment - 1)
        batch_columns = {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "segment": F.lit(segment),
        }
        self.table.append(rows.withColumns(batch_columns))
        # For keys that increase over time, such as run IDs, the range filter skips older files.
        candidates = self.table.read().filter(build_range_filter(rows, self._key))
        keys = rows.select(self._key).distinct()
        return join_on_keys(candidates, keys, [self._key], "left_semi").drop("segment")

    def _pack(self, segment: int) -> None:
        def deduplicate_and_sort(df: DataFrame) -> DataFrame:
            return df.distinct().orderBy(self._key)

        rewrite_partitions(
            self.table, [segment], deduplicate_and_sort, f"packed_{segment}"
        )
