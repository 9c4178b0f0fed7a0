"""Tables that are updated incrementally, without reprocessing earlier input."""

import itertools
from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame

from chartlake.errors import WriteRefusedError
from chartlake.storage.lake import Lake
from chartlake.storage.ledger import Ledger
from chartlake.storage.merge import MergeFunction, merge_batch


class IncrementalTable(ABC):
    """An aggregate table updated incrementally by a batch or streaming job.

    ``seed`` maps each entry to a partial aggregate, and ``fold`` combines partial aggregates.
    ``fold`` is associative and commutative, so batch boundaries and arrival order do not matter.
    """

    name: str
    columns: str
    partition_by: str | None = None
    small_partitions = False

    def __init__(self, lake: Lake):
        small = self.small_partitions
        self.table = lake.table(self.name, self.columns, self.partition_by, small=small)

    @abstractmethod
    def seed(self, entries: DataFrame) -> DataFrame:
        """Map entries to the input rows for ``summarise``, without aggregating."""

    @abstractmethod
    def fold(self, df: DataFrame) -> DataFrame:
        """Combine partial aggregates or existing rows into table rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    @abstractmethod
    def merge(self, batch: str, partials: DataFrame) -> None:
        """Merge a named batch into the table. Replaying a batch is a no-op."""

    def summarise(self, partials: DataFrame) -> DataFrame:
        """Aggregate the output of ``seed`` into table rows, ignoring existing data."""
        return self.fold(partials)

    def require_sole_feed(self, feed: str) -> None:
        """Raise ``WriteRefusedError`` if another feed has written to the table.

        A second feed could deliver duplicate entries under different batch names. A feed is
        identified by the prefix of its batch names.
        """
        for batch in Ledger(self.table).batches():
            if not batch.startswith(f"{feed}_"):
                raise WriteRefusedError(
                    f"{self.table.path} has another feed, which merged {batch}"
                )


class PartitionedIncrementalTable(IncrementalTable):
    """An incremental table partitioned by date or week; batches rewrite affected partitions."""

    # Override if rows can move between partitions, to select affected rows for ``merge_batch``.
    displaced: MergeFunction | None = None

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, batch: str, partials: DataFrame) -> None:
        merge_batch(
            self.table, batch, self.summarise(partials), self._combine, self.displaced
        )

    def _combine(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        return self.fold(existing.unionByName(changes))


class MergeOnReadTable(IncrementalTable):
    """An incremental table whose keys can be updated at any time, so no partition is ever final.

    Each batch writes its own aggregate as a layer, and layers are merged on read. Tiered compaction
    merges every ``layers_per_tier`` layers of a tier into one layer of the next, so layer count and
    write amplification grow logarithmically with the number of batches. A layer becomes visible
    once it is committed to the ledger, and the directories of compacted layers are reused.
    """

    layers_per_tier = 8

    def read(self) -> DataFrame:
        layers = Ledger(self.table).get("layers", {})
        df = self._stacked(self.table.empty(), list(layers))
        return self.fold(df).select(df.columns) if len(layers) > 1 else df

    def merge(self, batch: str, partials: DataFrame) -> None:
        ledger = Ledger(self.table)
        if ledger.has(batch):
            return
        layers: dict[str, int] = ledger.get("layers", {})
        to_compact: list[str] = []
        for tier in itertools.count():
            tier_layers = [name for name in layers if layers[name] == tier]
            if len(tier_layers) < self.layers_per_tier - 1:
                break
            to_compact += tier_layers
        df = self.summarise(partials)
        self.table.check_fit(df)
        new_layer = next(
            name for n in itertools.count() if (name := f"layer-{n}") not in layers
        )
        self.table.part(new_layer).overwrite(
            self.fold(self._stacked(df, to_compact)) if to_compact else df
        )
        retained_layers = {
            name: layers[name] for name in layers if name not in to_compact
        }
        ledger.record(batch, layers=retained_layers | {new_layer: tier})

    def _stacked(self, df: DataFrame, layers: list[str]) -> DataFrame:
        layer_dfs = [self.table.part(name).read() for name in layers]
        return reduce(DataFrame.unionByName, layer_dfs, df)
