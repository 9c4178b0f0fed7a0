"""Bounded-space online best-fit: pack pieces as they arrive, with a fixed number of open bins."""

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chartlake.llm.batches import map_batches
from chartlake.llm.corpus import shard_count
from chartlake.llm.tokens import Vocabulary, token_pieces

SEQUENCE_TOKENS = 4096
MAX_OPEN_BINS = 256
SHARD_BYTES = 32 * 2**20


class OpenBins:
    """Up to ``max_open_bins`` open bins, indexed by a bitset of their free capacities."""

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._free_spaces = 0
        self._bins_by_free_space: dict[int, deque[int]] = defaultdict(deque)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting open bin and return the bin id and offset.

        If none fits, open a new bin, first closing the fullest one if the limit would be
        exceeded. Ties between equally full bins are broken in FIFO order.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece needs 1 to {self._capacity} tokens, not {length}"
            )
        if fit_mask := self._free_spaces >> length:
            free = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(_lowest_set_bit(self._free_spaces))
            free, bin_id = self._capacity, self._opened
            self._opened += 1
        if free > length:
            self._bins_by_free_space[free - length].append(bin_id)
            self._free_spaces |= 1 << (free - length)
            self._open += 1
        return bin_id, self._capacity - free

    def _take(self, free: int) -> int:
        bins = self._bins_by_free_space[free]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free
        self._open -= 1
        return bins.popleft()


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    max_open_bins: int = MAX_OPEN_BINS,
    lane_bytes: int = SHARD_BYTES,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of at most ``capacity`` tokens.

    Returns the ``token_pieces`` columns plus ``ids_crc32``, ``sequence_id`` and ``offset``; see
    ``token_pieces`` for edge cases. If ``with_ids`` is false, token ids are dropped before the
    shuffle and only the layout is returned. ``lane_bytes`` is the target shard size.
    """
    pieces = token_pieces(docs, vocabulary, capacity).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    num_shards = shard_count(docs, lane_bytes)
    packed = pack_online(
        pieces if with_ids else pieces.drop("ids"), num_shards, capacity, max_open_bins
    )
    return packed.select(sorted(packed.columns, key=lambda name: name == "ids"))


def pack_online(
    pieces: DataFrame,
    lanes: int,
    capacity: int = SEQUENCE_TOKENS,
    max_open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    A hash of these three columns assigns each piece to one of ``lanes`` shards and orders it
    within that shard, so sources and duplicates are interleaved and the layout is independent of
    input partitioning and order. Each shard is one task whose only state is its open bins.
    Offsets are contiguous from 0. Existing ``sequence_id`` and ``offset`` columns are replaced;
    other columns pass through. A null, zero or over-capacity length raises an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    layout_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, max_open_bins)
        for batch in batches:
            placements = [
                bins.place(length or 0) for length in batch["length"].to_pylist()
            ]
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_ids = pa.array(batch["sequence_id"].to_numpy() + bin_ids * lanes)
            packed = batch.drop_columns("sequence_id").append_column(
                "sequence_id", sequence_ids
            )
            yield packed.append_column("offset", pa.array(offsets))

    piece_hash = F.xxhash64("doc_id", "piece", "length")
    # Sequence ids are interleaved across shards, so a shard's id is also its first sequence id.
    sharded = pieces.withColumn("sequence_id", F.pmod(piece_hash, F.lit(lanes)))
    partitioned = sharded.repartitionById(lanes, F.col("sequence_id").cast("int"))
    schema = StructType([*pieces.schema, *layout_fields])
    return map_batches(
        partitioned.sortWithinPartitions(piece_hash), pack_partition, schema
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
