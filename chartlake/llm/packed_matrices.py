"""Best-fit-decreasing packing of token ids into training matrices.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a sequence are split, and a segment tree over the free capacities finds the best-fitting
sequence for each piece in logarithmic time.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    map_batches,
    enumerate_groups,
    lengths_to_offsets,
    run_offsets,
)
from chartlake.llm.corpus import shard_count
from chartlake.llm.tokens import Vocabulary, token_pieces

SEQUENCE_TOKENS = 4096
SHARD_BYTES = 32 * 2**20
SEQUENCE_SCHEMA = (
    "shard int, sequence long, doc_ids array<long>, pieces array<int>, cu_seqlens array<int>, "
    "input_ids binary, position_ids binary"
)
_TOKENS_PER_BATCH = 2**20


class PackedMatrices(NamedTuple):
    """Packed sequences as arrays. ``cu_seqlens`` segments the flattened rows, padding included."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray


class CapacityTree:
    """A segment tree in which each node stores the maximum free bin capacity in its range."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)

    def mark(self, free: int, present: bool) -> None:
        """Record whether any bin has exactly this free capacity."""
        max_free = self._greatest
        node = self._leaves + free
        max_free[node] = free if present else 0
        while node := node // 2:
            max_free[node] = max_free[2 * node + 1] or max_free[2 * node]

    def tightest(self, length: int) -> int | None:
        """Return the smallest free capacity that fits a positive ``length``, or ``None``."""
        max_free, node = self._greatest, 1
        if max_free[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (max_free[2 * node] < length)
        return node - self._leaves


def best_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each length, in order, to the fullest bin that fits it and return the bin ids."""
    tree = CapacityTree(capacity)
    bins_by_free: dict[int, list[int]] = defaultdict(list)
    bin_ids, num_bins = [], 0
    for length in lengths:
        if (free := tree.tightest(length)) is None:
            free, bin_id = capacity, num_bins
            num_bins += 1
        else:
            bin_id = bins_by_free[free].pop()
            tree.mark(free, bool(bins_by_free[free]))
        if free > length:
            bins_by_free[free - length].append(bin_id)
            tree.mark(free - length, True)
        bin_ids.append(bin_id)
    return bin_ids


def pack_matrices(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` token ids, one row per sequence.

    Pieces are hash-partitioned into shards of about ``shard_bytes`` of text. Each shard is packed
    longest first, with ties broken by document and piece. ``input_ids`` is a matrix row of
    little-endian unsigned integers, as narrow as the vocabulary allows, padded with the EOS id.
    ``position_ids`` uses 16 bits per token and resets to 0 at each segment and at the padding.
    Segment ``i`` is piece ``pieces[i]`` of ``doc_ids[i]`` and spans ``cu_seqlens[i]`` to
    ``cu_seqlens[i + 1]``. See ``token_pieces`` for edge cases.
    """
    if not 0 < capacity <= 2**16:
        raise ValueError(
            "positions have 16 bits, so a sequence holds 1 to 65,536 tokens"
        )
    id_bytes = vocabulary.id_bytes()
    pad_id = vocabulary.end_id

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for pieces in _iter_packing_pools(batches, 4 * shard_bytes):
            for group, offsets in _group_by_sequence(pieces, capacity):
                yield _build_sequence_batch(
                    group, offsets, next_id, capacity, id_bytes, pad_id
                )
                next_id += len(offsets) - 1

    num_shards = shard_count(docs, shard_bytes)
    shard_id = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_shards)).cast(
        "int"
    )
    pieces = token_pieces(docs, vocabulary, capacity, id_bytes).withColumn(
        "shard", shard_id
    )
    return map_batches(
        pieces.drop("start").repartitionById(num_shards, "shard"),
        pack_partition,
        SEQUENCE_SCHEMA,
    )


def write_matrices(sequences: DataFrame, path: str) -> DataFrame:
    """Write sequences to a new directory, one Parquet file per shard, and read them back.

    Writes use Spark's commit protocol, so task retries leave no partial or duplicate files.
    """
    parquet_options = {
        "parquet.enable.dictionary": "false",
        "parquet.block.size": str(8 * 2**20),
    }
    sequences.write.options(**parquet_options).parquet(path, compression="zstd")
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def as_matrices(sequences: pa.Table, capacity: int = SEQUENCE_TOKENS) -> PackedMatrices:
    """Convert stored rows, such as one row group, to arrays for variable-length attention."""
    ids, _ = get_bytes_and_offsets(sequences["input_ids"].combine_chunks())
    positions, _ = get_bytes_and_offsets(sequences["position_ids"].combine_chunks())
    positions = positions.view("<u2")
    ids = ids.view(f"<u{len(ids) // len(positions) if len(positions) else 2}")
    cu_seqlens = np.append(np.flatnonzero(positions == 0), len(positions)).astype(
        np.int32
    )
    return PackedMatrices(
        ids.reshape(-1, capacity), positions.reshape(-1, capacity), cu_seqlens
    )


def _iter_packing_pools(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's pieces as one batch, or several if duplicate rows make it oversized."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= max_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _group_by_sequence(
    pieces: pa.RecordBatch, capacity: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pack pieces and yield them in batches ordered by sequence, with the sequence offsets."""
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in ("doc_id", "piece", "ids")),
    ]
    length_order = pc.sort_indices(pieces, sort_keys).to_numpy()
    bin_ids = np.array(
        best_fit(pieces["length"].to_numpy()[length_order].tolist(), capacity)
    )
    bin_order = np.argsort(bin_ids, kind="stable")
    order = length_order[bin_order]
    offsets = run_offsets(bin_ids[bin_order])
    sequences_per_batch = _TOKENS_PER_BATCH // capacity
    for start in range(0, len(offsets) - 1, sequences_per_batch):
        bounds = offsets[start : start + sequences_per_batch + 1]
        yield pieces.take(order[bounds[0] : bounds[-1]]), bounds - bounds[0]


def _build_sequence_batch(
    pieces: pa.RecordBatch,
    offsets: np.ndarray,
    first_id: int,
    capacity: int,
    id_bytes: int,
    pad_id: int,
) -> pa.RecordBatch:
    """Build one output row per sequence delimited by ``offsets``, numbered from ``first_id``."""
    lengths = pieces["length"].to_numpy()
    num_sequences = len(offsets) - 1
    token_offsets = lengths_to_offsets(lengths)
    token_counts = np.diff(token_offsets[offsets])
    ids = np.full((num_sequences, capacity), pad_id, f"<u{id_bytes}")
    ids[np.arange(capacity) < token_counts[:, None]] = get_bytes_and_offsets(
        pieces["ids"]
    )[0].view(ids.dtype)
    positions = enumerate_groups(
        np.insert(lengths, offsets[1:], capacity - token_counts)
    )[1].astype("<u2")
    segment_ends = token_offsets[1:] - np.repeat(
        token_offsets[offsets[:-1]], np.diff(offsets)
    )
    cu_seqlens = np.insert(segment_ends, offsets[:-1], 0).astype(np.int32)
    row_indices = np.arange(num_sequences + 1)
    return pa.record_batch(
        {
            "shard": pieces["shard"].take(offsets[:-1]),
            "sequence": first_id + row_indices[:-1],
            "doc_ids": pa.ListArray.from_arrays(offsets, pieces["doc_id"]),
            "pieces": pa.ListArray.from_arrays(offsets, pieces["piece"]),
            "cu_seqlens": pa.ListArray.from_arrays(offsets + row_indices, cu_seqlens),
            "input_ids": to_binary_array(ids.ravel(), row_indices * capacity).cast(
                pa.binary()
            ),
            "position_ids": to_binary_array(positions, row_indices * capacity).cast(
                pa.binary()
            ),
        }
    )
