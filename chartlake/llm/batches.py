"""Utilities for processing Arrow batches within a task, in chunks independent of the input size."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SPACE_BYTE = 0x20
_BATCH_SIZE_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_READ_AHEAD_BYTES = 64 * 2**20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with low memory overhead outside the executor heap.

    Batches are limited to 4 MB instead of Spark's default 64 MB, unless the session sets a limit.
    Python workers are reused across tasks, so memory cached by Arrow's allocator is released.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SIZE_CONF_KEY, None) is None:
        conf.set(_BATCH_SIZE_CONF_KEY, "4m")
    return df.mapInArrow(
        lambda batches: _with_memory_release(func(_prefetch_batches(batches))), schema
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 2 * 2**20
) -> Iterator[pa.RecordBatch]:
    """Yield row slices of about ``chunk_bytes`` of ``text``, exceeding it by at most one row."""
    for batch in batches:
        if batch.num_rows:
            chunk_ids = get_bytes_and_offsets(batch["text"])[1][:-1] // chunk_bytes
            bounds = run_offsets(chunk_ids)
            for start, stop in zip(bounds, bounds[1:]):
                yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 50_000
) -> Iterator[pa.Table]:
    """Combine batches sorted by an integer key into tables, keeping each key's rows together."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = (
            run_offsets(batch[key].to_numpy())[-2] if batch.num_rows else 0
        )
        if last_group_start and sum(map(len, buffered)) + last_group_start >= min_rows:
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = [batch.slice(last_group_start)]
        elif batch.num_rows:
            buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a flat array and segment offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE_BYTE) | ((data >= 0x09) & (data <= 0x0D))


def normalize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of texts with A-Z lowercased and one space after every word."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], SPACE_BYTE)
    space_mask = is_whitespace(data)
    data[space_mask] = SPACE_BYTE
    space_mask[1:] &= space_mask[:-1].copy()
    offsets = offsets + np.arange(len(offsets))
    return data[~space_mask], offsets - np.searchsorted(
        np.flatnonzero(space_mask), offsets
    )


def word_offsets(normalized: np.ndarray) -> np.ndarray:
    """Return each word's start offset in ``normalize_words`` output, plus the final end offset."""
    return np.concatenate([[0], np.flatnonzero(normalized == SPACE_BYTE) + 1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths``, with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start of each run of equal values in a non-empty array, plus the end offset."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(counts)[group_ids]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning zero for empty ones. The offsets must cover all values."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def _prefetch_batches(batches: Batches) -> Batches:
    """Buffer input up to Spark's default batch size before yielding any of it.

    A worker that writes heavily while unread input fills its socket can stall the connection.
    """
    pending: deque[pa.RecordBatch] = deque()
    for batch in batches:
        pending.append(batch)
        if sum(queued.nbytes for queued in pending) >= _READ_AHEAD_BYTES:
            yield from _with_memory_release(
                pending.popleft() for _ in range(len(pending))
            )
    yield from _with_memory_release(pending.popleft() for _ in range(len(pending)))


def _with_memory_release(batches: Batches) -> Batches:
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
