"""Near-duplicate detection with 64-bit SimHash fingerprints and a byte-position index.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte
positions. An inverted index on positional bytes generates candidate pairs. Pairs with at least
that many matching bytes are then verified by exact Hamming distance.

The posting list for a single positional byte holds 1/256 of all fingerprints, so each index key
combines enough byte positions to keep the lists short. Every pair with enough matching bytes still
shares a posting list, so the key width affects only performance, never the result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import (
    map_batches,
    enumerate_groups,
    lengths_to_offsets,
    run_offsets,
    normalize_words,
    segment_sums,
    iter_text_chunks,
    rebatch_by_key,
    word_offsets,
)
from chartlake.llm.corpus import broadcast_if_small, semi_join, select_texts, anti_join
from chartlake.operators.components import connected_components
from chartlake.operators.joins import join_on_keys
from chartlake.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_USUAL_LIST_LENGTH = 16


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows are deduplicated on id and text. Distinct texts that share an id, including a null id, are
    all kept if that id is the representative of any cluster.
    """
    clusters = near_duplicate_classes(docs, shingle_words, max_distance)
    id_stats = clusters.groupBy("doc_id").agg(
        F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("leads"),
        F.count("*").alias("rows"),
    )
    duplicate_ids = materialize(id_stats.filter(~F.col("leads") | (F.col("rows") > 1)))
    unique_docs = anti_join(docs, duplicate_ids.select("doc_id"), F.col("doc_id"))
    duplicated_representatives = duplicate_ids.filter("leads").select("doc_id")
    if duplicated_representatives.isEmpty():
        return unique_docs
    duplicated_docs = semi_join(docs, duplicated_representatives, F.col("doc_id"))
    return unique_docs.union(duplicated_docs.dropDuplicates(["doc_id", "text"]))


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the smallest id
    in the connected component. Exact duplicates share a fingerprint, so they add no comparisons.
    Null and blank texts have fingerprint zero and are clustered like any other. Texts are never
    truncated, duplicate rows are preserved, a null id is never the minimum, other columns are
    ignored, and empty input returns no rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    roots = connected_components(
        find_spanning_edges(fingerprints.select("fingerprint"), max_distance)
    )
    members = join_on_keys(
        fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return join_on_keys(members, representatives, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the strict bitwise majority of XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts,
    and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def fingerprint_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 2**19):
            fingerprints = _majority_bits(
                *_shingle_hashes(chunk["text"], shingle_words)
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "fingerprint": fingerprints.view(np.int64)}
            )

    return map_batches(
        select_texts(docs), fingerprint_chunks, "doc_id long, fingerprint long"
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, slice_length: int = 512
) -> DataFrame:
    """Return edges spanning the connected components of fingerprints within ``max_distance``.

    Each task emits a spanning forest of its matches rather than all pairs. Posting lists longer
    than twice ``slice_length`` are split into slices. Each pair of slices forms a tile, and the
    tiles are distributed across tasks to avoid skew.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "only fingerprints within 0 to 7 bits are sure to share a byte"
        )
    distinct = materialize(fingerprints.toDF("fingerprint").distinct())
    masks = _index_masks(distinct.count(), max_distance)
    postings = distinct.select(
        "fingerprint", F.explode(F.lit(masks)).alias("mask")
    ).select(
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "list"
        ),
        "fingerprint",
    )
    tiles = (
        _tile_postings(postings, slice_length)
        .repartition("list")
        .sortWithinPartitions("list")
    )
    return map_batches(
        tiles, partial(_link_posting_lists, max_distance), "one long, other long"
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the offsets that delimit each text."""
    data, text_offsets = normalize_words(texts)
    word_starts = word_offsets(data)
    first_words = np.searchsorted(word_starts, text_offsets)
    word_counts = np.diff(first_words)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    text_indices, positions = enumerate_groups(shingle_counts)
    starts = first_words[text_indices] + positions
    spans = map(
        slice,
        memoryview(word_starts[starts]),
        memoryview(word_starts[starts + widths[text_indices]] - 1),
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(data.tobytes().__getitem__, spans), repeat(_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(starts)), lengths_to_offsets(
        shingle_counts
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    thresholds = np.diff(offsets).astype(np.uint64) // 2
    fingerprints = np.zeros(len(thresholds), np.uint64)
    for bit in range(64):
        fingerprints |= (
            segment_sums((hashes >> bit) & 1, offsets) > thresholds
        ).astype(np.uint64) << bit
    return fingerprints


def _index_masks(num_fingerprints: int, max_distance: int) -> np.ndarray:
    """Return a bit mask for each combination of byte positions used as an index key.

    A matching pair differs in at most ``max_distance`` bytes, so it shares at least ``key_bytes``
    of its first ``max_distance + key_bytes`` bytes.
    """
    key_bytes = 2
    while num_fingerprints > _USUAL_LIST_LENGTH * 256**key_bytes:
        key_bytes += 1
    key_bytes = min(key_bytes, 8 - max_distance)
    position_sets = combinations(range(max_distance + key_bytes), key_bytes)
    masks = [
        sum(0xFF << 8 * position for position in positions)
        for positions in position_sets
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _tile_postings(postings: DataFrame, slice_length: int) -> DataFrame:
    """Split each oversized posting list into slices and emit one list per pair of slices."""
    lengths = postings.groupBy("list").count().filter(F.col("count") > 2 * slice_length)
    num_slices = F.ceil(F.col("count") / slice_length).alias("slices")
    long_lists = materialize(lengths.select("list", num_slices))
    sliced = postings.join(
        broadcast_if_small(long_lists, long_lists.count()), "list", "left"
    )
    slice_id = F.pmod(F.xxhash64("fingerprint"), "slices")
    other_slice_ids = F.array_remove(
        F.sequence(F.lit(0), F.col("slices") - 1), slice_id
    )
    tile_id = F.xxhash64(
        "list", F.least(slice_id, "partner"), F.greatest(slice_id, "partner")
    )
    paired = sliced.withColumn("partner", F.explode_outer(other_slice_ids))
    return paired.select(tile_id.alias("list"), "fingerprint")


def _link_posting_lists(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for postings in rebatch_by_key(batches, "list"):
        fingerprints = postings["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        offsets = run_offsets(postings["list"].to_numpy())
        for left, right in _iter_near_pairs(
            fingerprints.view(np.uint64), offsets, max_distance
        ):
            roots = _union_roots(roots, node_indices[left], node_indices[right])
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"one": nodes[has_parent], "other": nodes[roots[has_parent]]}
        )


def _iter_near_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching index pairs, vectorized over all posting lists, by increasing index gap."""
    list_ends = np.repeat(offsets[1:], np.diff(offsets))
    indices = np.arange(len(fingerprints))
    for gap in range(1, np.diff(offsets).max()):
        indices = indices[indices + gap < list_ends[indices]]
        diff_bits = fingerprints[indices] ^ fingerprints[indices + gap]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
        matches = indices[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        yield matches, matches + gap


def _union_roots(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of the given node pairs and return every node's root."""
    while (roots_differ := roots[one] != roots[other]).any():
        one = roots[one[roots_differ]]
        other = roots[other[roots_differ]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
