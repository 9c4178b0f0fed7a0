"""Byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is split into eight binary decisions, each with its own context tree over the preceding
bytes. A node counts the zeros and ones that followed its context. Its weighted probability is the
average of its own Krichevsky-Trofimov (KT) estimate and the product of its children's weighted
probabilities, so a prediction mixes all depths according to how well each fits the training data.

The model depends only on n-gram counts. Subtrees below two context bytes are weighted in parallel;
at the default depth each has at most 256 ** 3 n-grams. The top two levels have at most 257 * 255
nodes, and are computed once and broadcast.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import map_batches, normalize_words, rebatch_by_key
from chartlake.llm.lookups import MAX_BROADCAST_KEYS, count_keys, sum_values
from chartlake.storage.scratch import materialize

CONTEXT_DEPTH = 4
# Never occurs in UTF-8. Marks the end of each text and pads the context before its start.
BOUNDARY_BYTE = 0xFF
_SUBTREE_DEPTH = 2


class TreeLevel(NamedTuple):
    """The nodes at one depth in ascending order, each encoded as its context plus a decision byte.

    ``log_weighted`` is the natural logarithm of a node's weighted probability, and ``own_share``
    is the fraction of that probability contributed by the node's own KT estimate.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


def code_lengths(
    docs: DataFrame,
    is_training: Column,
    depth: int = CONTEXT_DEPTH,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``is_training`` is true.

    Each text is normalized to its words, with A-Z lowercased and a space after each, plus an end
    byte. Returns ``doc_id``, ``n_bytes`` (after normalization), ``bits_per_byte`` and
    ``log10_probability``.

    A null or blank text consists of the end byte only. Without training rows, every byte costs
    eight bits. Texts are never truncated, duplicate rows each count in training and scoring, other
    columns are ignored, and empty input returns no rows.
    """
    if not _SUBTREE_DEPTH <= depth <= 6:
        raise ValueError("a context has 2 to 6 bytes")
    extract_keys = partial(_extract_ngrams, depth)
    model = materialize(
        ngram_code_lengths(count_keys(docs, is_training, extract_keys), depth)
    )
    return sum_values(docs, model, extract_keys, broadcast_keys).select(
        "doc_id",
        F.col("keys").alias("n_bytes"),
        (F.col("bits") / F.col("keys")).alias("bits_per_byte"),
        (F.col("bits") * -math.log10(2)).alias("log10_probability"),
    )


def ngram_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``key``, ``uses`` and the code length in ``bits`` of each n-gram's last byte.

    Keys are packed little-endian, with the oldest context byte in the lowest position.
    """
    subtree = F.shiftright("key", 8 * (depth - _SUBTREE_DEPTH)) % 256**_SUBTREE_DEPTH
    ngrams = counts.withColumn("subtree", subtree).repartition("subtree")
    ngrams = ngrams.sortWithinPartitions("subtree")

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subtrees in rebatch_by_key(batches, "subtree"):
            for level, _, _, _ in _compute_subtree_weights(subtrees, depth):
                columns = [
                    _get_parent_nodes(level.nodes),
                    level.zeros,
                    level.ones,
                    level.log_weighted,
                ]
                yield pa.record_batch(
                    columns, ["node", "zeros", "ones", "log_children"]
                )

    schema = "node long, zeros double, ones double, log_children double"
    summaries = map_batches(ngrams, summarize, schema)
    totals = summaries.groupBy("node").sum("zeros", "ones", "log_children").toArrow()
    level_one, _ = _build_level(*(column.to_numpy() for column in totals.columns))
    top_levels = counts.sparkSession.sparkContext.broadcast(
        [tuple(level_one), tuple(_build_parent_level(level_one)[0])]
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subtrees in rebatch_by_key(batches, "subtree"):
            bits = np.zeros(subtrees.num_rows)
            for level, indices, outcomes, probs in _compute_subtree_weights(
                subtrees, depth
            ):
                for parent_level in map(TreeLevel._make, top_levels.value):
                    indices = np.searchsorted(
                        parent_level.nodes, _get_parent_nodes(level.nodes[indices])
                    )
                    level = parent_level
                    probs = _mix_probabilities(parent_level, indices, outcomes, probs)
                bits -= np.log2(probs)
            yield from subtrees.select(["key", "uses"]).append_column(
                "bits", [bits]
            ).to_batches()

    return map_batches(ngrams, predict, "key long, uses long, bits double")


def _extract_ngrams(depth: int, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the packed n-gram ending at each byte, including end bytes, and per-text offsets."""
    data, offsets = normalize_words(texts)
    padded = np.insert(data, np.repeat(offsets, depth), BOUNDARY_BYTE)
    padded = np.append(padded, np.zeros(8, np.uint8))
    windows = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
    # Drop windows that end in the padding after an end byte, since they belong to neither text.
    ends = offsets[1:] + depth * np.arange(len(offsets) - 1)
    valid_mask = np.ones(ends[-1] + depth, bool)
    valid_mask[(ends[:, None] + np.arange(1, depth)).ravel()] = False
    ngrams = windows[: len(valid_mask)][valid_mask]
    ngrams &= 256 ** (depth + 1) - 1
    return pa.array(ngrams), offsets + np.arange(len(offsets))


def _compute_subtree_weights(ngrams: pa.Table, depth: int) -> Iterator[tuple]:
    """For each of the eight binary decisions, yield the subtree roots along with each n-gram's
    root index, its outcome, and the probability its subtree assigns to that outcome.
    """
    keys = ngrams["key"].to_numpy()
    counts = ngrams["count"].to_numpy()
    symbols, contexts = np.divmod(keys, 256**depth)
    for remaining_bits in range(8, 0, -1):
        # A leading 1 bit marks how many of the byte's bits have already been decided.
        decisions = (256 | symbols) >> remaining_bits
        outcomes = symbols >> (remaining_bits - 1) & 1
        ones = counts * outcomes
        level, indices = _build_level(contexts << 8 | decisions, counts - ones, ones)
        probs = _mix_probabilities(level, indices, outcomes, 0.0)
        for _ in range(depth - _SUBTREE_DEPTH):
            level, parent_indices = _build_parent_level(level)
            indices = parent_indices[indices]
            probs = _mix_probabilities(level, indices, outcomes, probs)
        yield level, indices, outcomes, probs


def _build_level(
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None = None,
) -> tuple[TreeLevel, np.ndarray]:
    """Aggregate rows by node and compute weights. Return the level and each row's node index."""
    unique_nodes, indices = np.unique(nodes, return_inverse=True)
    zeros = np.bincount(indices, zeros)
    ones = np.bincount(indices, ones)
    log_kt = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    log_kt -= math.log(math.pi)
    if log_children is None:
        return (
            TreeLevel(unique_nodes, zeros, ones, log_kt, np.ones(len(unique_nodes))),
            indices,
        )
    log_share = -np.logaddexp(0, np.bincount(indices, log_children) - log_kt)
    log_weighted = log_kt - math.log(2) - log_share
    return (
        TreeLevel(unique_nodes, zeros, ones, log_weighted, np.exp(log_share)),
        indices,
    )


def _build_parent_level(level: TreeLevel) -> tuple[TreeLevel, np.ndarray]:
    return _build_level(
        _get_parent_nodes(level.nodes), level.zeros, level.ones, level.log_weighted
    )


def _get_parent_nodes(nodes: np.ndarray) -> np.ndarray:
    """Return each node's parent by dropping the oldest context byte and keeping the decision."""
    return nodes >> 16 << 8 | nodes & 0xFF


def _mix_probabilities(
    level: TreeLevel, indices: np.ndarray, outcomes: np.ndarray, child_probs
) -> np.ndarray:
    """Mix the nodes' KT estimates for ``outcomes`` with the probabilities from longer contexts."""
    zeros = level.zeros[indices]
    ones = level.ones[indices]
    share = level.own_share[indices]
    kt_probs = (np.where(outcomes, ones, zeros) + 0.5) / (zeros + ones + 1)
    return share * kt_probs + (1 - share) * child_probs


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, indices = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[indices]
