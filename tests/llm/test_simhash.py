"""Test SimHash clustering against a brute-force comparison of reference fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from chartlake.llm import simhash
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    split_words,
    prose,
    with_conflicting_columns,
)


def fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    shingles = [" ".join(words[start : start + shingle_size]) for start in starts]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = [
        bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    ]
    return signed(sum(1 << bit for bit in bits))


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def component_labels(adjacency: np.ndarray) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        labels
        != (next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = next_labels
    return labels.tolist()


def hamming_adjacency(fingerprints: list[int], max_distance: int) -> np.ndarray:
    bits = np.array(fingerprints).view(np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= max_distance


def test_near_duplicate_classes_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "tie of two shingles here",
        "x " * 50,
        prose(rng, 120_000),
    ]
    for _ in range(12):
        words = prose(rng, 300).split()
        for _ in range(8):
            words[rng.randrange(300)] = "edited"
            texts += [" ".join(words), " ".join(words).upper()][: rng.randrange(1, 3)]
    rng.shuffle(texts)
    fingerprints = [fingerprint(text) for text in texts]
    expected = list(
        zip(
            range(len(texts)),
            fingerprints,
            component_labels(hamming_adjacency(fingerprints, 4)),
        )
    )
    assert (
        collect_rows(simhash.near_duplicate_classes(make_documents(spark, texts)))
        == expected
    )
    assert 12 < len({row[2] for row in expected}) < len(set(fingerprints))


@pytest.mark.parametrize(
    "distance, slice_length, list_length",
    [(4, 512, 16), (4, 3, 16), (4, 512, 1e-6), (7, 512, 16)],
)
def test_spanning_edges_are_sparse_and_preserve_connected_components(
    spark, monkeypatch, distance, slice_length, list_length
):
    monkeypatch.setattr(simhash, "_USUAL_LIST_LENGTH", list_length)
    rng, fingerprints = random.Random(2), set()
    for flips in [distance, distance + 1] * 150:
        # Flip each bit in a different byte to minimize the number of matching bytes.
        base, byte_indices = rng.getrandbits(64), rng.sample(range(8), flips)
        fingerprints |= {
            base,
            base ^ sum(1 << 8 * i + rng.randrange(8) for i in byte_indices),
        }
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), 3)) for _ in range(150)
    }
    fingerprints = sorted(map(signed, fingerprints))
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint long")
    edges = collect_rows(
        simhash.find_spanning_edges(fingerprints_df, distance, slice_length)
    )
    adjacency = np.eye(len(fingerprints), dtype=bool)
    adjacency[tuple(np.searchsorted(fingerprints, edges).T)] = True
    assert component_labels(adjacency | adjacency.T) == component_labels(
        hamming_adjacency(fingerprints, distance)
    )
    assert len(edges) < 8 * len(fingerprints)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (8, None),
        (9, ""),
        (None, "a b"),
        (7, "c"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (3, "A  b"),
        (7, "c"),
        (8, None),
    ]


def test_rejects_distance_too_large_to_guarantee_a_matching_byte(spark):
    with pytest.raises(ValueError, match="0 to 7 bits"):
        simhash.find_spanning_edges(make_df(spark, [], "fingerprint long"), 8)
