"""Test context-tree weighting against its recursive definition and unigram scores against counts."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from chartlake.llm.context_tree import code_lengths
from chartlake.llm.unigram import unigram_scores
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    split_words,
    prose,
)

IS_TRAINING = "doc_id % 3 != 2"
TEXTS = [
    *EDGE_CASE_TEXTS,
    "abab ABab abba",
    "abba baab abab",
    "abab baba x",
    "abab ABab abba",
    None,
]


def bits_with_context(text: str | None, depth: int) -> list[tuple[str, bytes, str]]:
    """Return (prefix within the byte, context bytes newest first, bit) for each bit of the text."""
    data = (
        b"\xff" * depth
        + "".join(f"{word} " for word in split_words(text)).encode()
        + b"\xff"
    )
    return [
        (
            f"{data[pos]:08b}"[:bit],
            data[pos - depth : pos][::-1],
            f"{data[pos]:08b}"[bit],
        )
        for pos in range(depth, len(data))
        for bit in range(8)
    ]


def context_tree_probability(events: list[tuple[bytes, str]]) -> Fraction:
    """Return the context-tree weighted probability of a bit sequence as an exact fraction."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return kt_estimate
    child_probs = (
        context_tree_probability(
            [(context[1:], bit) for context, bit in events if context[0] == byte]
        )
        for byte in {context[0] for context, _ in events}
    )
    return (kt_estimate + math.prod(child_probs)) / 2


@pytest.mark.parametrize("depth, broadcast_keys", [(2, 1_000), (4, 12), (6, 0)])
def test_code_lengths_match_weighted_probabilities(spark, depth, broadcast_keys):
    train_events = [
        event
        for n, text in enumerate(TEXTS)
        if n % 3 != 2
        for event in bits_with_context(text, depth)
    ]

    def log_prob(bit_prefix: str, context: bytes, bit: str) -> float:
        events = [event[1:] for event in train_events if event[0] == bit_prefix]
        return math.log10(
            context_tree_probability([*events, (context, bit)])
            / context_tree_probability(events)
        )

    scores_df = code_lengths(
        make_documents(spark, TEXTS), F.expr(IS_TRAINING), depth, broadcast_keys
    )
    for (_, n_bytes, bits_per_byte, score), text in zip(
        collect_rows(scores_df), TEXTS, strict=True
    ):
        events = bits_with_context(text, depth)
        assert n_bytes == len(events) / 8
        assert score == pytest.approx(sum(log_prob(*event) for event in events))
        assert bits_per_byte == pytest.approx(-score / math.log10(2) / n_bytes)


def test_short_and_long_held_out_prose_compress_better_than_reversed_text(spark):
    rng = random.Random(1)
    texts = [
        prose(rng, 20_000),
        prose(rng, 50),
        prose(rng, 900_000),
        prose(rng, 50)[::-1],
    ]
    scores_df = code_lengths(
        make_documents(spark, texts), F.col("doc_id") == 0
    ).orderBy("doc_id")
    _, short_doc, long_doc, reversed_doc = scores_df.collect()
    assert long_doc.n_bytes == len(texts[2]) + 2
    assert (
        max(short_doc.bits_per_byte, long_doc.bits_per_byte)
        < 2.2
        < 6
        < reversed_doc.bits_per_byte
    )


def test_empty_training_set_gives_eight_bits_per_byte_and_preserves_duplicates(spark):
    docs_df = make_df(spark, [(1, "ab"), (1, "ab"), (None, None)])
    null_predicate = F.lit(None).cast("boolean")
    scores = collect_rows(
        code_lengths(docs_df, null_predicate, broadcast_keys=0),
        "n_bytes",
        "bits_per_byte",
    )
    assert scores == [(1, pytest.approx(8)), *[(4, pytest.approx(8))] * 2]
    baseline = collect_rows(unigram_scores(docs_df, null_predicate))
    assert baseline == [*[(1, 2, 0, 0, 0.0)] * 2, (None, 1, 0, 0, 0.0)]


@pytest.mark.parametrize("broadcast_keys", [0, 3, 1_000])
def test_unigram_scores_are_independent_of_broadcast_size(spark, broadcast_keys):
    tokenized_docs = [[*split_words(text), None] for text in TEXTS]
    counts = Counter(
        token
        for n, tokens in enumerate(tokenized_docs)
        if n % 3 != 2
        for token in tokens
    )
    total = counts.total() + len(counts) + 1
    expected = [
        (
            n,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(score),
        )
        for n, tokens in enumerate(tokenized_docs)
        for score in [sum(math.log10((counts[token] + 1) / total) for token in tokens)]
    ]
    scores_df = unigram_scores(
        make_documents(spark, TEXTS), F.expr(IS_TRAINING), broadcast_keys
    )
    assert collect_rows(scores_df) == expected
