"""Unigram language model with add-one (Laplace) smoothing, used as a baseline for other models."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import to_binary_array, normalize_words, word_offsets
from chartlake.llm.lookups import MAX_BROADCAST_KEYS, count_keys, sum_values


def unigram_scores(
    docs: DataFrame, is_training: Column, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Score every row using token counts from the rows where ``is_training`` is true.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (N) and
    ``base_score``, the sum of log10((count + 1) / (N + V + 1)) for V distinct training tokens.
    A null or blank text yields only the end token. Texts are never truncated, duplicate rows count
    in both training and scoring, other columns are ignored, and an empty input returns no rows.
    """
    token_counts = count_keys(docs, is_training, _tokenize)
    total_tokens, vocab_size = (
        token_counts.filter("count > 0").agg(F.sum("count"), F.count("*")).first()
    )
    lookup_table = token_counts.select(
        "key",
        "uses",
        (F.col("count") > 0).cast("double").alias("known"),
        F.log10(F.col("count") + 1).alias("log_count"),
    )
    log_total = math.log10((total_tokens or 0) + vocab_size + 1)
    return sum_values(docs, lookup_table, _tokenize, max_broadcast_keys).select(
        "doc_id",
        F.col("keys").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(total_tokens or 0).cast("long").alias("train_tokens"),
        (F.col("log_count") - F.col("keys") * log_total).alias("base_score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words with trailing spaces, followed by an empty-string end token."""
    data, text_offsets = normalize_words(texts)
    word_boundaries = word_offsets(data)
    first_word_idx = np.searchsorted(word_boundaries, text_offsets)
    tokens = to_binary_array(
        data, np.insert(word_boundaries, first_word_idx[1:], text_offsets[1:])
    )
    return tokens.cast(pa.binary()), first_word_idx + np.arange(len(first_word_idx))
