"""Train a sentence-level toxicity classifier from document-level labels.

This is multiple-instance learning with a noisy-or. A logistic model scores each sentence by its
words and their stems, and a document is clean only if all its sentences are:
``P(toxic) = 1 - (1 - leak) * product(1 - p(sentence))``. The leak term absorbs labels that no
sentence explains, so that length alone never makes a document look toxic.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import words
from chartlake.llm.batches import (
    to_binary_array,
    map_batches,
    enumerate_groups,
    lengths_to_offsets,
    segment_sums,
    iter_text_chunks,
)
from chartlake.llm.corpus import select_texts, anti_join
from chartlake.llm.sentences import Sentences
from chartlake.operators.ranking import first_per_group
from chartlake.storage.scratch import materialize

TOXICITY_THRESHOLD = 0.7
SAMPLE_ROWS = 16_000
MAX_FEATURES = 20_000
# Above this many feature counts, the bags stay distributed during training. No data is dropped.
MAX_LOCAL_COUNTS = 1_000_000
# The log odds of a sentence with no known feature: about one in ten million.
SENTENCE_BIAS = -16.0

# Minimum log-likelihood ratio for a candidate feature. A high-confidence feature exceeds, by this
# margin, the best ratio expected by chance among as many features as the sample has bytes.
_EVIDENCE = 3.5
_L1_PENALTY = 0.12
# The prior for a high-confidence feature: a pseudo-document with this weight and toxic probability.
_PRIOR_WEIGHT, _PRIOR_CHANCE = 0.3, 0.9
_STEPS = 400
_BAG_SCHEMA = (
    "text_hash long, toxic int, sentences long, "
    "copies array<long>, width array<long>, feature array<long>, uses array<long>"
)

_GradientFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """The log-odds weight of each word or ``stem*`` feature, and the log odds of the leak term."""

    weights: dict[str, float]
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    max_features: int = MAX_FEATURES,
    local_counts: int = MAX_LOCAL_COUNTS,
) -> ToxicityModel:
    """Train on the documents whose ``labels`` (``doc_id``, ``toxic``) are 0 or 1.

    At most ``sample_rows`` labels are sampled by hash, with a quarter of that quota reserved for
    toxic ones; class weights restore the true balance. Spark selects up to ``max_features``
    features most associated with toxic documents and counts them in each text's distinct sentences.
    Up to ``local_counts`` counts are collected for training on the driver. Above that, each step
    computes the same gradient in a Spark job, which is slower but avoids collecting the counts.

    Exact duplicates and most near-duplicates are removed; otherwise all their rare words would look
    toxic. Null labels are ignored. If either class is missing, the model flags nothing as toxic.
    """
    labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .dropna()
    )
    quotas = {1: sample_rows // 4, 0: sample_rows - sample_rows // 4}
    sample = _sample_labeled_docs(docs, labels, quotas)
    with_word_counts = sample.withColumn(
        "size", F.size(F.array_distinct(words("text"))) + 1
    )
    # The baseline rate for rare words is the toxic share of the texts' distinct words, which
    # repetition cannot inflate. For common words, it is the toxic share of rows.
    baseline_rate = F.greatest(
        F.avg("toxic"), F.sum(F.col("size") * F.col("toxic")) / F.sum("size")
    )
    toxic_share, sample_bytes = with_word_counts.agg(
        baseline_rate, F.sum(F.octet_length("text") + 1)
    ).first()
    if toxic_share in (None, 0, 1):
        return ToxicityModel({}, SENTENCE_BIAS)
    feature_stats = (
        _select_toxic_features(sample, toxic_share, sample_bytes)
        .limit(max_features)
        .toArrow()
    )
    features = feature_stats["feature"].to_pylist()
    bags = materialize(map_batches(sample, partial(_build_bags, features), _BAG_SCHEMA))
    label_counts = dict(labels.groupBy("toxic").count().collect())
    class_weights = {
        label: max(1, label_counts[label] / quota) for label, quota in quotas.items()
    }
    clean_weight = class_weights[0] / class_weights[1]
    if bags.agg(F.sum(F.size("feature"))).first()[0] <= local_counts:
        local_bags = bags.toArrow().sort_by(
            [("text_hash", "ascending"), ("toxic", "ascending")]
        )
        gradient_fn = _make_local_gradient(local_bags, clean_weight)
    else:
        gradient_fn = partial(_distributed_gradient, bags, clean_weight)
    *weights, leak = _fit_noisy_or(
        gradient_fn, feature_stats["sureness"].to_numpy()
    ).tolist()
    return ToxicityModel(
        {f: weight for f, weight in zip(features, weights) if weight > 0}, leak
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``score`` and the ``offending`` sentences for every row.

    Each sentence scoring at least ``sentence_threshold`` is listed with its ``start`` and ``end``
    (zero-based character offsets, end exclusive) and its own ``score``. Scores depend only on the
    text. A null or wordless text gets the leak probability. Texts are never truncated, duplicate
    rows are preserved, other columns are ignored, and an empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = pa.array(list(model.weights), pa.string())
        weights = np.array([*model.weights.values(), 0.0])
        for chunk in iter_text_chunks(batches):
            sentences = Sentences(chunk["text"])
            word_weights = weights[_feature_indices(sentences, features)].sum(axis=0)
            log_odds = SENTENCE_BIAS + segment_sums(
                word_weights[sentences.words], sentences.word_offsets
            )
            hazards = np.logaddexp(0, log_odds)
            doc_hazards = np.logaddexp(0, model.leak) + segment_sums(
                hazards, sentences.text_offsets
            )
            probabilities = -np.expm1(-hazards)
            flagged_idx = np.flatnonzero(probabilities >= sentence_threshold)
            spans = pa.StructArray.from_arrays(
                [*sentences.spans(flagged_idx), probabilities[flagged_idx]],
                ["start", "end", "score"],
            )
            offsets = np.searchsorted(flagged_idx, sentences.text_offsets)
            scored = chunk.drop_columns("text").append_column(
                "score", pa.array(-np.expm1(-doc_hazards))
            )
            yield scored.append_column(
                "offending", pa.ListArray.from_arrays(offsets, spans)
            )

    offending_type = "array<struct<start: long, end: long, score: double>>"
    schema = f"doc_id long, text_hash long, score double, offending {offending_type}"
    return map_batches(_sanitize_texts(docs), score_batches, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns and duplicates.

    Each row is filtered on its own text, even if its id is null or not unique. Null texts are kept.
    """
    toxic = score_toxicity(docs, model).filter(F.col("score") >= threshold)
    toxic_keys = materialize(toxic.select("doc_id", "text_hash"))
    return anti_join(
        docs, toxic_keys, F.col("doc_id"), F.xxhash64(F.col("text").cast("string"))
    )


def _sanitize_texts(docs: DataFrame) -> DataFrame:
    valid_text = F.make_valid_utf8("text").alias("text")
    return select_texts(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), valid_text
    )


def _sample_labeled_docs(
    docs: DataFrame, labels: DataFrame, quotas: dict[int, int]
) -> DataFrame:
    toxic, clean = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(quota)
        for label, quota in quotas.items()
    )
    labeled = _sanitize_texts(docs).join(F.broadcast(toxic.union(clean)), "doc_id")
    # Deduplicate on a bottom-k sketch: near-duplicates usually share the two smallest hashes of
    # their long sentences.
    long_sentences = F.regexp_extract_all("text", F.lit(r"[^.!?\n]{30,}"), 0)
    min_hashes = F.slice(
        F.sort_array(F.transform(long_sentences, lambda x: F.xxhash64(x))), 1, 2
    )
    sketch = F.slice(F.array_append(min_hashes, F.col("text_hash")), 1, 2)
    deduplicated = first_per_group(
        labeled.withColumn("sketch", sketch), ["sketch", "toxic"], ["doc_id"]
    )
    return materialize(deduplicated.select("text_hash", "text", "toxic"))


def _select_toxic_features(
    sample: DataFrame, toxic_share: float, sample_bytes: int
) -> DataFrame:
    """Select features that at least double the odds of toxicity, in descending order of evidence.

    ``sureness`` is a confidence score from 0 to 1, which is high for features that occur in many
    toxic documents and few clean ones.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sentences = Sentences(chunk["text"])
            is_toxic = chunk["toxic"].to_numpy()
            word_to_doc = enumerate_groups(
                np.diff(sentences.word_offsets[sentences.text_offsets])
            )[0]
            for features in map(pc.dictionary_encode, sentences.features()):
                word_to_feature = features.indices.fill_null(-1).to_numpy()[
                    sentences.words
                ]
                pairs = np.sort(
                    (word_to_feature.astype(np.int64) * len(is_toxic) + word_to_doc)[
                        word_to_feature >= 0
                    ]
                )
                feature_idx, doc_idx = np.divmod(
                    pairs[np.diff(pairs, prepend=-1) > 0], len(is_toxic)
                )
                doc_freq = np.bincount(feature_idx)
                toxic_freq = np.bincount(
                    feature_idx[is_toxic[doc_idx] == 1], minlength=len(doc_freq)
                )
                columns = [features.dictionary, toxic_freq, doc_freq - toxic_freq]
                yield pa.record_batch(columns, ["feature", "toxic", "clean"])

    partial_counts = map_batches(
        sample, count_doc_frequencies, "feature string, toxic long, clean long"
    )
    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    toxic_rate = toxic_count / (toxic_count + clean_count)
    clean_term = F.when(
        clean_count > 0, clean_count * F.log((1 - toxic_rate) / (1 - toxic_share))
    ).otherwise(0)
    log_likelihood_ratio = toxic_count * F.log(toxic_rate / toxic_share) + clean_term
    doubles_odds = toxic_count * (1 - toxic_share) >= 2 * clean_count * toxic_share
    evidence = F.when((toxic_count > 1) & doubles_odds, log_likelihood_ratio).alias(
        "evidence"
    )
    confidence = toxic_rate**8 / (
        1 + F.exp(math.log(sample_bytes) + _EVIDENCE - log_likelihood_ratio)
    )
    feature_stats = partial_counts.groupBy("feature").agg(
        evidence, confidence.alias("sureness")
    )
    return feature_stats.filter(F.col("evidence") >= _EVIDENCE).orderBy(
        F.desc("evidence"), "feature"
    )


def _feature_indices(sentences: Sentences, features: pa.Array) -> np.ndarray:
    """Return the index into ``features`` for each feature type and word, or -1 if not found."""
    indices_by_type = [
        pc.index_in(values, features).fill_null(-1) for values in sentences.features()
    ]
    return np.stack([indices.to_numpy() for indices in indices_by_type])


def _build_bags(
    features: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as its sentence count and its sentences' distinct sparse feature vectors.

    ``copies`` is the number of sentences that share a vector. Each vector spans the next ``width``
    elements of ``feature`` (feature indices) and ``uses`` (occurrence counts).
    """
    for chunk in iter_text_chunks(batches):
        sentences = Sentences(chunk["text"])
        word_features = _feature_indices(sentences, pa.array(features, pa.string())).T[
            sentences.words
        ]
        word_idx, type_idx = np.nonzero(word_features >= 0)
        sentence_idx = np.searchsorted(sentences.word_offsets, word_idx, "right") - 1
        pairs, feature_counts = np.unique(
            sentence_idx * len(features) + word_features[word_idx, type_idx],
            return_counts=True,
        )
        sentence_idx, feature_idx = np.divmod(pairs, len(features))
        candidate_sentences, widths = np.unique(sentence_idx, return_counts=True)
        doc_idx = np.searchsorted(sentences.text_offsets, sentence_idx, "right") - 1
        triples = np.column_stack([doc_idx, feature_idx, feature_counts]).ravel()
        vector_ids = pc.dictionary_encode(
            to_binary_array(triples, 3 * lengths_to_offsets(widths))
        ).indices
        _, first_idx, copies = np.unique(
            vector_ids.to_numpy(), return_index=True, return_counts=True
        )
        dedup_mask = np.isin(sentence_idx, candidate_sentences[first_idx])
        vector_offsets = np.searchsorted(
            candidate_sentences[first_idx], sentences.text_offsets
        )
        count_offsets = np.searchsorted(
            sentence_idx[dedup_mask], sentences.text_offsets
        )
        yield pa.record_batch(
            {
                "text_hash": chunk["text_hash"],
                "toxic": chunk["toxic"],
                "sentences": np.diff(sentences.text_offsets),
                "copies": pa.ListArray.from_arrays(vector_offsets, copies),
                "width": pa.ListArray.from_arrays(vector_offsets, widths[first_idx]),
                "feature": pa.ListArray.from_arrays(
                    count_offsets, feature_idx[dedup_mask]
                ),
                "uses": pa.ListArray.from_arrays(
                    count_offsets, feature_counts[dedup_mask]
                ),
            }
        )


def _make_local_gradient(
    bags: pa.Table | pa.RecordBatch, clean_weight: float
) -> _GradientFn:
    """Return a function that computes the gradient of the bags' negative log-likelihood.

    The function takes a parameter vector: the feature weights followed by the leak term.
    """
    is_toxic = bags["toxic"].to_numpy() == 1
    sentence_counts = bags["sentences"].to_numpy()
    copies, widths, feature_idx, feature_counts = (
        pc.list_flatten(bags[name]).to_numpy()
        for name in ("copies", "width", "feature", "uses")
    )
    doc_idx = enumerate_groups(pc.list_value_length(bags["copies"]).to_numpy())[0]
    sentence_idx = enumerate_groups(widths)[0]
    featureless_hazards = (
        sentence_counts - np.bincount(doc_idx, copies, len(sentence_counts))
    ) * np.logaddexp(0, SENTENCE_BIAS)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        log_odds = SENTENCE_BIAS + np.bincount(
            sentence_idx, feature_counts * params[feature_idx]
        )
        hazards = np.logaddexp(0, log_odds)
        leak_hazard = np.logaddexp(0, params[-1])
        doc_hazards = (
            leak_hazard
            + featureless_hazards
            + np.bincount(doc_idx, copies * hazards, len(sentence_counts))
        )
        doc_grads = np.where(
            is_toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), clean_weight
        )
        sentence_grads = copies * doc_grads[doc_idx] * -np.expm1(-hazards)
        feature_grads = np.bincount(
            feature_idx, feature_counts * sentence_grads[sentence_idx], len(params) - 1
        )
        return np.append(feature_grads, doc_grads.sum() * -np.expm1(-leak_hazard))

    return compute_gradient


def _distributed_gradient(
    bags: DataFrame, clean_weight: float, params: np.ndarray
) -> np.ndarray:
    """Evaluate the ``_make_local_gradient`` gradient in Spark, collecting only one sum per core."""

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gradients = (
            _make_local_gradient(batch, clean_weight)(params) for batch in batches
        )
        yield pa.record_batch({"gradient": [sum(gradients, np.zeros(len(params)))]})

    coalesced = bags.coalesce(bags.sparkSession.sparkContext.defaultParallelism)
    partial_sums = map_batches(
        coalesced, sum_gradients, "gradient array<double>"
    ).collect()
    return np.sum([row.gradient for row in partial_sums], axis=0)


def _fit_noisy_or(gradient_fn: _GradientFn, confidence: np.ndarray) -> np.ndarray:
    """Fit with L1 regularization and return the feature weights followed by the leak term.

    Every feature starts with a high weight, and the penalty zeroes those whose documents are
    explained by other features. Toxic words tend to co-occur, so that would also zero some real
    ones: high-confidence features get a weak toxic prior instead. The optimizer is Adam, with a
    learning rate that decays linearly to zero.
    """
    params = np.append(np.full(len(confidence), -SENTENCE_BIAS), -4.0)
    lower_bounds = np.append(np.zeros(len(confidence)), SENTENCE_BIAS)
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(_STEPS):
        feature_probs = 1 / (1 + np.exp(-SENTENCE_BIAS - params[:-1]))
        prior_grad = (1 - confidence) * _L1_PENALTY + confidence * _PRIOR_WEIGHT * (
            feature_probs - _PRIOR_CHANCE
        )
        gradient = gradient_fn(params) + np.append(prior_grad, 0.0)
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = 0.4 * (1 - step / _STEPS)
        params = np.maximum(
            params - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9),
            lower_bounds,
        )
        params[-1] = min(params[-1], 0.0)
    return params
