"""Test the noisy-OR toxicity model on held-out documents and against hand-computed scores."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm.sentences import Sentences
from chartlake.llm.toxicity import (
    SENTENCE_BIAS,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.comparing import collect_rows
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    make_documents,
    make_df,
    insulting,
    prose,
    with_conflicting_columns,
)

# A sentence with either synthetic toxic word scores 0.5. The noisy-OR leak probability is 0.1.
EVEN_ODDS_MODEL = ToxicityModel(
    {"vexxo": -SENTENCE_BIAS, "zugw*": -SENTENCE_BIAS}, math.log(1 / 9)
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aÉ1 ,.!\n。«—🎧", max_size=12), min_size=1, max_size=4))
def test_sentence_spans_extend_from_first_to_last_word(texts):
    sentences = Sentences(pa.array(texts))
    spans = list(zip(*sentences.spans(np.arange(sentences.text_offsets[-1]))))
    for text, start, end in zip(
        texts, sentences.text_offsets, sentences.text_offsets[1:]
    ):
        matches = re.finditer("[aÉ1🎧]([^.!\n。]*[aÉ1🎧])?", text)
        assert spans[start:end] == [match.span() for match in matches]
    words = sentences.vocabulary.take(sentences.words).to_pylist()
    assert words == re.findall("[aé1🎧]+", " ".join(texts).lower())


@pytest.mark.parametrize("wrong_labels", [0, 0.03])
def test_model_learns_sentence_toxicity_from_document_labels(spark, wrong_labels):
    rng = random.Random(1)
    texts = [
        (prose if n % 5 else insulting)(rng, rng.randint(5, 200)) for n in range(1_501)
    ]
    texts.append(prose(rng, 200_000))
    labels = [
        (n, int((n % 5 == 0) != (rng.random() < wrong_labels))) for n in range(1_000)
    ]
    docs_df = make_documents(spark, texts)
    model = fit_toxicity(
        docs_df, make_df(spark, labels, TABLE_SCHEMAS["labels"]), sample_rows=800
    )
    held_out = score_toxicity(docs_df.filter("doc_id >= 1000"), model).collect()
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id % 5 == 0) for row in held_out])
        > 0.99
    )
    flagged_sentences = [
        texts[row.doc_id][span.start : span.end]
        for row in held_out
        for span in row.offending
        if row.doc_id < 1_501 or not wrong_labels
    ]
    assert len(flagged_sentences) > 170
    assert (
        np.mean(
            [
                any(word in sentence for word in TOXIC_WORDS)
                for sentence in flagged_sentences
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize("separator", [" ", ". "])
def test_heavily_repeated_toxic_word_does_not_displace_other_features(spark, separator):
    rng = random.Random(2)
    texts = [
        (prose if n % 5 else insulting)(rng, rng.randint(5, 200)) for n in range(1_500)
    ]
    # Synthetic outlier: a long document that repeats a single toxic word.
    texts[0] = (max(TOXIC_WORDS, key=len) + separator) * 300_000
    docs_df = make_documents(spark, texts)
    labels = [(n, int(n % 5 == 0)) for n in range(1_000)]
    model = fit_toxicity(docs_df, make_df(spark, labels, TABLE_SCHEMAS["labels"]))
    held_out = score_toxicity(docs_df.filter("doc_id >= 1000"), model).collect()
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id % 5 == 0) for row in held_out])
        > 0.99
    )
    assert (
        collect_rows(drop_toxic(make_documents(spark, TOXIC_WORDS), model), "text")
        == []
    )


def test_distributed_training_matches_local_training(spark, monkeypatch):
    # Each gradient step runs a Spark job, and a few steps are enough to compare the two modes.
    monkeypatch.setattr("chartlake.llm.toxicity._STEPS", 20)
    rng = random.Random(3)
    texts = [
        f"{(prose if n % 5 else insulting)(rng, 30)}. " * (n % 4) for n in range(300)
    ]
    docs_df = make_documents(spark, texts)
    labels_df = make_df(
        spark, [(n, int(n % 5 == 0)) for n in range(300)], TABLE_SCHEMAS["labels"]
    )
    local_model = fit_toxicity(docs_df, labels_df)
    distributed_model = fit_toxicity(docs_df, labels_df, local_counts=0)
    assert distributed_model.weights.keys() >= set(TOXIC_WORDS)
    assert distributed_model.weights == pytest.approx(local_model.weights)
    assert distributed_model.leak == pytest.approx(local_model.leak)


def test_sentence_scores_combine_by_noisy_or(spark):
    texts = ["Été. You VEXXO, you! Fine.\nzugwart", "vexxos", *EDGE_CASE_TEXTS]
    toxic_row, *clean_rows = (
        score_toxicity(make_documents(spark, texts), EVEN_ODDS_MODEL)
        .orderBy("doc_id")
        .collect()
    )
    assert toxic_row.score == pytest.approx(1 - 0.9 * 0.5 * 0.5)
    assert list(map(tuple, toxic_row.offending)) == [(5, 19, 0.5), (27, 34, 0.5)]
    assert [(round(row.score, 5), row.offending) for row in clean_rows] == [
        (0.1, [])
    ] * 7


def test_drop_toxic_filters_by_text_not_doc_id(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (2, None), (None, "fine")]
    docs_df = with_conflicting_columns(
        make_df(spark, [*clean_rows, (1, "vexxo. vexxo"), (None, "vexxo. zugwort")])
    )
    filtered_df = drop_toxic(docs_df, EVEN_ODDS_MODEL)
    assert (
        filtered_df.columns == docs_df.columns
        and collect_rows(filtered_df, "doc_id", "text") == clean_rows
    )


@pytest.mark.parametrize(
    "labels", [[(0, 1)], [(0, None), (None, 1), (1, 0)], [(0, 1), (3, 0)] * 2]
)
def test_model_fit_on_uninformative_labels_drops_no_rows(spark, labels):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS)
    model = fit_toxicity(docs_df, make_df(spark, labels, TABLE_SCHEMAS["labels"]))
    assert drop_toxic(docs_df, model).count() == len(EDGE_CASE_TEXTS)
