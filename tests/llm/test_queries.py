"""Test the corpus queries and pipeline on sample tables, synthetic cases and empty input."""

import random
import zlib
from pathlib import Path

import pytest

import corpus_pipeline
from chartlake.duckdb_sql import get_query_sql
from chartlake.llm import queries
from chartlake.llm.corpus import read_table
from chartlake.storage.scratch import materialize
from tests.comparing import assert_matches_sql, connect, collect_rows
from tests.llm.corpus import insulting, prose, with_conflicting_columns, write_corpus


@pytest.mark.parametrize("query", [queries.nearest_embeddings, queries.url_verdicts])
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert assert_matches_sql(
        query(spark, sample_dir), sample_dir, get_query_sql(query)
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.license_scan, "base_license_places"),
        (queries.language_model_scores, "unigram_baseline"),
    ],
)
def test_exact_columns_match_reference_sql(spark, sample_dir, query, statement):
    sql_path = Path(queries.__file__).with_name("sql") / f"{statement}.sql"
    with connect(sample_dir) as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        relation = conn.sql(sql_path.read_text("utf-8"))
        columns = relation.columns
        expected = sorted(relation.fetchall())
    assert collect_rows(query(spark, sample_dir), *columns) == list(
        map(pytest.approx, expected)
    )


def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(
    spark, large_sample_dir
):
    scores_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    labeled_df = scores_df.join(read_table(spark, large_sample_dir, "labels"), "doc_id")
    positive_rates = dict(labeled_df.groupBy("toxic").avg("predicted").collect())
    # The sample labels are noisy: about 1 in 15 toxic documents contains no toxic word.
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.005


@pytest.mark.parametrize(
    "query",
    [
        queries.license_scan,
        queries.simhash_classes,
        queries.packed_token_matrices,
        queries.online_packing_layout,
        queries.nearest_embeddings,
        queries.url_verdicts,
        queries.language_model_scores,
        queries.toxicity_scores,
        queries.benchmark_leaks,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    item = prose(rng, 25)
    texts = [(insulting if n < 40 else prose)(rng, 80) for n in range(200)]
    texts += [
        texts[50].upper(),
        f"{prose(rng, 9_000)} {item}",
        None,
        "",
        prose(rng, 9_000),
    ]
    texts += [f"{texts[-1]} more"]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[60], (None, "no id", None)],
        labels=[(doc_id, int(doc_id < 40)) for doc_id in range(10, 190)],
        benchmark=[(1, item), (2, None)],
    )
    docs_df, removed_ids = (
        with_conflicting_columns(read_table(spark, corpus_dir, "documents")),
        {},
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids[name], docs_df = [
            row[0] for row in collect_rows(docs_df.exceptAll(filtered_df), "doc_id")
        ], filtered_df
    assert removed_ids == {
        "toxicity": list(range(40)),
        "near_duplicates": [60, 200, 203, 205],
        "decontamination": [201],
    }
    first_chunks_df = pack(spark, docs_df, corpus_dir).filter("piece = 0")
    assert collect_rows(first_chunks_df, "doc_id") == collect_rows(docs_df, "doc_id")
