"""Test tokenization and both sequence packers against reference tokenizers and linear searches."""

import json
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartlake.llm import packed_matrices, tokens
from chartlake.llm.online_packing import OpenBins, pack_documents, pack_online
from chartlake.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from chartlake.llm.tokens import Vocabulary, WordEncoder
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_df, prose

no_deadline = settings(deadline=None, database=None)
TEXT_FRAGMENTS = [
    *" \n\t\r~'.é\u00a0\u2003\u0301Σ世🎧1a",
    "  ",
    "'s",
    "The",
    " ~",
    "<|endoftext|>",
]
LENGTHS = st.lists(st.integers(1, 16), max_size=60)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    typical_texts = [prose(rng, int(rng.expovariate(1 / 12))) for _ in range(300)]
    return [
        *EDGE_CASE_TEXTS,
        *typical_texts,
        *["a copy"] * 20,
        " a" * 127,
        " a" * 128,
        prose(rng, 30_000),
    ]


def reference_token_ids(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_to_lists(encoder: WordEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
def test_word_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    vocabulary = Vocabulary.load(*name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3_000)
    ]
    encoder = WordEncoder(vocabulary.definition)
    actual = [
        ids
        for i in range(0, 3_000, 3)
        for ids in encode_to_lists(encoder, texts[i : i + 3])
    ]
    assert actual == reference_token_ids(vocabulary, texts)


def test_encoder_falls_back_to_full_text_when_tokenizer_crosses_word_boundaries():
    definition = json.loads(Vocabulary.load(*BYTE_VOCABULARY).definition)
    definition["normalizer"] = {"type": "Prepend", "prepend": "x"}
    vocabulary = Vocabulary(json.dumps(definition), 0)
    texts = ["one two\nthree", "", " four"]
    assert encode_to_lists(
        WordEncoder(vocabulary.definition), texts
    ) == reference_token_ids(vocabulary, texts)


@no_deadline
@given(LENGTHS)
def test_segment_tree_finds_best_fit_bin(lengths):
    free_space = []
    for length, bin_id in zip(lengths, packed_matrices.best_fit(lengths, 16)):
        candidates = [remaining for remaining in free_space if remaining >= length]
        assert bin_id < len(free_space) if candidates else bin_id == len(free_space)
        free_space += [] if candidates else [16]
        assert free_space[bin_id] == min(candidates, default=16)
        free_space[bin_id] -= length


@no_deadline
@given(LENGTHS, st.integers(1, 4))
def test_open_bins_match_linear_search_and_evict_fullest_bin(lengths, max_open):
    bins, free_space, next_bin_id = OpenBins(16, max_open), {}, 0
    for length in lengths:
        bin_id = min(
            (key for key in free_space if free_space[key] >= length),
            key=free_space.get,
            default=next_bin_id,
        )
        if bin_id == next_bin_id:
            next_bin_id += 1
            if len(free_space) == max_open and length < 16:
                del free_space[min(free_space, key=free_space.get)]
        remaining = free_space.pop(bin_id, 16)
        free_space |= {bin_id: remaining - length} if remaining > length else {}
        assert (
            bins.place(length) == (bin_id, 16 - remaining)
            and len(free_space) <= max_open
        )


@pytest.mark.parametrize("length", [0, 17])
def test_open_bins_reject_out_of_range_length(length):
    with pytest.raises(ValueError, match="1 to 16 tokens"):
        OpenBins(16, 2).place(length)


def test_online_packing_is_lossless_contiguous_efficient_and_deterministic(
    spark, texts
):
    vocabulary = Vocabulary.load(*WORD_VOCABULARY)
    docs_df = make_documents(spark, texts)
    packed_rows = collect_rows(
        pack_documents(docs_df, vocabulary, 128, 32, lane_bytes=60_000)
    )
    expected = [
        (doc_id, start // 128, start, len(chunk), zlib.crc32(chunk), chunk.tobytes())
        for doc_id, ids in enumerate(reference_token_ids(vocabulary, texts))
        for start in range(0, len(ids) + 1, 128)
        for chunk in [np.array((ids[start : start + 128] + [1])[:128], "<u4")]
    ]
    assert [(*row[:5], row[7]) for row in packed_rows] == expected
    seq_lengths = defaultdict(int)
    for _, _, _, length, _, sequence_id, offset, _ in sorted(
        packed_rows, key=lambda row: row[6]
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert (
        max(seq_lengths.values()) == 128
        and len(seq_lengths) < 1.02 * sum(seq_lengths.values()) / 128
    )
    repacked_df = pack_documents(
        docs_df.repartition(3), vocabulary, 128, 32, 60_000, with_ids=False
    )
    assert collect_rows(repacked_df) == [row[:7] for row in packed_rows]


def test_pack_online_preserves_duplicate_chunks_and_extra_columns(spark):
    schema = "doc_id long, piece int, length long, offset string, note string"
    chunks_df = make_df(spark, [(None, 0, 3, "stale", "kept")] * 3, schema)
    packed_rows = collect_rows(
        pack_online(chunks_df, lanes=1, capacity=6), "sequence_id", "offset", "note"
    )
    assert packed_rows == [(0, 0, "kept"), (0, 3, "kept"), (1, 0, "kept")]


def test_stored_matrices_decode_to_original_texts(spark, texts, tmp_path):
    vocabulary = Vocabulary.load(*BYTE_VOCABULARY)
    output_dir = tmp_path / "matrices"
    sequences_df = packed_matrices.pack_matrices(
        make_documents(spark, texts), vocabulary, 128, 60_000
    )
    packed_matrices.write_matrices(sequences_df, str(output_dir))
    table = pq.read_table(output_dir)
    ids, positions, flat_bounds = packed_matrices.as_matrices(table, 128)
    chunks_by_doc = defaultdict(dict)
    for row, row_ids, row_positions in zip(
        table.to_pylist(), ids.tolist(), positions.tolist()
    ):
        bounds = row["cu_seqlens"]
        lengths = np.diff([*bounds, 128])
        assert row_positions == [pos for length in lengths for pos in range(length)]
        assert set(row_ids[bounds[-1] :]) <= {vocabulary.end_id}
        for doc_id, chunk_index, start, end in zip(
            row["doc_ids"], row["pieces"], bounds, bounds[1:]
        ):
            chunks_by_doc[doc_id][chunk_index] = row_ids[start:end]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text in enumerate(texts):
        *full_chunks, last_chunk = [
            chunk for _, chunk in sorted(chunks_by_doc[doc_id].items())
        ]
        assert (
            all(len(chunk) == 128 for chunk in full_chunks)
            and last_chunk[-1] == vocabulary.end_id
        )
        assert tokenizer.decode(sum(full_chunks, []) + last_chunk[:-1]) == (text or "")
    n_tokens = sum(bounds[-1] for bounds in table["cu_seqlens"].to_pylist())
    assert ids.dtype == np.uint16 and flat_bounds[-1] == ids.size < n_tokens + 3 * 128
    assert (
        len(list(output_dir.glob("part-*")))
        == len(set(table["shard"].to_pylist()))
        == 3
    )


def test_shard_skewed_by_duplicate_rows_is_packed_in_multiple_batches(spark, settings):
    docs_df = make_df(spark, [(None, "a b c")] * 400)
    vocabulary = Vocabulary.load(*BYTE_VOCABULARY)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        packed_df = packed_matrices.pack_matrices(
            docs_df, vocabulary, 8, shard_bytes=600
        )
        assert collect_rows(packed_df, "sequence", "cu_seqlens") == [
            (n, [0, 4, 8]) for n in range(200)
        ]
