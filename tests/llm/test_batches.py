"""Test the Arrow batch and array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm.batches import (
    map_batches,
    normalize_words,
    segment_sums,
    iter_text_chunks,
    rebatch_by_key,
)
from tests.llm.corpus import split_words

no_deadline = settings(deadline=None, database=None)
TEXTS = st.lists(st.text("aB \n\té\0", max_size=8), min_size=1, max_size=8)


@no_deadline
@given(TEXTS)
def test_normalize_words_matches_python_reference(texts):
    data, offsets = normalize_words(pa.array(["sliced off", *texts])[1:])
    normalized = [
        data[start:end].tobytes().decode() for start, end in zip(offsets, offsets[1:])
    ]
    assert normalized == [
        "".join(f"{word} " for word in split_words(text)) for text in texts
    ]


@no_deadline
@given(TEXTS, st.integers(1, 20))
def test_text_chunks_preserve_rows_and_stay_near_target_size(texts, target_bytes):
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_text_chunks([batch[:0], batch], target_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1]).encode()) < target_bytes for chunk in chunks)


@no_deadline
@given(st.lists(st.integers(0, 6), min_size=1), st.integers(1, 5), st.integers(1, 5))
def test_rebatch_by_key_does_not_split_groups(keys, batch_rows, min_rows):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_rows)
    rebatched = [
        table["key"].to_pylist() for table in rebatch_by_key(batches, "key", min_rows)
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in rebatched) == len(set(keys))


@no_deadline
@given(st.lists(st.lists(st.integers(0, 9), max_size=3), min_size=1))
def test_empty_segments_sum_to_zero(segments):
    offsets = np.cumsum([0, *map(len, segments)])
    values = np.array(sum(segments, []), np.int64)
    assert segment_sums(values, offsets).tolist() == list(map(sum, segments))


def test_map_batches_uses_small_batches_unless_session_overrides_size(spark):
    def count_batches(session) -> int:
        df = session.range(100, numPartitions=1).selectExpr(
            "repeat('x', 100000) AS text"
        )
        return map_batches(
            df, lambda batches: (batch[:1] for batch in batches), "text string"
        ).count()

    custom_session = spark.newSession()
    custom_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "20m")
    assert (count_batches(spark.newSession()), count_batches(custom_session)) == (3, 1)
