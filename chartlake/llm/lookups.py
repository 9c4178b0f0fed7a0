"""Count corpus keys, such as words or byte n-grams, and sum their lookup values per document.

A model trained on the corpus grows with it and is too large to broadcast. Only its hot keys are
broadcast, which resolves nearly all lookups map-side. The remaining keys are rare by construction,
so they go through a regular join without skew. Text is never shuffled, and the number of
broadcast keys affects only performance.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import map_batches, segment_sums, iter_text_chunks
from chartlake.llm.corpus import select_texts
from chartlake.operators.joins import join_on_keys
from chartlake.storage.scratch import materialize

# Maps texts to a flat array of keys (int64 or binary) and the offsets that delimit each text.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

MAX_BROADCAST_KEYS = 500_000
_MAX_BUFFERED_COUNTS = 1_000_000
_ROWS_PER_BATCH = 50_000


def count_keys(
    docs: DataFrame, is_training: Column, extract_keys: KeyExtractor
) -> DataFrame:
    """Count each ``key`` across all texts (``uses``) and across training texts (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for chunk in iter_text_chunks(batches):
            keys, offsets = extract_keys(chunk["text"])
            keys = pc.dictionary_encode(keys)
            indices, size = keys.indices.to_numpy(), len(keys.dictionary)
            train_mask = np.repeat(
                chunk["training"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            counts = [
                np.bincount(idx, minlength=size)
                for idx in (indices, indices[train_mask])
            ]
            buffer.append(
                pa.table([keys.dictionary, *counts], ["key", "uses", "count"])
            )
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                buffer = [_merge_counts(buffer)]
            if len(buffer[0]) >= _MAX_BUFFERED_COUNTS // 2:
                yield from buffer.pop(0).to_batches(_ROWS_PER_BATCH)
        if buffer:
            yield from _merge_counts(buffer).to_batches(_ROWS_PER_BATCH)

    texts = select_texts(docs, F.coalesce(is_training, F.lit(False)).alias("training"))
    partial_counts = map_batches(
        texts,
        count_partition,
        f"key {_infer_key_type(extract_keys)}, uses long, count long",
    )
    totals = [F.sum(name).alias(name) for name in ("uses", "count")]
    return materialize(partial_counts.groupBy("key").agg(*totals))


def sum_values(
    docs: DataFrame,
    lookup: DataFrame,
    extract_keys: KeyExtractor,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``doc_id``, the key count (``keys``) and the summed lookup values for each input row.

    ``lookup`` has ``key`` and ``uses`` from ``count_keys``, plus the double columns to sum.
    """
    value_cols = [name for name in lookup.columns if name not in ("key", "uses")]
    is_hot = _hot_key_condition(lookup, max_broadcast_keys)
    hot_rows = (
        lookup.filter(is_hot).select("key", *value_cols).toArrow().combine_chunks()
    )
    hot_lookup = docs.sparkSession.sparkContext.broadcast(hot_rows)

    def sum_hot_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_keys = hot_lookup.value["key"].combine_chunks()
        values = {
            name: np.append(hot_lookup.value[name].to_numpy(), 0.0)
            for name in value_cols
        }
        for chunk in iter_text_chunks(batches):
            keys, offsets = extract_keys(chunk["text"])
            indices = pc.index_in(keys, hot_keys).fill_null(len(hot_keys)).to_numpy()
            misses = np.flatnonzero(indices == len(hot_keys))
            rare_keys = pa.ListArray.from_arrays(
                np.searchsorted(misses, offsets), keys.take(misses)
            )
            sums = {
                name: segment_sums(values[name][indices], offsets)
                for name in value_cols
            }
            base_columns = {
                "doc_id": chunk["doc_id"],
                "keys": np.diff(offsets),
                "rare": rare_keys,
            }
            yield pa.record_batch(base_columns | sums)

    fields = [
        "doc_id long",
        "keys long",
        f"rare array<{_infer_key_type(extract_keys)}>",
    ]
    schema = ", ".join([*fields, *(f"{name} double" for name in value_cols)])
    partial_sums = map_batches(select_texts(docs), sum_hot_values, schema)
    hot_sums = materialize(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )
    rare_occurrences = hot_sums.select("row", F.explode("rare").alias("key"))
    rare_values = join_on_keys(
        rare_occurrences, lookup.filter(~is_hot), ["key"]
    ).select("row", *value_cols)
    combined = hot_sums.drop("rare").unionByName(rare_values, allowMissingColumns=True)
    passthrough_aggs = [F.max(name).alias(name) for name in ("doc_id", "keys")]
    return (
        combined.groupBy("row")
        .agg(*passthrough_aggs, *(F.sum(name).alias(name) for name in value_cols))
        .drop("row")
    )


def _hot_key_condition(lookup: DataFrame, limit: int) -> Column:
    """Build a filter on ``uses`` matching at most ``limit`` keys, from a log-scale histogram."""
    bucket = F.floor(4 * F.log2("uses"))
    total = 0
    for bucket_id, key_count in sorted(
        lookup.groupBy(bucket).count().collect(), reverse=True
    ):
        total += key_count
        if total > limit:
            return bucket > bucket_id
    return F.lit(True)


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by("key", use_threads=False)
    totals = grouped.aggregate([("uses", "sum"), ("count", "sum")])
    return totals.rename_columns(["key", "uses", "count"])


def _infer_key_type(extract_keys: KeyExtractor) -> str:
    return "long" if extract_keys(pa.array([""]))[0].type == pa.int64() else "binary"
