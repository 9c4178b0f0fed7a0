"""Exact top-k inner-product search with Fagin's threshold algorithm.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and each
(block, shard) pair is searched independently. The search sorts the shard once per dimension. A
query scans each sorted list in the direction given by its sign in that dimension, and computes the
full score of every row it sees. The values at the current depth give an upper bound on the score of
any unseen row, and the query stops once that bound falls below its k-th best score. The per-shard
results are then merged.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.batches import enumerate_groups

_QUERY_BATCH_SIZE = 128
_INT64_INFO = np.iinfo(np.int64)


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` component x to floor(scale * x).

    Returns ``vec_id`` and ``vector``. Rows are dropped if the embedding is null or contains a
    null, infinite or NaN component.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches its own id, and ties go to the smaller id. If there are fewer than ``k`` candidates, all
    are returned. Shorter vectors are zero-padded. Rows with a null id, vector or component are
    dropped. Duplicate candidates are preserved, while queries are deduplicated by id, keeping the
    greatest vector. Scores are exact, but clipped to the int64 range. An empty input returns no
    rows.
    """
    candidates = _filter_valid_vectors(candidates)
    num_shards = max(1, -(-candidates.count() // shard_rows))
    # Cap duplicates at k to limit skew: they all hash to one shard, and at most k can be returned.
    repeats = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k)))).alias(
        "repeat"
    )
    candidates = (
        candidates.groupBy("vec_id", "vector")
        .count()
        .select("vec_id", "vector", repeats)
    )
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    num_blocks = max(1, -(-queries.count() // block_rows))
    query_blocks = queries.select(
        "*",
        _hash_bucket(num_blocks).alias("block"),
        _explode_buckets(num_shards).alias("shard"),
    )
    candidate_shards = candidates.select(
        "*",
        _explode_buckets(num_blocks).alias("block"),
        _hash_bucket(num_shards).alias("shard"),
    )
    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        candidate_shards.groupBy("block", "shard")
    )
    matches = cogrouped.applyInArrow(
        partial(_search_cell, k), "query_id long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class SortedLists:
    """A shard's vectors ordered by id, with a sorted row index for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        id_order = np.argsort(ids, kind="stable")
        self.ids = ids[id_order]
        self._vectors = vectors[id_order]
        self._rising = np.argsort(self._vectors, axis=0)
        self._values = np.take_along_axis(self._vectors, self._rising, axis=0)
        self._largest = np.abs(self._values[[0, -1]].astype(float)).max(axis=0)
        self.rows_scored = 0

    def top(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> dict[str, np.ndarray]:
        """Return the top ``k`` rows for each query in a batch, sharing one scan of the lists."""
        num_rows = len(self.ids)
        # Pack each result as score * num_rows - row, so that ties favour the smaller id.
        bound = (
            (int((np.abs(queries.astype(float)) @ self._largest).max()) + 1)
            * num_rows
            * 2
        )
        exact_dtype = float if bound < 2**53 else object
        queries = queries.astype(exact_dtype)
        top_k = np.full((len(queries), k), -bound, exact_dtype)
        active = np.arange(len(queries))
        seen = np.zeros(num_rows, bool)
        depth = 0
        while len(active) and not seen.all():
            scan_range = slice(depth, depth := min(num_rows, 2 * depth + 1))
            active_queries = queries[active]
            scan_descending = active_queries >= 0
            rows = np.union1d(
                self._rising[::-1][scan_range][:, scan_descending.any(axis=0)],
                self._rising[scan_range][:, ~scan_descending.all(axis=0)],
            )
            rows = rows[~seen[rows]]
            seen[rows] = True
            self.rows_scored += len(rows) * len(active)
            packed_scores = (active_queries * num_rows) @ self._vectors[rows].astype(
                exact_dtype
            ).T - rows.astype(exact_dtype)
            packed_scores[ids[active, None] == self.ids[rows]] = -bound
            top_k[active] = np.partition(
                np.hstack([top_k[active], packed_scores]), -k, axis=1
            )[:, -k:]
            frontier = np.where(
                scan_descending, self._values[-depth], self._values[depth - 1]
            )
            threshold = (active_queries * frontier.astype(exact_dtype)).sum(axis=1)
            active = active[threshold * num_rows >= top_k[active].min(axis=1)]
        query_idx, result_idx = np.nonzero(top_k > -bound)
        negated = -top_k[query_idx, result_idx]
        return {
            "query_id": ids[query_idx],
            "vec_id": self.ids[(negated % num_rows).astype(np.int64)],
            "score": np.clip(
                -(negated // num_rows), _INT64_INFO.min, _INT64_INFO.max
            ).astype(np.int64),
        }


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _search_cell(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    schema = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))
    if not queries.num_rows or not candidates.num_rows:
        return schema.empty_table()
    chunks = [*queries["vector"].chunks, *candidates["vector"].chunks]
    matrix = _to_matrix(
        pa.concat_arrays([chunk.cast(pa.list_(pa.int64())) for chunk in chunks])
    )
    ids, (query_vectors, candidate_vectors) = queries["vec_id"].to_numpy(), np.split(
        matrix, [queries.num_rows]
    )
    shard = SortedLists(candidates["vec_id"].to_numpy(), candidate_vectors)
    batches = np.array_split(np.arange(len(ids)), -(-len(ids) // _QUERY_BATCH_SIZE))
    return pa.concat_tables(
        pa.table(shard.top(ids[batch], query_vectors[batch], k), schema)
        for batch in batches
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[enumerate_groups(lengths)] = vectors.flatten().to_numpy()
    return matrix
