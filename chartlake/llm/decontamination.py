"""Detect benchmark items in documents using sliding-window SimHash and multi-index hashing.

A window is any span of a document with the same length as some item. Windows and items get 64-bit
SimHash fingerprints over the benchmark's weighted shingles. An index of fingerprint blocks returns
every item of the window's size within the Hamming radius (Norouzi et al., "Fast Search in Hamming
Space with Multi-Index Hashing", 2012). Candidates are verified by weighted Jaccard similarity.

Three optimizations leave the results unchanged. A window is pruned if so many of its shingles are
unmatched (absent from the benchmark) that no item can reach the threshold. It is also pruned if it
starts with an unmatched shingle, since the next window is then at least as similar. Finally,
passages shared by multiple documents are deduplicated and searched once. The first filter runs
before materialization, so common phrases that most documents share with a benchmark cost only the
lookup.

An item shorter than a shingle is treated as a single shingle of its own length. A window either
matches it exactly or not at all, so these items are looked up directly in a second pass over the
documents.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.text import words
from chartlake.llm.corpus import broadcast_if_small, select_texts, anti_join
from chartlake.llm.expressions import constant
from chartlake.operators.joins import join_on_keys
from chartlake.storage.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# At a similarity of 0.8, fingerprints differ by 7 to 10 bits on average, plus or minus 3.
HAMMING_RADIUS = 17
FINGERPRINT_BLOCKS = 6
# Weight of a shingle found in at most one item. Drops by one each time the item count doubles.
FULL_WEIGHT = 16
_EPSILON = 1e-9


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Drop documents flagged by ``find_leaks``, preserving all columns and duplicates in the rest.

    Each row is evaluated on its own text, even when IDs are null or duplicated.
    """
    contaminated = (
        find_leaks(docs, benchmark, **search_options)
        .select("doc_id", "text_hash")
        .distinct()
    )
    text_hash = F.xxhash64(F.col("text").cast("string"))
    return anti_join(docs, materialize(contaminated), F.col("doc_id"), text_hash)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = HAMMING_RADIUS,
    blocks: int = FINGERPRINT_BLOCKS,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    The output has ``doc_id``, ``item_id`` and, for the most similar window (earliest on ties),
    ``similarity``, Hamming ``distance``, ``first_word`` (zero-based) and ``word_count``.
    ``text_hash`` distinguishes texts that share an ID; a null ID is treated like any other.

    Words are lowercased runs of letters and digits, and shingles are compared by 64-bit hash.
    Shingles shared by many items, such as instructions, are down-weighted. Positions past the end
    of a document count as unmatched shingles. An item shorter than a shingle, even a single word,
    matches wherever its words appear consecutively. Null texts and texts without words never
    match. Texts are never truncated, duplicate rows count once, other columns are ignored, and the
    result is empty if either input is empty.
    """
    if not 0 < min_similarity <= 1 or not 2 <= blocks <= 64:
        raise ValueError(
            "the similarity must lie in (0, 1], and the blocks must number 2 to 64"
        )
    tokenized_docs = _tokenize_docs(docs)
    tokenized_items = _tokenize_docs(
        benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
    )
    weights, items = _build_benchmark_model(
        _explode_shingles(tokenized_items, shingle_words)
    )
    size_range = [F.coalesce(agg_func("size"), F.lit(1)) for agg_func in (F.min, F.max)]
    item_count, min_size, max_size = items.agg(F.count("*"), *size_range).first()
    min_hits = max(1, math.ceil(min_size * min_similarity - _EPSILON))
    max_gap = int(max_size * (1 - min_similarity) + _EPSILON)

    weight_lookup = broadcast_if_small(weights, weights.count())
    hits = _explode_shingles(tokenized_docs, shingle_words).join(
        weight_lookup, "shingle"
    )
    occurrences = materialize(
        _group_into_passages(hits, max_gap).filter(F.size("hits") >= min_hits)
    )
    passages = materialize(occurrences.select("passage", "hits").distinct())

    windows = _fingerprint_windows(passages, min_hits, max_size, min_similarity)
    candidates = join_within_hamming_radius(
        windows, items.drop("shingles"), item_count, radius, blocks
    )
    matches = _verify_candidates(candidates, passages, items, min_similarity)

    leaks = join_on_keys(occurrences.drop("hits"), matches, ["passage"]).withColumns(
        {
            "first_word": (F.col("first_place") + F.col("start")).cast("long"),
            "word_count": F.col("size") + shingle_words - 1,
        }
    )
    short_items = tokenized_items.filter(F.size("words") < shingle_words)
    if counts_by_length := dict(short_items.groupBy(F.size("words")).count().collect()):
        exact_matches = _find_exact_matches(
            tokenized_docs, short_items, counts_by_length
        )
        leaks = leaks.select(*exact_matches.columns).union(exact_matches)
    ranking = F.struct(
        "similarity", -F.col("first_word"), "distance", "first_word", "word_count"
    )
    best_matches = leaks.groupBy("doc_id", "text_hash", "item_id").agg(
        F.max(ranking).alias("best")
    )
    detail_cols = [
        f"best.{name}"
        for name in ("similarity", "distance", "first_word", "word_count")
    ]
    return best_matches.select("doc_id", "item_id", *detail_cols, "text_hash")


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, item_count: int, radius: int, blocks: int
) -> DataFrame:
    """Join rows of equal ``size`` whose ``fingerprint`` differs by at most ``radius`` bits.

    Any such pair differs by at most ``radius // blocks`` bits in some block, so the index stores
    every variant of each item's blocks within that distance. Each pair is emitted once, with its
    ``distance``, by the first matching block.
    """
    block_radius = radius // blocks
    block_bits = [
        range(64 * block // blocks, 64 * (block + 1) // blocks)
        for block in range(blocks)
    ]
    masks = [_to_signed_int64(block) for block in block_bits]
    bit_flips = [
        {"mask": mask, "change": _to_signed_int64(flipped)}
        for mask, block in zip(masks, block_bits)
        for num_flips in range(block_radius + 1)
        for flipped in combinations(block, num_flips)
    ]
    block_value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    index = (
        items.select(
            "*",
            F.inline(constant(bit_flips, "array<struct<mask: long, change: long>>")),
        )
        .withColumn("value", block_value.bitwiseXOR(F.col("change")))
        .withColumnRenamed("fingerprint", "item_fingerprint")
        .drop("change")
    )
    mask_array = constant(masks, "array<long>")
    probes = windows.withColumn("mask", F.explode(mask_array)).withColumn(
        "value", block_value
    )
    index = broadcast_if_small(index, item_count * len(bit_flips))
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    matching_masks = [
        F.when(F.bit_count(diff_bits.bitwiseAND(m)) <= block_radius, F.lit(m))
        for m in masks
    ]
    return (
        probes.join(index, ["size", "mask", "value"])
        .withColumn("distance", F.bit_count(diff_bits))
        .filter(
            (F.col("distance") <= radius)
            & (F.col("mask") == F.coalesce(*matching_masks))
        )
        .drop("mask", "value", "fingerprint", "item_fingerprint")
    )


def _tokenize_docs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``words`` for documents with at least one word."""
    tokenized_docs = select_texts(docs).select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.explode(F.array(words("text"))).alias("words"),
    )
    return tokenized_docs.filter(F.size("words") > 0)


def _explode_shingles(tokenized_docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per shingle, using codegen expressions that avoid copying text or words."""
    positions = F.sequence(F.lit(0), F.size("words") - shingle_words)
    exploded = tokenized_docs.filter(F.size("words") >= shingle_words).withColumn(
        "place", F.explode(positions)
    )
    return exploded.select(
        "doc_id", "text_hash", "place", _hash_shingle(F.col("place"), shingle_words)
    )


def _hash_shingle(position: Column, length: int) -> Column:
    """Hash up to ``length`` words starting at ``position``."""
    return F.xxhash64(*(F.get("words", position + i) for i in range(length))).alias(
        "shingle"
    )


def _find_exact_matches(
    tokenized_docs: DataFrame, items: DataFrame, counts_by_length: dict[int, int]
) -> DataFrame:
    """Find windows equal to an item. ``counts_by_length`` maps item length to number of items."""
    item_hashes = items.select(
        F.col("doc_id").alias("item_id"),
        F.size("words").alias("word_count"),
        _hash_shingle(F.lit(0), max(counts_by_length)),
    )
    exploded = tokenized_docs.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.size("words") - 1))
    )
    ngrams = [
        F.struct(F.lit(n).alias("word_count"), _hash_shingle(F.col("place"), n))
        for n in counts_by_length
    ]
    windows = exploded.select(
        "doc_id", "text_hash", "place", F.inline(F.array(*ngrams))
    )
    item_lookup = broadcast_if_small(item_hashes, sum(counts_by_length.values()))
    return windows.join(item_lookup, ["word_count", "shingle"]).select(
        "doc_id",
        "text_hash",
        "item_id",
        F.lit(1.0).alias("similarity"),
        F.lit(0).alias("distance"),
        F.col("place").cast("long").alias("first_word"),
        "word_count",
    )


def _build_benchmark_model(shingles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the benchmark's shingle weights, and each item's size, fingerprint and shingles."""
    shingle_counts = shingles.groupBy(
        F.xxhash64("doc_id", "text_hash").alias("item"),
        F.col("doc_id").alias("item_id"),
        "shingle",
    ).count()
    log2_frequency = F.length(F.bin(F.count("*"))) - 1
    weight = F.greatest(FULL_WEIGHT - log2_frequency, F.lit(1)).alias("weight")
    weights = materialize(shingle_counts.groupBy("shingle").agg(weight))
    items = join_on_keys(shingle_counts, weights, ["shingle"]).groupBy(
        "item", "item_id"
    )
    return weights, materialize(
        items.agg(
            F.sum("count").cast("int").alias("size"),
            _simhash("count * weight").alias("fingerprint"),
            F.collect_list(F.struct("shingle", "count", "weight")).alias("shingles"),
        )
    )


def _group_into_passages(hits: DataFrame, max_gap: int) -> DataFrame:
    """Group each document's shingle hits into passages, splitting at gaps over ``max_gap``."""
    doc_keys = ["doc_id", "text_hash"]
    window_spec = Window.partitionBy(*doc_keys).orderBy("place")
    is_continuation = F.col("place") - F.lag("place").over(window_spec) <= max_gap + 1
    with_boundaries = hits.distinct().withColumn(
        "begins", F.when(is_continuation, None).otherwise(F.col("place"))
    )
    with_passage_start = with_boundaries.withColumn(
        "first_place", F.max("begins").over(window_spec)
    )
    hit = F.struct(
        (F.col("place") - F.col("first_place")).alias("place"), "shingle", "weight"
    )
    grouped_hits = with_passage_start.groupBy(*doc_keys, "first_place")
    passages = grouped_hits.agg(F.sort_array(F.collect_list(hit)).alias("hits"))
    return passages.withColumn("passage", F.xxhash64("hits"))


def _fingerprint_windows(
    passages: DataFrame, min_hits: int, max_size: int, min_similarity: float
) -> DataFrame:
    """Fingerprint windows of every size that contain enough benchmark shingles.

    SimHash votes are computed as one running sum per start position and reused for all sizes.
    """
    last_start = F.size("hits") - min_hits + 1
    starts = passages.withColumn(
        "first_hit", F.explode(F.sequence(F.lit(1), last_start))
    )
    window_hits = starts.select(
        "passage",
        "first_hit",
        F.element_at("hits", F.col("first_hit"))["place"].alias("start"),
        F.inline(F.slice("hits", F.col("first_hit"), F.lit(max_size))),
    )
    over_clause = (
        "OVER (PARTITION BY passage, first_hit ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    window_spec = Window.partitionBy("passage", "first_hit").orderBy("place")
    prefixes = window_hits.filter(F.col("place") - F.col("start") < max_size).select(
        "passage",
        "first_hit",
        "start",
        (F.col("place") - F.col("start") + 1).alias("shortest"),
        (F.lead("place").over(window_spec) - F.col("start")).alias("before_next"),
        F.row_number().over(window_spec).alias("hit_count"),
        _simhash("weight", over_clause).alias("fingerprint"),
    )
    max_size_for_hits = F.floor(F.col("hit_count") / min_similarity + _EPSILON).cast(
        "int"
    )
    size_limit = F.least("before_next", max_size_for_hits, F.lit(max_size))
    windows = prefixes.filter(F.col("shortest") <= size_limit)
    windows = windows.withColumn("size", F.explode(F.sequence("shortest", size_limit)))
    return windows.drop("shortest", "before_next")


def _verify_candidates(
    candidates: DataFrame, passages: DataFrame, items: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best window per passage and item that meets the weighted Jaccard threshold."""
    window = F.slice("hits", F.col("first_hit"), F.col("hit_count"))
    with_hits = join_on_keys(candidates, passages, ["passage"]).withColumn(
        "hits", window
    )
    pairs = join_on_keys(with_hits, items.select("item", "shingles"), ["item"])

    def count_in_window(shingle: Column) -> Column:
        return F.col("hit_count") - F.size(
            F.array_remove(F.col("hits.shingle"), shingle)
        )

    unmatched_weight = (F.col("size") - F.col("hit_count")) * FULL_WEIGHT
    weighted_pairs = pairs.withColumns(
        {
            "shared": _array_sum(
                "shingles",
                lambda s: F.least(s["count"], count_in_window(s["shingle"]))
                * s["weight"],
            ),
            "both": _array_sum("shingles", lambda s: s["count"] * s["weight"])
            + _array_sum("hits", lambda hit: hit["weight"])
            + unmatched_weight,
        }
    )
    similarity = (F.col("shared") / (F.col("both") - F.col("shared"))).alias(
        "similarity"
    )
    window = F.struct(
        similarity, (-F.col("start")).alias("earliness"), "start", "size", "distance"
    )
    best_windows = weighted_pairs.groupBy("passage", "item_id").agg(
        F.max(window).alias("best")
    )
    matches = best_windows.select("passage", "item_id", "best.*")
    return matches.filter(F.col("similarity") >= min_similarity)


def _simhash(weight_expr: str, over_clause: str = "") -> Column:
    """Build an aggregate or window expression for the weighted SimHash of ``shingle``."""
    votes = [
        f"sum(({weight_expr}) * (2 * getbit(shingle, {bit}) - 1)) {over_clause}"
        for bit in range(64)
    ]
    bits = [f"shiftleft(bigint({vote} > 0), {bit})" for bit, vote in enumerate(votes)]
    octets = [" | ".join(bits[start : start + 8]) for start in range(0, 64, 8)]
    return F.expr(" | ".join(f"({octet})" for octet in octets))


def _array_sum(array_col: str, func) -> Column:
    return F.aggregate(array_col, F.lit(0).cast("long"), lambda acc, x: acc + func(x))


def _to_signed_int64(bits) -> int:
    """Return the signed 64-bit integer with the given bit positions set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)
