"""Test benchmark contamination detection against a brute-force sliding-window comparison."""

import random
import re
from collections import Counter

import pytest

from chartlake.llm.decontamination import (
    FULL_WEIGHT,
    drop_contaminated,
    find_leaks,
    join_within_hamming_radius,
)
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    WORDS,
    make_documents,
    make_df,
    prose,
    with_conflicting_columns,
)


def shingles(text: str | None, length: int = 5) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    starts = range(max(len(words) - length + 1, bool(words)))
    return [tuple(words[start : start + length]) for start in starts]


def brute_force_leaks(texts: list, items: list) -> list[tuple]:
    item_shingles = [Counter(shingles(item)) for item in items]
    item_freq = Counter(shingle for counts in item_shingles for shingle in counts)

    def total_weight(counts: Counter) -> int:
        return sum(
            n * (FULL_WEIGHT + 1 - max(item_freq[s], 1).bit_length())
            for s, n in counts.items()
        )

    leaks = []
    for doc_id, text in enumerate(texts):
        for item_id, counts in enumerate(item_shingles):
            doc_shingles = shingles(text, max(map(len, counts), default=5))
            if counts.keys().isdisjoint(doc_shingles):
                continue
            padded = doc_shingles + [None] * counts.total()
            windows = [
                Counter(padded[i : i + counts.total()])
                for i in range(len(doc_shingles))
            ]
            similarity = max(
                total_weight(window & counts) / total_weight(window | counts)
                for window in windows
            )
            leaks += [(doc_id, item_id, pytest.approx(similarity))] * (
                similarity >= 0.8
            )
    return leaks


def test_find_leaks_matches_brute_force(spark):
    rng = random.Random(1)
    instruction = prose(rng, 15)
    items = [prose(rng, rng.randint(5, 130)) for _ in range(12)]
    items += [f"{instruction} {prose(rng, 12)}" for _ in range(6)]
    items += [items[0], "la la la la la la la la", "One", "", None]
    texts = [*EDGE_CASE_TEXTS, "One more", instruction, "la " * 30, " ".join(items[:6])]
    for _ in range(150):
        words = rng.choice(items[:18]).split()
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
            words[pos : pos + rng.randrange(2)] = ["edited"] * rng.randrange(2)
        context = [prose(rng, rng.choice([0, 30])) for _ in range(2)]
        texts.append(f" {' '.join(words).upper()}\n".join(context))
    leaks_df = find_leaks(
        make_documents(spark, texts),
        make_df(spark, enumerate(items), TABLE_SCHEMAS["benchmark"]),
    )
    leaks = collect_rows(leaks_df, "doc_id", "item_id", "similarity")
    assert leaks == brute_force_leaks(texts, items)
    assert sum(similarity < 1 for *_, similarity in leaks) > 20


@pytest.mark.parametrize("radius, blocks", [(17, 6), (3, 4), (5, 2)])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, radius, blocks):
    rng = random.Random(2)
    items = [rng.getrandbits(64) for _ in range(20)]
    windows = []
    for flips in [0, radius, radius, radius + 1] * 100:
        # Evenly spaced bit flips are the worst case: they maximize the minimum per-block distance.
        bits = rng.choice(
            [rng.sample(range(64), flips), [64 * n // flips for n in range(flips)]]
        )
        windows.append(rng.choice(items) ^ sum(1 << bit for bit in bits))

    def make_fingerprint_df(id_col: str, fingerprints: list[int]):
        rows = [
            (row_id, 1, (bits + 2**63) % 2**64 - 2**63)
            for row_id, bits in enumerate(fingerprints)
        ]
        return make_df(spark, rows, f"{id_col} int, size int, fingerprint long")

    joined_df = join_within_hamming_radius(
        make_fingerprint_df("window", windows),
        make_fingerprint_df("item", items),
        20,
        radius,
        blocks,
    )
    pairs = [
        (window_id, item_id, (window_bits ^ item_bits).bit_count())
        for window_id, window_bits in enumerate(windows)
        for item_id, item_bits in enumerate(items)
    ]
    assert collect_rows(joined_df, "window", "item", "distance") == [
        p for p in pairs if p[2] <= radius
    ]


@pytest.mark.parametrize("min_similarity, leaking", [(1.0, [0]), (0.8, [0, 1, 2])])
def test_partial_matches_of_shortest_item_respect_min_similarity(
    spark, min_similarity, leaking
):
    item = WORDS[:24]
    docs_df = make_documents(
        spark, [" ".join(["see", *item[start:]]) for start in range(len(item))]
    )
    benchmark_df = make_df(
        spark,
        enumerate(map(" ".join, (item, WORDS[24:90]))),
        TABLE_SCHEMAS["benchmark"],
    )
    leaks_df = find_leaks(docs_df, benchmark_df, min_similarity=min_similarity)
    assert collect_rows(leaks_df, "doc_id", "item_id", "similarity") == [
        (start, 0, pytest.approx((20 - start) / (20 + start))) for start in leaking
    ]


@pytest.mark.parametrize("lengths", [[3], [1, 2, 3, 4, 5, 6]])
def test_items_shorter_than_a_shingle_are_found_inside_longer_texts(spark, lengths):
    items = [WORDS[10 * length : 11 * length] for length in lengths]
    filler, texts, expected = WORDS[100:107], [], []
    for item_id, item in enumerate(items):
        for first_word, words in [(0, item), (0, item + filler), (7, filler + item)]:
            for repeats in (1, 2):
                expected.append((len(texts), item_id, 1.0, 0, first_word, len(item)))
                texts.append(", ".join(words * repeats).upper())
        texts += [" ".join(filler + item[:-1]), " ".join(item[1:] + filler + item[:-1])]
    benchmark_df = make_df(
        spark, enumerate(map(" ".join, items)), TABLE_SCHEMAS["benchmark"]
    )
    assert (
        collect_rows(
            find_leaks(make_documents(spark, texts), benchmark_df).drop("text_hash")
        )
        == expected
    )


def test_leak_at_end_of_long_text_is_reported_once(spark):
    rng = random.Random(3)
    item = prose(rng, 30)
    docs_df = make_df(spark, [(1, f"{prose(rng, 200_000)} {item} {item}")] * 2)
    leaks_df = find_leaks(
        docs_df, make_df(spark, [(None, item)] * 2, TABLE_SCHEMAS["benchmark"])
    )
    assert collect_rows(leaks_df.drop("text_hash")) == [(1, None, 1.0, 0, 200_000, 30)]


def test_drop_contaminated_filters_by_text_not_doc_id(spark):
    item = prose(random.Random(4), 20)
    clean_rows = [(1, "fine"), (1, "fine"), (2, None), (None, "fine")]
    docs_df = with_conflicting_columns(
        make_df(spark, [*clean_rows, (1, item), (None, f"See: {item}")])
    )
    filtered_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(
            make_df(spark, [(1, item)], TABLE_SCHEMAS["benchmark"])
        ),
    )
    assert (
        filtered_df.columns == docs_df.columns
        and collect_rows(filtered_df, "doc_id", "text") == clean_rows
    )
