"""Test the license scan against a reference that runs every rule on every text with Python's re."""

import random
import re
from re import _parser as regex_parser

import pytest

from chartlake.llm.license_rules import RULES, parse_rules
from chartlake.llm.licenses import scan_licenses
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    split_words,
    get_physical_plan,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "See the GNU Lesser General Public License v2.1": ["lgpl-2"],
    "Photo: CC BY-NC-SA 4.0. Text: CC BY-NC.": ["cc-by-nc", "cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3"],
    "Copyright (c) 2020 Someone. All rights reserved.": [
        "all-rights-reserved",
        "copyright",
    ],
    "Dual: GPLv2 or MPL-2.0": ["gpl-2", "mpl-2"],
    "It is not licensed under the MIT License.": [],
    "Sie kam mit dem Zug. The Apache helicopter has a public domain name.": [],
}


def generate_matching_text(tree, rng: random.Random) -> str:
    """Generate a random string that matches the parsed regex."""

    def generate_fragment(opcode: str, value) -> str:
        match opcode:
            case "LITERAL":
                return chr(value)
            case "RANGE":
                return chr(rng.randint(*value))
            case "IN":
                return generate_matching_text([rng.choice(value)], rng)
            case "BRANCH":
                return generate_matching_text(rng.choice(value[1]), rng)
        min_repeats, max_repeats, subpattern = value
        return "".join(
            generate_matching_text(subpattern, rng)
            for _ in range(rng.randint(min_repeats, max_repeats))
        )

    return "".join(generate_fragment(str(opcode), value) for opcode, value in tree)


def detections(text: str | None, rules) -> list[tuple]:
    normalized = " ".join(split_words(text, WORD_PATTERN))
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            *rule[:2],
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def suppresses(match: tuple, other: tuple) -> bool:
        if match[3] != other[3]:
            return match[3] > other[3] and match[0] <= other[1] and other[0] <= match[1]
        if match[:2] == other[:2]:
            return match[4] < other[4]
        return match[0] <= other[0] and other[1] <= match[1]

    return [
        (*match, not any(suppresses(other, match) for other in matches))
        for match in matches
    ]


def assert_same_detections(spark, texts: list, rules) -> None:
    rows = (
        scan_licenses(make_documents(spark, texts), rules).orderBy("doc_id").collect()
    )
    for row, text in zip(rows, texts, strict=True):
        assert row.n_words == len(split_words(text, WORD_PATTERN))
        assert set(map(tuple, row.detections)) == set(detections(text, rules)), text


def test_every_rule_match_contains_a_rule_keyword():
    rng = random.Random(1)
    assert len(RULES) > 200
    for rule in RULES:
        tree = regex_parser.parse(rule.pattern)
        for text in (generate_matching_text(tree, rng) for _ in range(200)):
            assert " ".join(split_words(text, WORD_PATTERN)) == text
            assert set(text.split()) & set(rule.keywords), (rule, text)


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(2)
    phrases = [
        generate_matching_text(regex_parser.parse(rule.pattern), rng) for rule in RULES
    ]
    texts = [f"{phrase}; {rng.choice(phrases)}".replace("t", "T") for phrase in phrases]
    assert_same_detections(spark, [*texts, *EDGE_CASE_TEXTS], RULES)


def test_dense_overlap_resolution_matches_brute_force(spark):
    lines = [
        "priority 50",
        "x a a",
        "y a a b",
        "z b b a",
        "w a a [ab]",
        "v c c(?: a){1,9}",
    ]
    rules = list(parse_rules("\n".join([*lines, "priority 60", "- c b c"])))
    rng = random.Random(3)
    texts = [" ".join(rng.choices("aaabc", k=rng.randrange(300))) for _ in range(20)]
    assert_same_detections(spark, texts, rules)


def test_common_notices_get_their_most_specific_labels(spark):
    licenses_df = scan_licenses(make_documents(spark, NOTICES))
    assert [row[1] for row in collect_rows(licenses_df, "doc_id", "labels")] == list(
        NOTICES.values()
    )
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(licenses_df))


def test_scan_finds_all_notices_in_long_text_and_preserves_duplicate_rows(spark):
    rows = scan_licenses(
        make_df(spark, [(None, "CC BY-NC-SA, " * 5_000)] * 2)
    ).collect()
    assert rows[0] == rows[1] and len(rows[0].detections) == 10_000
    assert rows[0][:4] == (None, 20_000, ["cc-by-nc-sa"], pytest.approx(0.8))
