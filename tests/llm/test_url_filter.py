"""Test the Bloom filter cascade and URL rules against exact set membership and string matching."""

import random
import re

import pytest
from pyspark.sql import functions as F

from chartlake.llm.bloom_cascade import BloomCascade
from chartlake.llm.url_filter import classify_urls
from tests.comparing import collect_rows
from tests.llm.corpus import make_df, get_physical_plan, with_conflicting_columns

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(40_000)
    members_df = spark.range(0, 50_000, 25)
    cascade = BloomCascade.of(members_df, universe_df)
    key = F.col("id")
    assert (
        universe_df.filter(cascade.levels[0].accepts(key) & (key % 25 != 0)).count()
        > 100
    )
    all_keys_df = universe_df.union(members_df)
    assert all_keys_df.filter(cascade.contains(key) != (key % 25 == 0)).isEmpty()
    assert len(cascade.levels) > 2
    assert (
        64 * sum(len(level.words) for level in cascade.levels) < 18 * members_df.count()
    )


@pytest.mark.parametrize("rules_per_pass", [1_000, 30])
def test_longest_matching_rule_takes_precedence(spark, rules_per_pass):
    rng = random.Random(1)

    def generate_host_and_path(max_labels: int, max_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_length)))[
                : rng.randint(0, max_length)
            ],
        )

    rules = [
        (*generate_host_and_path(3, 4), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    urls = [generate_host_and_path(4, 6) for _ in range(600)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (page_id, host, path, *max(matches, default=(0, 0, None, "allow"))[2:])
        )
    pages_df = make_df(
        spark, enumerate(f"http://{host}{path}" for host, path in urls), PAGES
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df),
        make_df(spark, rules, RULES),
        "allow",
        rules_per_pass,
    )
    assert collect_rows(classified_df) == expected
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(classified_df))


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "a." * 50_000 + "site.test"
    cases = [
        (None, "", "", None, "block"),
        ("site.test/en", "", "", None, "block"),
        ("x://SITE.test?to=y://other/en", "site.test", "", "site.test", "allow"),
        (
            "://É.site.test/en/a\nb#top",
            "É.site.test",
            "/en/a\nb",
            "site.test/en",
            "block",
        ),
        ("x://site.test/EN", "site.test", "/EN", "site.test", "allow"),
        ("x://website.test/en", "website.test", "/en", None, "block"),
        (f"x://{long_host}/", long_host, "/", "site.test", "allow"),
    ]
    rules = [
        ("Site.Test", None, "allow"),
        *(("site.test", "/en", v) for v in ("allow", "block")),
    ]
    rules += [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("test", "/", None),
        ("te", "st", "allow"),
    ]
    pages_df = make_df(
        spark, [(page_id, case[0]) for page_id, case in enumerate(cases)] * 2, PAGES
    )
    actual = collect_rows(
        classify_urls(pages_df, make_df(spark, rules, RULES), default="block")
    )
    assert (
        actual[::2] == actual[1::2] == [(n, *case[1:]) for n, case in enumerate(cases)]
    )


def test_uses_default_verdict_when_rules_are_empty(spark):
    classified_df = classify_urls(
        make_df(spark, [(None, "x://a/b")], PAGES), make_df(spark, [], RULES)
    )
    assert collect_rows(classified_df) == [(None, "a", "/b", None, "allow")]
