"""Classify URLs against host and path allowlists and blocklists, exactly and without a join.

Each URL expands to a few lookup keys: its host suffixes combined with its path prefixes, at the
lengths that occur in the rules. A Bloom filter cascade is built over the keys of the whole corpus,
so every page is classified within its own partition, and skew by host has no effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.bloom_cascade import BloomCascade
from chartlake.llm.expressions import ascii_lower, constant, let
from chartlake.storage.scratch import materialize

# At most about 15 MB of filters, even against a universe of 10^15 keys.
RULES_PER_PASS = 2_000_000
_MATCH_SCHEMA = "struct<length: int, host_length: int, rule: string, blocks: boolean>"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page's ``url``.

    A rule has a ``host``, a ``path`` and a ``verdict`` (``allow`` or ``block``). It matches URLs on
    that host or its subdomains whose path starts with the rule's path. The longest rule wins, with
    ties going to the longer host and then to the block rule. An unmatched URL gets a null rule and
    the ``default`` verdict. A null rule path matches every path. Rules with no host, an unknown
    verdict or a path missing its leading slash are ignored.

    The host is the text between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased. A
    null URL, or one without ``://``, has an empty host and path. URLs may be of any length,
    duplicate rows are preserved, other columns are ignored, and an empty input returns no rows.

    The filters are embedded in the query plan, so rule sets larger than ``rules_per_pass`` are
    applied in multiple passes.
    """
    rules = _filter_valid_rules(rules)
    num_passes = max(1, -(-rules.count() // rules_per_pass))
    urls = _parse_urls(pages).withColumn("match", F.lit(None).cast(_MATCH_SCHEMA))
    for pass_idx in range(num_passes):
        rule_batch = rules.filter(
            F.pmod(F.xxhash64("host", "path"), F.lit(num_passes)) == pass_idx
        )
        urls = materialize(urls) if pass_idx else urls
        urls = urls.withColumn(
            "match", F.greatest("match", _longest_match(urls, rule_batch))
        )
    is_blocked = F.col("match.blocks")
    verdict = F.when(is_blocked, "block").when(~is_blocked, "allow").otherwise(default)
    return urls.select(
        "page_id", "host", "path", "match.rule", verdict.alias("verdict")
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return pages.select("page_id", ascii_lower(host).alias("host"), path.alias("path"))


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    rules = rules.filter(F.col("verdict").isin("allow", "block")).select(
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        (F.col("verdict") == "block").alias("blocks"),
    )
    return rules.filter(
        F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(r"\A(/|\z)")
    )


def _longest_match(urls: DataFrame, rules: DataFrame) -> Column:
    """Return the longest rule matching each row's host and path, or null if none matches."""
    key_lengths = (
        rules.select(F.size(F.split("host", r"\.")), F.length("path"))
        .distinct()
        .collect()
    )
    lookup_keys = _build_lookup_keys(sorted(map(list, key_lengths)))
    rule_keys = rules.select(F.concat("host", "path"))
    rule_filter = BloomCascade.of(rule_keys, urls.select(F.explode(lookup_keys)))
    block_filter = BloomCascade.of(
        rules.filter("blocks").select(F.concat("host", "path")), rule_keys
    )

    def build_match(key: Column) -> Column:
        host_length = F.length(F.substring_index(key, "/", 1))
        return F.struct(
            F.length(key), host_length, key, block_filter.contains(key)
        ).cast(_MATCH_SCHEMA)

    return F.array_max(
        F.transform(
            F.filter(lookup_keys, lambda key: rule_filter.contains(key)), build_match
        )
    )


def _build_lookup_keys(key_lengths: list[list[int]]) -> Column:
    """Build a row's lookup keys, one per applicable (host label count, path length) pair."""

    def build_keys(url: Column) -> Column:
        def build_key(lengths: Column) -> Column:
            suffix = F.call_function(
                "substring_index", url["host"], F.lit("."), -lengths[0]
            )
            return F.concat(suffix, F.left(url["path"], lengths[1]))

        applicable_lengths = F.filter(
            constant(key_lengths, "array<array<int>>"),
            lambda lengths: (lengths[0] <= url["labels"])
            & (lengths[1] <= url["length"]),
        )
        return F.transform(applicable_lengths, build_key)

    num_labels = F.size(F.split("host", r"\."))
    path_length = F.length("path")
    return let(
        F.struct(
            "host", "path", num_labels.alias("labels"), path_length.alias("length")
        ),
        build_keys,
    )
