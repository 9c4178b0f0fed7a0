"""Detect licenses with ordered signature rules, using only built-in Spark functions.

Text is normalized to lowercase words separated by single spaces. A single-pass keyword prefilter
selects the candidate rules, and only their regular expressions are evaluated. Overlapping
detections are then resolved by priority and containment. No shuffle is required.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.corpus import select_texts
from chartlake.llm.expressions import ascii_lower, constant, let
from chartlake.llm.license_rules import RULES, Rule

# Words are runs of ASCII letters, digits and any non-ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_RULE_SCHEMA = "struct<rule: int, label: string, priority: int, keywords: array<string>, pattern: string>"
_DETECTION_SCHEMA = (
    "struct<first_word: long, last_word: long, label: string, priority: int, rule: int, "
    "kept: boolean>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``labels``, ``score`` and ``detections`` for every row.

    Each detection has a zero-based ``first_word`` and ``last_word``, its rule's ``label``,
    ``priority`` and index, and a ``kept`` flag. A detection is suppressed if it overlaps one of
    higher priority or is contained in one of equal priority; ties go to the earlier rule.
    ``labels`` holds the distinct, sorted labels of the kept detections, and ``score`` is their
    highest priority divided by 100, or 0 if there are none. Unlabeled rules, such as negations,
    only suppress other detections.

    A null or empty text has no words and no detections. Texts are never truncated, duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    # Unicode lowercasing is faster than ASCII-only lowercasing, and can only add keyword matches.
    words = F.regexp_extract_all(F.lower("text"), F.lit(f"[^{_SEPARATORS}]+"), 0)

    def scan_document(words: Column) -> Column:
        matched_keywords = F.array_intersect(words, constant(keywords, "array<string>"))
        detections = let(
            matched_keywords,
            lambda matched: _detect_licenses(F.col("text"), matched, rules),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    # Use a generator so the scan runs once, regardless of how many columns are derived from it.
    scans = select_texts(docs).select(
        "doc_id", F.inline(F.array(let(words, scan_document)))
    )
    valid_detections = F.filter(
        "detections", lambda d: d["kept"] & d["label"].isNotNull()
    )
    return scans.select(
        "doc_id",
        "n_words",
        F.array_sort(F.array_distinct(valid_detections["label"])).alias("labels"),
        (F.coalesce(F.array_max(valid_detections["priority"]), F.lit(0)) / 100).alias(
            "score"
        ),
        "detections",
    )


def _detect_licenses(text: Column, keywords: Column, rules: Sequence[Rule]) -> Column:
    indexed_rules = [
        rule._asdict()
        | {"rule": index, "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])"}
        for index, rule in enumerate(rules)
    ]
    candidate_rules = F.filter(
        constant(indexed_rules, f"array<{_RULE_SCHEMA}>"),
        lambda rule: F.arrays_overlap(rule["keywords"], keywords),
    )

    def detect(normalized: Column) -> Column:
        matching_rules = F.filter(
            candidate_rules, lambda rule: F.regexp_like(normalized, rule["pattern"])
        )
        return let(
            F.transform(
                matching_rules, lambda rule: _find_rule_matches(normalized, rule)
            ),
            _resolve_overlaps,
        )

    normalized = F.trim(F.regexp_replace(ascii_lower(text), f"[{_SEPARATORS}]+", " "))
    empty_detections = F.array().cast(f"array<{_DETECTION_SCHEMA}>")
    return F.when(F.size(keywords) > 0, let(normalized, detect)).otherwise(
        empty_detections
    )


def _find_rule_matches(normalized: Column, rule: Column) -> Column:
    """Locate all matches of a rule by wrapping them in brackets, which never occur in words."""

    def find_positions(bracket: str, words: Column) -> Column:
        positions = F.transform(
            words, lambda word, i: F.when(word.contains(bracket), i)
        )
        return F.array_compact(positions).cast("array<long>")

    def build_detection(first_word: Column, last_word: Column) -> Column:
        rule_fields = [rule[name].alias(name) for name in ("label", "priority", "rule")]
        return F.struct(
            first_word.alias("first_word"), last_word.alias("last_word"), *rule_fields
        )

    bracketed = F.split(
        F.regexp_replace(normalized, rule["pattern"], F.lit("[$0]")), " "
    )
    return let(
        bracketed,
        lambda w: F.zip_with(
            find_positions("[", w), find_positions("]", w), build_detection
        ),
    )


def _resolve_overlaps(matches_by_rule: Column) -> Column:
    """Sort detections by position and set ``kept`` by checking neighbors that could overlap.

    At most one detection per rule starts at any word. This bounds the number of neighbors to
    check, so the cost is linear in the number of detections.
    """

    def flag_detections(detections: Column, search_radius: Column) -> Column:
        def with_kept_flag(detection: Column, index: Column) -> Column:
            neighbors = F.slice(
                detections,
                F.greatest(index + 1 - search_radius, F.lit(1)),
                2 * search_radius + 1,
            )
            return detection.withField(
                "kept",
                ~F.exists(neighbors, lambda other: _suppresses(other, detection)),
            )

        return F.transform(detections, with_kept_flag)

    def resolve(detections: Column) -> Column:
        span_lengths = F.transform(
            detections, lambda d: d["last_word"] - d["first_word"] + 1
        )
        search_radius = F.least(
            F.array_max(span_lengths) * F.size(matches_by_rule), F.size(detections)
        ).cast("int")
        return let(search_radius, lambda radius: flag_detections(detections, radius))

    return let(F.sort_array(F.flatten(matches_by_rule)), resolve)


def _suppresses(detection: Column, other: Column) -> Column:
    left_margin = other["first_word"] - detection["first_word"]
    right_margin = detection["last_word"] - other["last_word"]
    overlaps = (detection["first_word"] <= other["last_word"]) & (
        other["first_word"] <= detection["last_word"]
    )
    takes_precedence = (left_margin + right_margin > 0) | (
        detection["rule"] < other["rule"]
    )
    contains = (left_margin >= 0) & (right_margin >= 0) & takes_precedence
    priority_diff = detection["priority"] - other["priority"]
    return ((priority_diff > 0) & overlaps) | ((priority_diff == 0) & contains)
