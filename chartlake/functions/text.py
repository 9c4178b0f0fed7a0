"""Normalise tags and tokenise text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def normalize_tags(tags: Column) -> Column:
    """Trim spaces, lowercase and deduplicate an array of tags, dropping null and empty values."""
    normalized = F.transform(
        tags, lambda tag: F.coalesce(F.lower(F.trim(tag)), F.lit(""))
    )
    return F.array_remove(F.array_distinct(normalized), "")


def words(*text_cols: Column | str) -> Column:
    """Tokenise text columns in any Unicode script into lowercase words, skipping null values."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *text_cols)), F.lit(_WORD_PATTERN), 0
    )
