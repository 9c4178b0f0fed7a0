"""Parse a column of JSON documents strictly, with a declared schema.

Left to itself, ``from_json`` accepts single quotes, stops reading after the first value and returns
the fields that precede a cut. Half a chart would then pass for a whole one.
"""

import json
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Randomly generated per process so that it cannot collide with stored data.
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"
_SURROGATE_PAIR_PATTERN = r"\\uD[89AB]\w\w\\uD[C-F]\w\w"


def with_parsed_json(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Add ``is_json`` (whether the text is exactly one JSON value) and the parsed ``document``.

    The document is null if the text is invalid JSON or its top-level type differs from the schema.
    A nested field with a type mismatch is null, and its sibling fields are preserved. The schema
    must consist of arrays and structs, and its first leaf must be a string.
    """
    # Wrap the text in an array and append a sentinel. The sentinel is parsed as the second element
    # only if the text is exactly one complete value.
    sentinel, sentinel_leaf = _build_sentinel(
        DataType.fromDDL(schema), F.get(f"_parsed.{_SENTINEL}", 1)
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{json.dumps(sentinel)}]}}")
    )
    typed = F.from_json(
        wrapped, f"{_SENTINEL} array<{schema}>, fault string", _STRICT_JSON_OPTIONS
    )
    matches_schema = (
        sentinel_leaf.eqNullSafe(_SENTINEL) & F.col("_parsed.fault").isNull()
    )

    # Reparse the values as strings to distinguish a syntax error from a type mismatch.
    def is_well_formed(parsed: Column) -> Column:
        return (
            F.get(parsed[_SENTINEL], 1).contains(_SENTINEL).eqNullSafe(True)
            & parsed["fault"].isNull()
        )

    untyped = F.from_json(
        wrapped, f"{_SENTINEL} array<string>, fault string", _STRICT_JSON_OPTIONS
    )
    return (
        df.withColumn("_parsed", typed)
        .withColumn(
            "is_json", matches_schema | F.exists(F.array(untyped), is_well_formed)
        )
        .withColumn(
            "document", F.when(F.col("is_json"), F.get(f"_parsed.{_SENTINEL}", 0))
        )
        .drop("_parsed")
    )


def add_type_markers(valid_json: Column) -> Column:
    """Add type markers: ``"text"`` becomes ``"#text"`` (keys too) and ``1.50`` becomes ``"1.50#"``.

    Parsing values as strings drops quotes and reformats numbers. The markers preserve the original
    type and digits.
    """
    return F.regexp_replace(
        valid_json, rf'"((?:[^"\\]++|\\.)*+)"|({_NUMBER_PATTERN})', '"$2#$1"'
    )


def extract_json_elements(valid_json: Column, field: str) -> Column:
    """Extract each element of an object's array field as a single-line JSON string.

    Key order, duplicate keys and number formatting are preserved. Characters are unescaped wherever
    JSON allows it.
    """

    def strip_type_markers(element: Column) -> Column:
        quoted = F.regexp_replace(F.to_json(F.array(element)), r"\A\[|\]\z", "")
        text = F.when(element.rlike(r"\A[{\[tf]"), element).otherwise(quoted)
        return F.regexp_replace(
            text, rf'"(?<!\\")({_NUMBER_PATTERN})#"|(")(?<!\\")#', "$1$2"
        )

    elements = F.from_json(add_type_markers(valid_json), f"`#{field}` array<string>")[
        f"#{field}"
    ]
    return F.transform(
        F.transform(elements, strip_type_markers), _unescape_surrogate_pairs
    )


def _build_sentinel(data_type: DataType, value: Column) -> tuple[Any, Column]:
    """Return a document with only the sentinel, at its first leaf, and that leaf of ``value``."""
    if isinstance(data_type, ArrayType):
        sentinel, leaf = _build_sentinel(data_type.elementType, F.get(value, 0))
        return [sentinel], leaf
    if isinstance(data_type, StructType):
        sentinel, leaf = _build_sentinel(
            data_type[0].dataType, value[data_type[0].name]
        )
        return {data_type[0].name: sentinel}, leaf
    return _SENTINEL, value


def _unescape_surrogate_pairs(text: Column) -> Column:
    """Decode the escapes that Spark's JSON writer emits for emoji and other non-BMP characters."""

    def decode_token(token: Column) -> Column:
        character = F.get_json_object(F.concat(F.lit('"'), token, F.lit('"')), "$")
        return F.when(token.rlike(_SURROGATE_PAIR_PATTERN), character).otherwise(token)

    tokens = F.regexp_extract_all(
        text, F.lit(rf"[^\\]+|{_SURROGATE_PAIR_PATTERN}|\\."), 0
    )
    unescaped = F.concat_ws("", F.transform(tokens, decode_token))
    return F.when(text.contains("\\uD"), unescaped).otherwise(text)
