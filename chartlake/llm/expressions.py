"""Column expression helpers for operators that use only built-in Spark functions."""

import json
import string
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for use in ``body``.

    The optimizer inlines a plain column expression into the lambdas that reference it, where it
    would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant(value: Any, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, parsed once during query planning."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
