"""Discover the library's queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import queries as analytics
from chartlake.dashboard import queries as dashboard
from chartlake.models import queries as models
from chartlake.plans import queries as plans
from chartlake.quality import queries as quality
from chartlake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and a data directory."""
    return {
        name: function
        for module in (plans, dashboard, quality, analytics, models, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
