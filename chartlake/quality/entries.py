"""Data quality checks on chart entries: missing values and their impact on the dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.aggregates import sum_or_zero
from chartlake.operators.joins import join_on_keys
from chartlake.sources.items import is_late

_MISSING_VALUE_COUNTS = {
    "no_id": "video_id",
    "no_views": "view_count",
    "no_likes": "like_count",
    "no_comments": "comment_count",
    "uncategorised": "category_name",
}


def quality_profile(entries: DataFrame) -> DataFrame:
    """Count duplicates, late rows and null ids, metrics and categories per date and region."""
    return entries.groupBy("ingestion_date", "region_code").agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct("entry_id")).alias("repeated_rows"),
        *(
            F.count_if(F.col(column).isNull()).alias(name)
            for name, column in _MISSING_VALUE_COUNTS.items()
        ),
        F.count_if(is_late()).alias("late_rows"),
    )


def find_unlisted_categories(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Find category ids used in a region but missing from its lookup, with the affected views.

    If another region lists the id, an outdated lookup is more likely than an invalid item.
    """
    category_keys = ["region_code", "category_id"]
    categorised = entries.filter(F.col("category_id").isNotNull())
    unmatched = (
        join_on_keys(categorised, categories, category_keys, "left_anti")
        .groupBy(category_keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("video_id").alias("videos"),
            sum_or_zero("view_count").alias("total_views"),
            F.min("ingestion_date").alias("first_date"),
        )
    )
    known_ids = categories.select(
        "category_id", F.lit(True).alias("listed_elsewhere")
    ).distinct()
    return (
        unmatched.join(known_ids, "category_id", "left")
        .select(*unmatched.columns, "listed_elsewhere")
        .fillna({"listed_elsewhere": False})
    )


def name_conflicts(entries: DataFrame) -> DataFrame:
    """Find category ids and names in use that do not map one-to-one, with the affected views.

    Gold groups by name, so an id with different names across regions is split over several
    dashboard rows, and ids that share a name are merged into one.
    """
    category_keys = ["category_id", "category_name"]
    return (
        entries.filter(F.col("category_name").isNotNull())
        .groupBy(category_keys)
        .agg(
            F.count_distinct("region_code").alias("regions"),
            F.count("*").alias("row_count"),
            sum_or_zero("view_count").alias("total_views"),
        )
        .withColumns(
            {
                "names_of_id": F.count("*").over(Window.partitionBy("category_id")),
                "ids_of_name": F.count("*").over(Window.partitionBy("category_name")),
            }
        )
        .filter(F.greatest("names_of_id", "ids_of_name") > 1)
    )
