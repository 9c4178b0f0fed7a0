"""Parse the regional category lists and look up category names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.sources.documents import with_parsed_json


def build_category_lookup(category_files: DataFrame) -> DataFrame:
    """Return one row per listed category: ``region_code``, ``category_id`` and ``category_name``.

    A file with invalid JSON produces no rows. A duplicate id within a file fails the job using the
    lookup with an error naming the id, because the join would silently duplicate the matching rows.
    """
    parsed = with_parsed_json(
        category_files, F.col("content"), schemas.CATEGORY_LIST_JSON
    )
    categories = F.transform(
        "document.items",
        lambda item_json: F.from_json(item_json, schemas.CATEGORY_JSON),
    )
    return (
        parsed.select("region_code", "file_name", categories.alias("categories"))
        .select(
            "region_code",
            F.explode(_raise_on_duplicate_ids(F.col("categories"))).alias("category"),
        )
        .select(
            "region_code",
            F.col("category.id").alias("category_id"),
            F.col("category.snippet.title").alias("category_name"),
        )
    )


def with_category_name(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_name`` by joining on region and category id; null if there is no match.

    Spark broadcasts the lookup while its files are under the broadcast threshold. Above that it
    uses a shuffle join, and adaptive query execution handles the skew from popular categories.
    """
    return entries.join(categories, ["region_code", "category_id"], "left")


def _raise_on_duplicate_ids(categories: Column) -> Column:
    ids = categories["id"]
    duplicates = F.filter(
        ids, lambda value, index: F.array_position(ids, value) <= index
    )
    message = F.format_string(
        "%s repeats category id '%s'", "file_name", F.get(duplicates, 0)
    )
    return F.when(F.size(duplicates) > 0, F.raise_error(message)).otherwise(categories)
