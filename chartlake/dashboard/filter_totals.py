"""Pre-aggregated totals that avoid a silver scan when a dashboard filter changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.aggregates import sum_or_zero

_GRAINS = {
    "region_category": ("region_code", "category_name"),
    "region": ("region_code",),
    "category": ("category_name",),
    "all": (),
}


def filter_totals(entries: DataFrame) -> DataFrame:
    """Aggregate daily totals by region and category, by each alone, and overall.

    Distinct video counts are not additive across regions, so they are computed per grain. Entries
    are pre-aggregated by date, region, category and video, so the grouping sets expand fewer rows.
    """
    video_totals = entries.groupBy(
        "ingestion_date", "region_code", "category_name", "video_id"
    ).agg(
        F.sum("view_count").alias("views"),
        F.sum("like_count").alias("likes"),
        F.count("video_id").alias("listings"),
    )
    grouping_sets = [("ingestion_date", *columns) for columns in _GRAINS.values()]
    # _GRAINS is ordered by grouping ID.
    grain = F.get(F.lit(list(_GRAINS)), F.grouping_id().cast("int"))
    totals = video_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grain.alias("grain"),
        sum_or_zero("views").alias("total_views"),
        sum_or_zero("likes").alias("total_likes"),
        F.sum("listings").alias("video_count"),
        F.count_distinct("video_id").alias("distinct_videos"),
    )
    return totals.select(
        "ingestion_date",
        "grain",
        "region_code",
        "category_name",
        "total_views",
        "total_likes",
        "video_count",
        "distinct_videos",
    )
