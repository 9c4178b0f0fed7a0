"""Reports on video spread and overlap across regions.

Regions are two-letter codes, so their cardinality is bounded. A video's regions and dates fit in
a single row however many charts list it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.analytics.per_video import filter_with_video_id


def spread(entries: DataFrame) -> DataFrame:
    """Compute each video's origin region, region count, days to spread and peak daily reach."""
    region_window = Window.partitionBy("video_id", "region_code")
    date_window = Window.partitionBy("video_id", "ingestion_date")
    listings = (
        filter_with_video_id(entries)
        .select("video_id", "region_code", "ingestion_date")
        .distinct()
        # Repartition by video so both windows and the aggregation share one shuffle.
        .repartition("video_id")
        .withColumns(
            {
                "reached": F.min("ingestion_date").over(region_window),
                "listing": F.count("*").over(date_window),
            }
        )
    )
    return listings.groupBy("video_id").agg(
        F.min("reached").alias("first_date"),
        F.min(F.struct("reached", "region_code"))["region_code"].alias("origin_region"),
        F.count_if(F.col("ingestion_date") == F.col("reached"))
        .cast("int")
        .alias("regions"),
        F.datediff(F.max("reached"), F.min("reached")).alias("spread_days"),
        F.max("listing").cast("int").alias("peak_regions"),
        F.min(F.struct(-F.col("listing"), "ingestion_date"))["ingestion_date"].alias(
            "peak_date"
        ),
    )


def overlap(entries: DataFrame) -> DataFrame:
    """Compute shared video counts, Jaccard similarity and lead time for each pair of regions."""
    grouped = filter_with_video_id(entries).groupBy("video_id", "region_code")
    pair_counts = count_shared_videos(
        grouped.agg(F.min("ingestion_date").alias("reached"))
    )
    # In the region matrix, each row or column's maximum is the diagonal: the region's video count.
    shared_videos = F.col("shared_videos")
    videos_a = F.max(shared_videos).over(Window.partitionBy("region_a"))
    videos_b = F.max(shared_videos).over(Window.partitionBy("region_b"))
    return pair_counts.select(
        "region_a",
        "region_b",
        shared_videos,
        (shared_videos / (videos_a + videos_b - shared_videos)).alias("jaccard"),
        "a_first",
        "b_first",
        "mean_lead_days",
    ).filter(F.col("region_a") < F.col("region_b"))


def count_shared_videos(first_listings: DataFrame) -> DataFrame:
    """Count shared videos for ``region_a <= region_b``, given when each video ``reached`` a region.

    Videos with the same route (identical regions and day offsets) are grouped first. Routes are
    then partially aggregated into a fixed-size region-by-region matrix before the shuffle.
    """
    region_dates = F.sort_array(F.collect_list(F.struct("region_code", "reached")))
    route = F.transform(
        "stops",
        lambda x: F.struct(
            x["region_code"].alias("region"),
            F.datediff(x["reached"], "start").alias("day"),
        ),
    )
    route_counts = (
        first_listings.groupBy("video_id")
        .agg(region_dates.alias("stops"), F.min("reached").alias("start"))
        .select(route.alias("route"))
        .groupBy("route")
        .agg(F.count("*").alias("videos"))
    )
    route_suffix = F.slice("route", F.col("index") + 1, F.size("route"))
    video_count = F.col("videos")
    lead_days = F.col("b.day") - F.col("a.day")
    return (
        route_counts.select("*", F.posexplode("route").alias("index", "a"))
        .select("videos", "a", F.explode(route_suffix).alias("b"))
        .groupBy(
            F.col("a.region").alias("region_a"), F.col("b.region").alias("region_b")
        )
        .agg(
            F.sum(video_count).alias("shared_videos"),
            F.sum(F.when(lead_days > 0, video_count).otherwise(0)).alias("a_first"),
            F.sum(F.when(lead_days < 0, video_count).otherwise(0)).alias("b_first"),
            (F.sum(lead_days * video_count) / F.sum(video_count)).alias(
                "mean_lead_days"
            ),
        )
    )
