"""Tag reports: performance, trends and co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.per_video import (
    filter_with_video_id,
    latest_per_video,
    video_tags,
)
from chartlake.functions.aggregates import sum_or_zero
from chartlake.functions.dates import date_literal
from chartlake.functions.text import normalize_tags
from chartlake.operators import cooccurrence
from chartlake.operators.communities import detect_communities
from chartlake.operators.joins import join_on_keys
from chartlake.operators.ranking import top_per_group
from chartlake.sources.items import newest_date
from chartlake.storage.scratch import materialize


def performance(entries: DataFrame) -> DataFrame:
    """Compute each tag's video count, channel count, total views and most frequent category."""
    videos = latest_per_video(
        entries, "tags", "channel_id", "category_name", "view_count"
    )
    tag_stats = materialize(
        videos.withColumn("tag", F.explode(normalize_tags(F.col("tags"))))
        .groupBy("tag", "channel_id", "category_name")
        .agg(F.count("*").alias("videos"), F.sum("view_count").alias("views"))
    )
    totals = tag_stats.groupBy("tag").agg(
        F.sum("videos").alias("videos"),
        F.count_distinct("channel_id").alias("channels"),
        sum_or_zero("views").alias("total_views"),
    )
    category_sort_key = F.struct(-F.col("videos"), "category_name")
    top_categories = (
        tag_stats.filter(F.col("category_name").isNotNull())
        .groupBy("tag", "category_name")
        .agg(F.sum("videos").alias("videos"))
        .groupBy("tag")
        .agg(F.min(category_sort_key)["category_name"].alias("top_category"))
    )
    return totals.join(top_categories, "tag", "left")


def rising(entries: DataFrame, days: int = 7, count: int = 20) -> DataFrame:
    """Return each region's top tags by video count gain in the last ``days`` vs the prior period."""
    latest_date = date_literal(newest_date(entries))
    is_recent = F.col("ingestion_date") > F.date_sub(latest_date, days)
    # A video's tag list rarely changes, so deduplicate the lists before exploding them.
    tag_lists = (
        filter_with_video_id(entries)
        .filter(F.col("ingestion_date") > F.date_sub(latest_date, 2 * days))
        .select("region_code", "video_id", "tags", is_recent.alias("is_recent"))
        .distinct()
    )
    gains = (
        tag_lists.withColumn("tag", F.explode(normalize_tags(F.col("tags"))))
        .select("region_code", "tag", "video_id", "is_recent")
        .distinct()
        .groupBy("region_code", "tag")
        .agg(
            F.count_if("is_recent").alias("recent_videos"),
            F.count_if(~F.col("is_recent")).alias("earlier_videos"),
        )
        .withColumn("gain", F.col("recent_videos") - F.col("earlier_videos"))
        .filter(F.col("gain") > 0)
    )
    top_tags = top_per_group(gains, ["region_code"], [F.desc("gain"), "tag"], count)
    return top_tags.select(
        "region_code", "place", "tag", "recent_videos", "earlier_videos", "gain"
    )


def used_together(entries: DataFrame, min_videos: int = 3) -> DataFrame:
    """Find tag pairs that co-occur in at least ``min_videos`` videos and compute their lift."""
    baskets = _build_tag_baskets(entries)
    tagged_video_count = baskets.agg(F.count_distinct("basket")).scalar()
    support = cooccurrence.item_support(baskets)
    pairs = cooccurrence.frequent_pairs(baskets, min_videos)
    pairs = pairs.toDF("tag_a", "tag_b", "pair_videos")
    pairs = join_on_keys(pairs, support.toDF("tag_a", "videos_a"), ["tag_a"])
    pairs = join_on_keys(pairs, support.toDF("tag_b", "videos_b"), ["tag_b"])
    observed = F.col("pair_videos").cast("double") * tagged_video_count
    expected = F.col("videos_a").cast("double") * F.col("videos_b")
    return pairs.withColumn("lift", observed / expected)


def influence(
    entries: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the degree and PageRank of each non-isolated tag in the co-occurrence graph."""
    baskets = _build_tag_baskets(entries)
    scores = cooccurrence.pagerank(baskets, iterations, damping)
    return (
        cooccurrence.neighbour_counts(baskets)
        .join(scores, "item")
        .withColumnRenamed("item", "tag")
    )


def communities(entries: DataFrame, min_videos: int = 2) -> DataFrame:
    """Detect communities of frequently co-occurring tags, labelling each with its minimum tag."""
    edges = cooccurrence.frequent_pairs(_build_tag_baskets(entries), min_videos)
    members = detect_communities(edges)
    community_stats = members.groupBy("group").agg(
        F.min("node").alias("community"), F.count("*").alias("community_size")
    )
    return join_on_keys(members, community_stats, ["group"]).select(
        F.col("node").alias("tag"),
        F.col("strength").alias("link_weight"),
        "community",
        "community_size",
    )


def _build_tag_baskets(entries: DataFrame) -> DataFrame:
    return materialize(video_tags(entries).toDF("basket", "item"))
