"""Predict the regions to which a trending video will spread next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.per_video import filter_with_video_id
from chartlake.analytics.regions import count_shared_videos
from chartlake.models.training import last_training_date
from chartlake.operators.joins import join_on_keys
from chartlake.operators.ranking import top_per_group
from chartlake.storage.scratch import materialize


def next_regions(entries: DataFrame, count: int = 3) -> DataFrame:
    """Predict the top new regions per video on the last training date, with actual outcomes.

    A source region's influence on a target is the fraction of its videos that later charted in
    the target. A candidate's score is the total influence of all regions where the video has
    already charted. Ties go to the region with more videos.
    """
    date = F.col("ingestion_date")
    cutoff = last_training_date(entries)
    video_regions = materialize(
        filter_with_video_id(entries)
        .groupBy("video_id", "region_code")
        .agg(
            F.min(F.when(date <= cutoff, date)).alias("reached"),
            F.bool_or(date == cutoff).alias("is_current"),
            F.bool_or(date > cutoff).alias("is_later"),
        )
    )
    regions = materialize(
        _compute_region_influence(
            materialize(count_shared_videos(video_regions.dropna(subset="reached")))
        )
    )
    region = F.col("region_code")
    candidates = (
        video_regions.groupBy("video_id")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("reached").isNotNull(), region))
            ).alias("had"),
            F.collect_list(F.when(F.col("is_later"), region)).alias("later"),
            F.bool_or("is_current").alias("is_current"),
        )
        .filter("is_current")
        .withColumn("known", regions.agg(F.collect_list("region_code")).scalar())
        .withColumn("region_code", F.explode(F.array_except("known", "had")))
        .drop("known")
    )
    score = F.aggregate(
        "had",
        F.lit(0.0),
        lambda acc, source: acc
        + F.coalesce(F.try_element_at("pulls", source), F.lit(0.0)),
    )
    scored = join_on_keys(candidates, regions, ["region_code"]).select(
        "video_id",
        region,
        "videos",
        score.alias("score"),
        F.array_contains("later", region).alias("reached"),
    )
    order_by = [F.desc("score"), F.desc("videos"), region]
    top_regions = top_per_group(scored, ["video_id"], order_by, count)
    return top_regions.select("video_id", "place", "region_code", "reached")


def _compute_region_influence(pair_counts: DataFrame) -> DataFrame:
    """Return each region's video count (``videos``) and influence by source region (``pulls``)."""
    is_diagonal = F.col("region_a") == F.col("region_b")
    video_counts = pair_counts.filter(is_diagonal).select("region_a", "shared_videos")
    directed_pairs = (
        pair_counts.select("region_a", "region_b", "a_first")
        .union(
            pair_counts.filter(~is_diagonal).select("region_b", "region_a", "b_first")
        )
        .toDF("source", "region_code", "followers")
        .join(video_counts.toDF("source", "source_videos"), "source")
    )
    influence = F.struct("source", F.col("followers") / F.col("source_videos"))
    num_videos = F.when(F.col("source") == F.col("region_code"), F.col("source_videos"))
    return directed_pairs.groupBy("region_code").agg(
        F.max(num_videos).alias("videos"),
        F.map_from_entries(F.collect_list(influence)).alias("pulls"),
    )
