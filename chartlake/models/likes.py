"""Estimate like counts for videos with hidden likes, which are missing from the gold totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.per_video import latest_per_video
from chartlake.models.training import clip, last_training_date
from chartlake.operators.joins import join_on_keys
from chartlake.storage.scratch import materialize

# Clip log likes per view to this range so that videos with no likes do not dominate.
_RATE_RANGE = (-7.0, 0.0)
# Pseudo-counts: each group's mean effect includes this many extra videos with zero effect.
_SHRINKAGE = {"category_id": 3, "channel_id": 1}


def estimate_likes(entries: DataFrame) -> DataFrame:
    """Estimate likes for viewed videos that hide them, and for held-out videos as validation.

    Likes per view are modelled as a global rate multiplied by a category factor and a channel
    factor. No factor is applied for a group that is absent from the training data.
    """
    is_train = F.col("like_count").isNotNull() & (
        F.col("first_date") <= last_training_date(entries)
    )
    observed_rate = clip(F.log1p("like_count") - F.log("view_count"), *_RATE_RANGE)
    videos = materialize(
        latest_per_video(entries, *_SHRINKAGE, "view_count", "like_count")
        .filter(F.col("view_count") > 0)
        .withColumn("known_rate", F.when(is_train, observed_rate))
    )
    global_rate = videos.agg(
        F.coalesce(F.avg("known_rate"), F.lit(_RATE_RANGE[0]))
    ).first()[0]
    video_rates = videos.withColumn("rate", F.lit(global_rate))
    for group_col, shrinkage in _SHRINKAGE.items():
        effect = F.sum(F.col("known_rate") - F.col("rate")) / (F.count("*") + shrinkage)
        train_df = video_rates.dropna(subset=[group_col, "known_rate"])
        effects = materialize(train_df.groupBy(group_col).agg(effect.alias("effect")))
        video_rates = (
            join_on_keys(video_rates, effects, [group_col], "left")
            .withColumn("rate", F.col("rate") + F.coalesce("effect", F.lit(0.0)))
            .drop("effect")
        )
    estimate = F.greatest(F.col("view_count") * F.exp("rate") - 1, F.lit(0.0))
    return video_rates.filter(~is_train).select(
        "video_id",
        "view_count",
        F.col("like_count").alias("actual_likes"),
        estimate.alias("estimated_likes"),
    )
