"""Build SCD Type 2 versions without shuffling all of a key's observations to one task.

One window runs within each key's one-minute buckets, and a second runs over one summary row per
bucket to propagate version numbers. The first is bounded by the observation rate and the second
by the time span, regardless of key skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.joins import join_on_keys
from chartlake.storage.scratch import materialize


def build_scd2_versions(
    df: DataFrame, key: str, timestamp_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse observations into numbered versions, starting one whenever a tracked column changes.

    ``timestamp_col`` must be unique within a key. Returns the key, ``version_no``, the tracked
    columns, ``valid_from`` and ``valid_to``, which is null for the current version.
    """
    bucket_keys = [key, "minute"]
    bucket_window = Window.partitionBy(bucket_keys).orderBy("valid_from")
    observations = df.select(
        key,
        F.floor(F.unix_seconds(timestamp_col) / 60).alias("minute"),
        F.col(timestamp_col).alias("valid_from"),
        F.struct(*tracked_cols).alias("state"),
    )
    # Each bucket's first row is kept here, even if it repeats the previous bucket's final state.
    is_unchanged = F.col("state").eqNullSafe(F.lag("state").over(bucket_window))
    changes = materialize(
        observations.withColumn("is_repeat", is_unchanged)
        .filter(~F.col("is_repeat"))
        .select(
            *observations.columns,
            F.row_number().over(bucket_window).alias("change_no"),
            F.lead("valid_from").over(bucket_window).alias("next_change"),
        )
    )
    return (
        join_on_keys(changes, _link_minute_buckets(changes, key), bucket_keys)
        .filter(F.col("change_no") > F.col("continued"))
        .select(
            key,
            (F.col("base_no") + F.col("change_no")).cast("int").alias("version_no"),
            "state.*",
            "valid_from",
            F.coalesce("next_change", "next_version").alias("valid_to"),
        )
    )


def _link_minute_buckets(changes: DataFrame, key: str) -> DataFrame:
    """Compute each bucket's continuation flag, version offset and next version start time."""
    minute_window = Window.partitionBy(key).orderBy("minute")
    later_minutes_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_summaries = changes.groupBy(key, "minute").agg(
        F.count("*").alias("changes"),
        F.min_by(F.struct("state", "valid_from", "next_change"), "change_no").alias(
            "opening"
        ),
        F.max_by("state", "change_no").alias("closing_state"),
    )
    is_continuation = F.col("opening.state").eqNullSafe(
        F.lag("closing_state").over(minute_window)
    )
    first_version_start = F.when(
        F.col("continued") == 1, F.col("opening.next_change")
    ).otherwise(F.col("opening.valid_from"))
    cumulative_versions = F.sum(F.col("changes") - F.col("continued")).over(
        minute_window
    )
    return bucket_summaries.withColumn("continued", is_continuation.cast("int")).select(
        key,
        "minute",
        "continued",
        (cumulative_versions - F.col("changes")).alias("base_no"),
        F.min(first_version_start).over(later_minutes_window).alias("next_version"),
    )
