"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.dates import week_start
from chartlake.functions.text import normalize_tags

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a normalised rank error below 0.1%.
_KLL_K = 4096
_VIEW_QUANTILES = {"p50_views": 0.5, "p90_views": 0.9, "p99_views": 0.99}

# A frequent-items sketch tracking 10,000 tags overcounts by at most 0.022% of all occurrences and
# never undercounts, so this threshold keeps every tag with a 0.2% share and none below 0.15%.
_MAX_TRACKED_TAGS = 10_000
_MIN_FREQUENT_SHARE = 0.00175
# No more than 1 / 0.15% tags can pass the threshold.
_MAX_FREQUENT_TAGS = 667
_MERGE_GROUPS = 1024


def rolling_distinct(entries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each region's distinct videos and channels over a rolling window of ``days``.

    Sketches are built once per region and date, so the window only has to merge them.
    """

    def build_sketch(column: str) -> Column:
        # Hash the ids first: the sketch ignores empty strings, which are valid ids.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)

    def estimate_distinct(column: str) -> Column:
        # A self-union makes the estimate depend only on the registers and not on insertion order,
        # so duplicate or reordered rows give the same result.
        return F.hll_sketch_estimate(F.hll_union(column, column))

    region_window = Window.partitionBy("region_code").orderBy(
        F.unix_date("ingestion_date")
    )
    rolling_window = region_window.rangeBetween(1 - days, 0)
    return (
        entries.groupBy("region_code", "ingestion_date")
        .agg(
            F.count("*").alias("row_count"),
            build_sketch("video_id").alias("videos"),
            build_sketch("channel_id").alias("channels"),
        )
        .withColumns(
            {
                "row_count": F.sum("row_count").over(rolling_window),
                "videos": F.hll_union_agg("videos").over(rolling_window),
                "channels": F.hll_union_agg("channels").over(rolling_window),
            }
        )
        .withColumns(
            {
                "videos": estimate_distinct("videos"),
                "channels": estimate_distinct("channels"),
            }
        )
    )


def view_quantiles(entries: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of entry view counts per week and category."""
    sketches = (
        entries.groupBy(
            week_start(F.col("ingestion_date")).alias("week_start"), "category_name"
        )
        .agg(
            F.count("view_count").alias("row_count"),
            F.kll_sketch_agg_bigint("view_count", _KLL_K).alias("sketch"),
        )
        .filter(F.col("row_count") > 0)
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(fraction))
        for name, fraction in _VIEW_QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


def frequent_tags(entries: DataFrame) -> DataFrame:
    """Find tags with about 0.2% or more of all occurrences, without shuffling every distinct tag.

    Each task builds a sketch of its rows. The sketches are merged in two stages so that no single
    task has to merge one per input split.
    """
    max_tracked = F.lit(_MAX_TRACKED_TAGS)
    merged = (
        entries.select(F.explode(normalize_tags(F.col("tags"))).alias("tag"))
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("tag"), max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("uses"),
        )
        # Merging zero sketches raises an error; group by a constant so empty tasks skip the merge.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("uses").alias("total_count"),
        )
    )
    top_tags = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(_MAX_FREQUENT_TAGS)
    )
    counts = merged.select(
        F.inline(top_tags).alias("tag", "estimated_count"), "total_count"
    )
    return counts.filter(
        F.col("estimated_count") >= _MIN_FREQUENT_SHARE * F.col("total_count")
    )
