"""Channel reports: reach, leaderboard history, concentration, retention and entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.analytics.per_video import filter_with_video_id, run_order
from chartlake.functions.aggregates import sum_or_zero
from chartlake.functions.dates import date_array, week_start
from chartlake.functions.text import normalize_tags
from chartlake.operators.components import connected_components
from chartlake.operators.frames import distinct_values
from chartlake.operators.joins import join_on_keys
from chartlake.operators.ranking import top_per_group
from chartlake.operators.similarity import nearest_sets
from chartlake.storage.scratch import materialize


def unique_reach(entries: DataFrame) -> DataFrame:
    """Sum views per channel id, both from each video's latest count and across all snapshots."""
    ordered_title = F.when(
        F.col("channel_title").isNotNull(), F.struct(run_order(), "channel_title")
    )
    valid_views_order = F.when(F.col("view_count").isNotNull(), run_order())
    videos = (
        filter_with_video_id(entries)
        .filter(F.col("channel_id").isNotNull())
        .groupBy("channel_id", "video_id")
        .agg(
            F.max(ordered_title).alias("latest_title"),
            F.max_by("view_count", valid_views_order).alias("latest_views"),
            F.sum("view_count").alias("snapshot_views"),
            F.collect_set("ingestion_date").alias("dates"),
        )
    )
    # Explode the dates to count them; sum only each video's first row to avoid double counting.
    is_first = F.col("index") == 0
    return (
        videos.select("*", F.posexplode("dates").alias("index", "date"))
        .groupBy("channel_id")
        .agg(
            F.max("latest_title")["channel_title"].alias("channel_title"),
            F.count_if(is_first).alias("videos"),
            F.size(F.collect_set("date")).cast("bigint").alias("trending_days"),
            sum_or_zero(F.when(is_first, F.col("latest_views"))).alias("unique_views"),
            sum_or_zero(F.when(is_first, F.col("snapshot_views"))).alias(
                "snapshot_views"
            ),
        )
    )


def leaderboard_history(entries: DataFrame, size: int = 10) -> DataFrame:
    """Return the all-time leaderboard as of each date, with each channel's previous rank.

    Views are non-negative, so running totals never decrease. A total outside the top ``size`` on
    the date it is reached can never rank later, so only the top totals are forward-filled.
    """
    calendar = date_array(distinct_values(entries, "ingestion_date"))
    channel_window = Window.partitionBy("channel_title").orderBy("ingestion_date")
    sort_order = [F.desc("total_views"), F.asc_nulls_last("channel_title")]
    running_totals = (
        entries.groupBy("channel_title", "ingestion_date")
        .agg(F.sum("view_count").alias("views"))
        .filter(F.col("views").isNotNull())
        .select(
            "channel_title",
            F.sum("views").over(channel_window).alias("total_views"),
            F.col("ingestion_date").alias("reached_on"),
            F.lead("ingestion_date").over(channel_window).alias("outdated_on"),
        )
    )
    valid_from = F.col("reached_on")
    valid_to = F.col("outdated_on")
    candidates = (
        top_per_group(running_totals, ["reached_on"], sort_order, size)
        .select("*", F.posexplode(calendar).alias("day_no", "ingestion_date"))
        .filter(F.col("ingestion_date") >= valid_from)
        .filter(valid_to.isNull() | (F.col("ingestion_date") < valid_to))
    )
    ranked_on_previous_date = (
        F.lag("day_no").over(channel_window) == F.col("day_no") - 1
    )
    return top_per_group(candidates, ["ingestion_date"], sort_order, size).select(
        "ingestion_date",
        "place",
        "channel_title",
        "total_views",
        F.when(ranked_on_previous_date, F.lag("place").over(channel_window)).alias(
            "previous_place"
        ),
    )


def concentration(entries: DataFrame) -> DataFrame:
    """Compute the channels' top-three share, Herfindahl index and Gini index per region and week.

    All three derive from a histogram of entry counts per channel. With n entries there are fewer
    than sqrt(2n) distinct counts, which avoids sorting or self-joining the channels.
    """
    group_keys = ["region_code", "week_start"]
    histogram = (
        entries.filter(F.col("channel_id").isNotNull())
        .withColumn("week_start", week_start(F.col("ingestion_date")))
        .groupBy(*group_keys, "channel_id")
        .agg(F.count_distinct("entry_id").alias("size"))
        .groupBy(*group_keys, "size")
        .agg(F.count("*").alias("peers"))
    )
    channel_size = F.col("size")
    channel_count = F.col("peers")
    size_window = Window.partitionBy(group_keys).orderBy(channel_size)
    ranked = histogram.withColumns(
        {
            "smaller": F.sum(channel_count).over(size_window) - channel_count,
            "larger": F.sum(channel_count).over(Window.partitionBy(group_keys))
            - F.sum(channel_count).over(size_window),
        }
    )
    entry_count = (channel_size * channel_count).cast("double")
    top_three_count = F.least(channel_count, F.greatest(3 - F.col("larger"), F.lit(0)))
    pairwise_diff_sum = F.sum(entry_count * (F.col("smaller") - F.col("larger")))
    return ranked.groupBy(group_keys).agg(
        F.sum(channel_count).alias("channels"),
        F.sum(channel_size * channel_count).alias("entries"),
        (F.sum(channel_size * top_three_count) / F.sum(entry_count)).alias(
            "top3_share"
        ),
        (F.sum(entry_count * channel_size) / F.sum(entry_count) ** 2).alias("hhi"),
        (pairwise_diff_sum / (F.sum(channel_count) * F.sum(entry_count))).alias("gini"),
    )


def retention(entries: DataFrame) -> DataFrame:
    """Compute weekly channel retention, with cohorts defined by first trending week.

    The first cohort also includes channels that were already trending before the data begins.
    """
    active_weeks = F.collect_set(week_start(F.col("ingestion_date")))
    week_offset = (F.datediff("week", "first_week") / 7).cast("int")
    cohort_size = F.max("channels").over(Window.partitionBy("first_week"))
    return (
        entries.filter(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(active_weeks.alias("weeks"))
        .select(
            F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week")
        )
        .groupBy("first_week", week_offset.alias("weeks_later"))
        .agg(F.count("*").alias("channels"))
        .withColumn("retained_share", F.col("channels") / cohort_size)
    )


def identity_groups(entries: DataFrame) -> DataFrame:
    """Group channel ids into connected components linked by renames and shared titles.

    The leaderboard is keyed by title, so it splits a group with multiple titles and conflates the
    channels of a group with multiple ids.
    """
    title = F.nullif(F.col("channel_title"), F.lit("")).alias("title")
    channel_titles = materialize(
        entries.filter(F.col("channel_id").isNotNull())
        .select("channel_id", title)
        .distinct()
    )
    valid_titles = channel_titles.filter(F.col("title").isNotNull())
    # Link each channel to the minimum channel id with the same title to avoid generating all pairs.
    title_owners = valid_titles.groupBy("title").agg(F.min("channel_id").alias("owner"))
    edges = join_on_keys(valid_titles, title_owners, ["title"]).select(
        "channel_id", "owner"
    )
    components = connected_components(edges).toDF("channel_id", "root")
    title_counts = title_owners.groupBy(F.col("owner").alias("channel_id")).agg(
        F.count("*").alias("titles")
    )
    members = materialize(
        channel_titles.select("channel_id")
        .distinct()
        .join(components, "channel_id", "left")
        .join(title_counts, "channel_id", "left")
        .select(
            "channel_id", F.coalesce("root", "channel_id").alias("group_id"), "titles"
        )
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_channels"),
        sum_or_zero("titles").alias("group_titles"),
    )
    return join_on_keys(members.drop("titles"), groups, ["group_id"])


def nearest_competitors(entries: DataFrame, min_tags: int = 5) -> DataFrame:
    """Find an approximate nearest neighbour by tag similarity for each channel with enough tags."""
    tag_lists = (
        entries.select("channel_id", "tags").dropna(subset="channel_id").distinct()
    )
    channel_tags = tag_lists.select(
        "channel_id", F.explode(normalize_tags(F.col("tags")))
    ).distinct()
    neighbours = nearest_sets(channel_tags.toDF("owner", "item"), min_tags)
    return neighbours.toDF("channel_id", "neighbour_id", "jaccard")
