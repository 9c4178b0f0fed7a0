"""Break down changes in the dashboard's total views by cause.

The total sums cumulative view counts across all listings. It can drop even when every video gains
views because a popular video left the charts, or spike because a chart was fetched twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.dates import date_array
from chartlake.operators.frames import distinct_values


def explain_view_changes(entries: DataFrame) -> DataFrame:
    """Break down each date's change in total views since the previous available date by ``cause``.

    A video either ``entered`` the charts, ``left`` them or appears on both dates. In the last case,
    ``growth`` is its view count delta times the smaller of its two listing counts, and the rest is
    attributed to ``listings``. Entries with a null video ID are ``unidentified``. The components
    sum to the total change.
    """
    calendar = date_array(distinct_values(entries, "ingestion_date"))
    day_no, views = F.col("day_no"), F.col("views")
    video_window = Window.partitionBy("video_id").orderBy(day_no)
    prev_metrics = F.lag(F.struct("views", "listings", "counter")).over(video_window)
    daily_video_metrics = (
        entries.groupBy("video_id", "ingestion_date")
        .agg(
            F.sum("view_count").alias("views"),
            F.count("view_count").alias("listings"),
            F.max("view_count").alias("counter"),
        )
        .filter(F.col("listings") > 0)
        .withColumn(
            "day_no", F.array_position(calendar, F.col("ingestion_date")).cast("int")
        )
        .withColumns(
            {
                "before": F.when(
                    F.lag(day_no).over(video_window) == day_no - 1, prev_metrics
                ),
                "stays": F.lead(day_no).over(video_window).eqNullSafe(day_no + 1),
            }
        )
    )
    has_id = F.col("video_id").isNotNull()
    has_prev = F.col("before").isNotNull()
    growth = (F.col("counter") - F.col("before.counter")) * F.least(
        "listings", "before.listings"
    )
    components = F.array(
        _change_component("entered", has_id & ~has_prev, day_no, views),
        _change_component("growth", has_id & has_prev, day_no, growth),
        _change_component(
            "listings",
            has_id & has_prev,
            day_no,
            views - F.col("before.views") - growth,
        ),
        _change_component("left", has_id & ~F.col("stays"), day_no + 1, -views),
        _change_component("unidentified", ~has_id, day_no, views),
        _change_component("unidentified", ~has_id, day_no + 1, -views),
    )
    return (
        daily_video_metrics.select("video_id", F.inline(components))
        .filter(day_no.between(2, F.size(calendar)) & (F.col("change") != 0))
        .groupBy(F.try_element_at(calendar, day_no).alias("ingestion_date"), "cause")
        .agg(F.count("video_id").alias("videos"), F.sum("change").alias("views_change"))
    )


def _change_component(
    cause: str, condition: Column, day_no: Column, change: Column
) -> Column:
    component = F.struct(
        day_no.alias("day_no"), F.lit(cause).alias("cause"), change.alias("change")
    )
    return F.when(condition, component)
