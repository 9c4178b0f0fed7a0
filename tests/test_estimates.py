"""Tests that approximate reports match exact results within their documented error bounds."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chartlake.analytics import queries, sketches
from tests.building import day
from tests.comparing import collect_rows, select


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_rolling_distinct_counts(spark, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT region_code, day, count(*), count(DISTINCT video_id), count(DISTINCT channel_id)
           FROM (SELECT DISTINCT region_code, ingestion_date AS day FROM entries)
           JOIN entries USING (region_code)
           WHERE day - ingestion_date BETWEEN 0 AND 6 GROUP BY ALL ORDER BY ALL""",
    )
    approx_rows = collect_rows(queries.approx_rolling_distinct(spark, data_dir))
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


@pytest.mark.parametrize("videos", [2_500, 60_000])
def test_distinct_estimate_is_unaffected_by_duplicates_and_row_order(spark, videos):
    entries_df = spark.range(videos).select(
        F.lit("PL").alias("region_code"),
        F.date_add(F.lit(day(1)), (F.col("id") % 3).cast("int")).alias(
            "ingestion_date"
        ),
        F.col("id").cast("string").alias("video_id"),
        F.lit(None).cast("string").alias("channel_id"),
    )
    baseline = collect_rows(
        sketches.rolling_distinct(entries_df.coalesce(1)), "videos", "channels"
    )
    result_df = sketches.rolling_distinct(entries_df.union(entries_df).repartition(5))
    assert collect_rows(result_df, "videos", "channels") == baseline
    assert baseline[-1] == (pytest.approx(videos, rel=0.05), 0)


def test_view_quantiles(spark, data_dir):
    groups = select(
        data_dir,
        """SELECT date_trunc('week', ingestion_date)::DATE, category_name,
                  list(view_count ORDER BY view_count)
           FROM named_entries WHERE view_count IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
    )
    approx_rows = collect_rows(queries.approx_view_quantiles(spark, data_dir))
    for row, (week, category, views) in zip(approx_rows, groups, strict=True):
        assert row[:3] == (week, category, len(views))
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert value in views
            assert bisect.bisect_left(views, value) <= (quantile + 0.005) * len(views)
            assert bisect.bisect_right(views, value) >= (quantile - 0.005) * len(views)


def assert_frequent_tags(result_df, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    approx_rows = collect_rows(result_df)
    frequent_tags = {
        tag for tag, count in exact_counts.items() if count >= 0.002 * total
    }
    assert frequent_tags <= {row[0] for row in approx_rows}
    for tag, estimate, total_count in approx_rows:
        assert total_count == total and exact_counts[tag] >= 0.0015 * total
        assert abs(estimate - exact_counts[tag]) <= 0.0005 * total


def test_frequent_tags(spark, data_dir):
    sql = "SELECT tag, count(*) FROM (SELECT unnest(tag_set) AS tag FROM entries) GROUP BY ALL"
    assert_frequent_tags(
        queries.approx_frequent_tags(spark, data_dir), dict(select(data_dir, sql))
    )


def test_frequent_tags_when_cardinality_far_exceeds_sketch_size(spark, settings):
    skewed_tag = F.floor(F.sqrt(F.col("id") * 7_919 % 90_000)).cast("string")
    tags = F.array(skewed_tag, F.concat(F.lit("rare"), "id"))
    entries_df = spark.range(360_000).select(tags.alias("tags"))
    exact_counts = dict(
        entries_df.select(F.explode("tags")).groupBy("col").count().collect()
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_frequent_tags(sketches.frequent_tags(entries_df), exact_counts)


def test_nearest_channels(spark, data_dir):
    channel_rows = select(
        data_dir,
        """SELECT channel_id, list(DISTINCT tag) AS tags
           FROM (SELECT channel_id, unnest(tag_set) AS tag FROM entries)
           WHERE channel_id IS NOT NULL GROUP BY ALL HAVING len(tags) >= 5""",
    )
    channel_tags = {channel: set(tags) for channel, tags in channel_rows}

    def jaccard(left: str, right: str) -> float:
        overlap = len(channel_tags[left] & channel_tags[right])
        return overlap / (len(channel_tags[left]) + len(channel_tags[right]) - overlap)

    approx_rows = collect_rows(queries.approx_nearest_channel(spark, data_dir))
    assert [row[0] for row in approx_rows] == sorted(channel_tags)
    within_tolerance = []
    for channel, neighbour, similarity in approx_rows:
        if neighbour is None:
            assert similarity is None
        else:
            assert neighbour != channel and 0 < similarity == jaccard(
                channel, neighbour
            )
        max_similarity = max(
            jaccard(channel, other) for other in channel_tags if other != channel
        )
        if max_similarity >= 0.3:
            within_tolerance.append((similarity or 0) >= 0.8 * max_similarity)
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance) > 0


def test_tag_communities_are_consistent_and_deterministic(spark, awkward_dir, settings):
    members = collect_rows(queries.tag_communities(spark, awkward_dir))
    sql = "SELECT tag, sum(weight) FROM tag_links WHERE weight >= 2 GROUP BY ALL ORDER BY ALL"
    assert [row[:2] for row in members] == select(awkward_dir, sql)
    tags_by_community = defaultdict(list)
    for tag, _, community, size in members:
        tags_by_community[community, size].append(tag)
    assert all((min(tags), len(tags)) == key for key, tags in tags_by_community.items())
    alternate_plan_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(alternate_plan_conf):
        assert collect_rows(queries.tag_communities(spark, awkward_dir)) == members


def test_tag_communities_have_high_modularity(spark, sample_dir):
    communities = dict(
        collect_rows(queries.tag_communities(spark, sample_dir), "tag", "community")
    )
    volumes, internal_weight = Counter(), 0
    for tag, neighbour, weight in select(
        sample_dir, "FROM tag_links WHERE weight >= 2"
    ):
        volumes[communities[tag]] += weight
        internal_weight += weight * (communities[tag] == communities[neighbour])
    total = volumes.total()
    assert (
        internal_weight / total
        - sum((volume / total) ** 2 for volume in volumes.values())
        >= 0.5
    )
