"""The models outperform simple baselines on held-out dates, without data leakage."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from chartlake.models import dropout, forecasts, likes, queries, spread
from chartlake.sources.inputs import Inputs
from tests.building import at, category_file, day, item, bronze_item
from tests.comparing import collect_rows, select

CUTOFF_DATE_SQL = "((FROM newest) - 7)"
DATED_VIDEOS = f"""(
    SELECT *,
           video_id IN (SELECT video_id FROM entries WHERE ingestion_date <= {CUTOFF_DATE_SQL}) IS TRUE is_old
    FROM videos
)"""


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_patterns(data_dir, sample_dir) -> bool:
    """Whether accuracy is testable. Edge-case data is random, so only output shape is checked."""
    return data_dir == sample_dir


def mean_abs_log_error(predicted, actual) -> float:
    return np.abs(np.log(np.divide(predicted, actual))).mean()


def test_category_classifier(spark, data_dir, has_patterns):
    videos = select(
        data_dir,
        f"""SELECT video_id, is_old,
                   CASE WHEN category_id IN (SELECT category_id FROM categories)
                        THEN category_id END
            FROM {DATED_VIDEOS} ORDER BY 1""",
    )
    train_label_counts = Counter(
        label for _, is_old, label in videos if is_old and label
    )
    predictions = collect_rows(queries.category_classifier(spark, data_dir))
    expected = [
        (video, label) for video, is_old, label in videos if not (is_old and label)
    ]
    assert [row[:2] for row in predictions] == expected
    assert {row[2] for row in predictions} <= set(train_label_counts)
    if has_patterns:
        actual, predicted = np.array([row[1:] for row in predictions if row[1]]).T
        majority_class = train_label_counts.most_common(1)[0][0]
        assert (predicted == actual).mean() >= (actual == majority_class).mean() + 0.4


def test_next_day_views(spark, data_dir, has_patterns):
    examples = select(
        data_dir,
        f"""WITH levels AS (
                SELECT video_id, ingestion_date AS day, max(view_count) AS views
                FROM entries WHERE view_count > 0 GROUP BY ALL)
            SELECT video_id, a.day, a.views, b.views FROM levels a JOIN levels b USING (video_id)
            WHERE b.day = a.day + 1 AND b.day > {CUTOFF_DATE_SQL} ORDER BY ALL""",
    )
    forecast = collect_rows(queries.next_day_views_forecast(spark, data_dir))
    assert [row[:4] for row in forecast] == examples
    current_views, actual, predicted = np.array([row[2:] for row in forecast]).T
    assert np.isfinite(predicted).all() and (predicted > 0).all()
    if has_patterns:
        assert mean_abs_log_error(predicted, actual) <= 0.55 * mean_abs_log_error(
            current_views, actual
        )


def test_chart_dropout(spark, data_dir, has_patterns):
    examples = select(
        data_dir,
        f"""SELECT chart_id, a.ingestion_date, a.video_id,
                   bool_and(a.video_id IS DISTINCT FROM b.video_id), a.ingestion_date >= {CUTOFF_DATE_SQL}
            FROM entries a JOIN entries b USING (chart_id)
            WHERE b.ingestion_date = a.ingestion_date + 1 AND a.video_id IS NOT NULL
            GROUP BY 1, 2, 3 ORDER BY ALL""",
    )
    predictions = collect_rows(queries.chart_dropout_prediction(spark, data_dir))
    assert [row[:4] for row in predictions] == [row[:4] for row in examples if row[4]]
    dropped, drop_prob = np.array([row[3:] for row in predictions], dtype=float).T
    assert ((drop_prob >= 0) & (drop_prob <= 1)).all()
    if has_patterns:
        drop_rate = np.mean([row[3] for row in examples if not row[4]])
        assert (drop_prob[dropped == 1, None] > drop_prob[dropped == 0]).mean() >= 0.85
        assert np.mean((drop_prob - dropped) ** 2) < np.mean((drop_rate - dropped) ** 2)


def test_hidden_likes(spark, data_dir, has_patterns):
    videos = select(
        data_dir,
        f"""SELECT video_id, view_count, like_count, is_old AND like_count IS NOT NULL
            FROM {DATED_VIDEOS} WHERE view_count > 0 ORDER BY 1""",
    )
    predictions = collect_rows(queries.hidden_likes_estimate(spark, data_dir))
    assert [row[:3] for row in predictions] == [row[:3] for row in videos if not row[3]]
    assert all(0 <= row[3] < np.inf for row in predictions)
    if has_patterns:
        like_rate = np.median([row[2] / row[1] for row in videos if row[3]])
        views, actual, predicted = np.array(
            [row[1:] for row in predictions if row[2] is not None]
        ).T
        assert mean_abs_log_error(
            1 + predicted, 1 + actual
        ) <= 0.6 * mean_abs_log_error(1 + views * like_rate, 1 + actual)


def test_channel_segments(spark, data_dir, has_patterns):
    channels = select(
        data_dir,
        """SELECT channel_id, count(DISTINCT video_id), count(DISTINCT ingestion_date),
                  count(DISTINCT region_code), coalesce(max(view_count), 0)
           FROM entries WHERE channel_id IS NOT NULL GROUP BY ALL ORDER BY 1""",
    )
    segmented = collect_rows(queries.channel_segments(spark, data_dir))
    assert [row[:5] for row in segmented] == channels
    segments = np.array([row[5] for row in segmented])
    assert set(segments) <= set(range(5))
    if has_patterns:
        log_features = np.log1p([row[1:] for row in channels])
        scaled = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        centroids = np.array(
            [scaled[segments == segment].mean(axis=0) for segment in range(5)]
        )
        nearest_centroid = (
            ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert (nearest_centroid == segments).mean() >= 0.97
        assert ((scaled - centroids[segments]) ** 2).sum() <= 0.35 * (scaled**2).sum()
        assert (np.diff(centroids.sum(axis=1)) > 0).all()


def test_next_regions(spark, data_dir, has_patterns):
    appearances = select(
        data_dir,
        f"""SELECT DISTINCT video_id, region_code, sign(ingestion_date - {CUTOFF_DATE_SQL})
            FROM entries WHERE video_id IS NOT NULL""",
    )
    train_pairs = {
        (video, region)
        for video, region, cutoff_sign in appearances
        if cutoff_sign <= 0
    }
    test_pairs = {
        (video, region) for video, region, cutoff_sign in appearances if cutoff_sign > 0
    }
    video_counts = Counter(region for _, region in train_pairs)
    ranked_regions = sorted(
        video_counts, key=lambda region: (-video_counts[region], region)
    )
    baseline = {
        video: [
            region for region in ranked_regions if (video, region) not in train_pairs
        ][:3]
        for video, _, cutoff_sign in appearances
        if cutoff_sign == 0
    }
    predictions = collect_rows(queries.next_region_prediction(spark, data_dir))
    ranks = [
        (video, n + 1)
        for video, regions in baseline.items()
        for n in range(len(regions))
    ]
    assert [row[:2] for row in predictions] == sorted(ranks)
    assert len({(row[0], row[2]) for row in predictions} - train_pairs) == len(
        predictions
    )
    assert all(
        reached == ((video, region) in test_pairs)
        for video, _, region, reached in predictions
    )
    if has_patterns:
        baseline_hits = sum(
            (video, region) in test_pairs
            for video in baseline
            for region in baseline[video]
        )
        assert sum(row[3] for row in predictions) >= 1.4 * baseline_hits


@pytest.mark.parametrize(
    "model, prediction",
    [
        (forecasts.next_day_views, "predicted_next_views"),
        (dropout.dropout_probabilities, "drop_probability"),
    ],
)
def test_future_rows_do_not_leak_into_predictions(
    spark, awkward_dir, model, prediction
):
    entries_df = Inputs(spark, awkward_dir).entries()
    is_future = F.col("ingestion_date") > day(15)
    perturbed_df = entries_df.withColumns(
        {
            column: F.when(is_future, F.col(column) * 3 + 1).otherwise(F.col(column))
            for column in ("view_count", "item_no")
        }
    )
    before = collect_rows(model(entries_df).filter(~is_future), prediction)
    after = collect_rows(model(perturbed_df).filter(~is_future), prediction)
    assert before and np.allclose(before, after, rtol=1e-9)


def test_rows_after_cutoff_do_not_leak_into_predicted_regions(spark, awkward_dir):
    entries_df = Inputs(spark, awkward_dir).entries()
    new_region = F.when(F.col("ingestion_date") > day(12), "NEW").otherwise(
        F.col("region_code")
    )
    before, after = (
        collect_rows(spread.next_regions(df).drop("reached"))
        for df in (entries_df, entries_df.withColumn("region_code", new_region))
    )
    assert before and before == after


def test_likes_of_scored_videos_do_not_leak_into_estimates(spark, sample_dir):
    entries_df = Inputs(spark, sample_dir).entries()
    before = dict(
        collect_rows(likes.estimate_likes(entries_df), "video_id", "estimated_likes")
    )
    factor = F.when(F.col("video_id").isin(list(before)), 10).otherwise(1)
    after_df = likes.estimate_likes(
        entries_df.withColumn("like_count", F.col("like_count") * factor)
    )
    assert dict(collect_rows(after_df, "video_id", "estimated_likes")) == pytest.approx(
        before, rel=1e-9
    )


def test_models_fall_back_to_defaults_without_training_data(spark, inputs_of):
    items = [
        bronze_item(number, at(number), item("a", title=None)) for number in (1, 2)
    ]
    categories = [category_file("PL", ("1", "Songs"))]
    data_dir = inputs_of(bronze_items=items, category_files=categories).data_dir
    assert collect_rows(queries.category_classifier(spark, data_dir)) == [
        ("a", "1", None)
    ]
    forecast_df = queries.next_day_views_forecast(spark, data_dir)
    assert collect_rows(forecast_df) == [("a", day(1), 100, 100, 100)]
    dropouts_df = queries.chart_dropout_prediction(spark, data_dir)
    assert collect_rows(dropouts_df) == [(1, day(1), "a", False, 0.5)]
    assert collect_rows(queries.hidden_likes_estimate(spark, data_dir)) == [
        ("a", 100, 10, 0)
    ]
    assert collect_rows(queries.channel_segments(spark, data_dir)) == [
        ("c1", 1, 2, 1, 100, 0)
    ]
