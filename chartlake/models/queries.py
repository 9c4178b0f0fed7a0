"""Train each model on a data directory and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.models import classifier, dropout, forecasts, likes, segments, spread
from chartlake.sources.inputs import Inputs


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each uncategorised or held-out video from its text."""
    inputs = Inputs(spark, data_dir)
    return classifier.predict_categories(inputs.entries(), inputs.categories())


def next_day_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual next-day views for each video."""
    return forecasts.next_day_views(Inputs(spark, data_dir).entries())


def category_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily views per region and category one week ahead."""
    return forecasts.category_trends(Inputs(spark, data_dir).named_entries())


def chart_dropout_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart entry's next-day dropout probability and the actual outcome."""
    return dropout.dropout_probabilities(Inputs(spark, data_dir).entries())


def hidden_likes_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate like counts for videos with hidden likes."""
    return likes.estimate_likes(Inputs(spark, data_dir).entries())


def channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into five segments, ordered from lowest to highest trending activity."""
    return segments.segment_channels(Inputs(spark, data_dir).entries())


def next_region_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three regions each trending video is most likely to spread to."""
    return spread.next_regions(Inputs(spark, data_dir).entries())
