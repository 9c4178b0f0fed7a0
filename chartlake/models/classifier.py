"""Predict a video's category from its title, description and tags."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.per_video import latest_per_video
from chartlake.functions.text import normalize_tags, words
from chartlake.models.training import last_training_date
from chartlake.operators.frames import distinct_values
from chartlake.operators.joins import join_on_keys
from chartlake.storage.scratch import materialize


def predict_categories(
    entries: DataFrame, categories: DataFrame, num_features: int = 2**16
) -> DataFrame:
    """Predict categories for videos without a known one, and for held-out videos for evaluation.

    A naive Bayes model is trained on the title and description words and the tags. These are hashed
    into ``num_features`` features, so the model size is independent of the vocabulary size.
    """
    known_categories = categories.select(
        "category_id", F.col("category_id").alias("actual_category_id")
    )
    latest = latest_per_video(
        entries, "video_title", "description", "tags", "category_id"
    )
    actual = F.col("actual_category_id")
    tags = F.transform(
        normalize_tags(F.col("tags")), lambda tag: F.concat(F.lit("#"), tag)
    )
    terms = F.concat(words("video_title", "description"), F.coalesce(tags, F.array()))
    is_training = actual.isNotNull() & (
        F.col("first_date") <= last_training_date(entries)
    )
    videos = materialize(
        join_on_keys(
            latest, known_categories.distinct(), ["category_id"], "left"
        ).select("video_id", actual, terms.alias("terms"), is_training.alias("trains"))
    )
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="terms", outputCol="features"
    )
    train_df = hashing_tf.transform(videos.filter("trains"))
    inference_df = hashing_tf.transform(videos.filter("not trains"))

    labels = distinct_values(train_df, actual)
    predicted = F.lit(labels[0] if labels else None).cast("string")
    if len(labels) > 1:
        labeled_df = train_df.withColumn(
            "label", F.array_position(F.lit(labels), actual) - 1.0
        )
        inference_df = (
            NaiveBayes(smoothing=0.05).fit(labeled_df).transform(inference_df)
        )
        predicted = F.get(F.lit(labels), F.col("prediction").cast("int"))
    return inference_df.select(
        "video_id", actual, predicted.alias("predicted_category_id")
    )
