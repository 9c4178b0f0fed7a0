"""Cluster channels by trending frequency, duration, regional reach and peak views."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.storage.scratch import materialize

_MEASURES = ("videos", "trending_days", "regions", "peak_views")


def segment_channels(
    entries: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each channel's four metrics and its k-means segment, fit on their standardised logs.

    Segments are numbered from lowest to highest trending activity so that runs are comparable.
    """
    channels = materialize(
        entries.filter(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(
            F.count_distinct("video_id").alias("videos"),
            F.size(F.collect_set("ingestion_date"))
            .cast("bigint")
            .alias("trending_days"),
            F.size(F.collect_set("region_code")).cast("bigint").alias("regions"),
            F.coalesce(F.max("view_count"), F.lit(0)).alias("peak_views"),
        )
    )
    # The number of clusters cannot exceed the number of distinct feature vectors.
    num_segments = channels.select(*_MEASURES).distinct().limit(num_segments).count()
    if num_segments < 2:
        return channels.withColumn("segment", F.lit(0))
    log_metrics = channels.withColumn(
        "levels", array_to_vector(F.array(*map(F.log1p, _MEASURES)))
    )
    scaler = StandardScaler(inputCol="levels", outputCol="features", withMean=True)
    scaled = scaler.fit(log_metrics).transform(log_metrics)
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02).fit(scaled)
    centroid_sums = [centroid.sum() for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(scaled).select(
        *channels.columns, segment.cast("int").alias("segment")
    )
