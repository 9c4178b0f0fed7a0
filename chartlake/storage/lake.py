"""Table layout under the data lake's root directory."""

from pyspark.sql import SparkSession

from chartlake import schemas
from chartlake.storage.scratch import new_scratch_path
from chartlake.storage.table import Table


class Lake:
    """The bronze, silver, gold and quarantine tables of a deployment."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze_root = f"{self.root}/bronze"
        self.silver = self.dated_table("silver/entries", schemas.SILVER)
        self.quarantined_files = self.dated_table(
            "quarantine/files", schemas.QUARANTINED_FILES
        )
        self.quarantined_items = self.dated_table(
            "quarantine/items", schemas.QUARANTINED_ITEMS
        )
        self.takedowns = self.table("state/takedowns", "video_id string")
        self.daily_category_performance = self.dated_table(
            "gold/daily_category_performance",
            schemas.DAILY_CATEGORY_PERFORMANCE,
            small=True,
        )
        self.daily_most_liked_video = self.dated_table(
            "gold/daily_most_liked_video", schemas.DAILY_MOST_LIKED_VIDEO, small=True
        )
        self.channel_performance = self.table(
            "gold/channel_performance", schemas.CHANNEL_PERFORMANCE
        )
        self.video_title_history = self.table(
            "gold/video_title_history", schemas.VIDEO_TITLE_HISTORY
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch space, for runs with no configured root."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def table(
        self,
        name: str,
        columns: str,
        partition_by: str | None = None,
        *,
        small: bool = False,
    ) -> Table:
        """Return a Parquet table under the root.

        Set ``small`` if partition size does not grow with input volume.
        """
        path = f"{self.root}/{name}"
        return Table(self.spark, path, columns, partition_by, small_partitions=small)

    def dated_table(self, name: str, columns: str, *, small: bool = False) -> Table:
        """Return a Parquet table under the root, partitioned by ingestion date."""
        return self.table(name, columns, "ingestion_date", small=small)
