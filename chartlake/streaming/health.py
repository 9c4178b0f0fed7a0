"""Monitor API page responses to detect outages and quota exhaustion quickly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.functions.dates import utc_date
from chartlake.sources.pages import FAILED_OUTCOMES, summarise_pages
from chartlake.storage.lake import Lake
from chartlake.storage.running import PartitionedIncrementalTable
from chartlake.streaming.runner import start_deduplicated_merge_stream

_SEEN_PAGES_SCHEMA = "run_id bigint, page_no int, batch_id bigint, ingestion_date date"


class FetchHealth(PartitionedIncrementalTable):
    """Logged page counts and failure counts by type, per ten-minute tumbling window."""

    name = "monitoring/fetch_health"
    columns = """
        window_start timestamp, answers bigint, no_response bigint, http_error bigint,
        bad_json bigint, failure_share double, ingestion_date date
    """
    partition_by = "ingestion_date"
    small_partitions = True
    window_seconds = 600

    def seed(self, pages: DataFrame) -> DataFrame:
        window_index = F.floor(F.unix_seconds("logged_at") / self.window_seconds)
        return summarise_pages(pages).select(
            "run_id",
            "page_no",
            utc_date(F.col("logged_at")).alias("ingestion_date"),
            F.timestamp_seconds(window_index * self.window_seconds).alias(
                "window_start"
            ),
            F.lit(1).cast("bigint").alias("answers"),
            *(
                (F.col("outcome") == outcome).cast("bigint").alias(outcome)
                for outcome in FAILED_OUTCOMES
            ),
        )

    def fold(self, df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("answers", *FAILED_OUTCOMES))
        counts = df.groupBy("ingestion_date", "window_start").agg(*sum_exprs)
        return counts.withColumn(
            "failure_share", sum(map(F.col, FAILED_OUTCOMES)) / F.col("answers")
        )


def start_fetch_health_stream(
    lake: Lake, pages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count each page exactly once in its window, even if it arrives late or is redelivered."""
    seen_pages = lake.dated_table("state/counted_pages", _SEEN_PAGES_SCHEMA)
    return start_deduplicated_merge_stream(
        FetchHealth(lake), pages, seen_pages, interval
    )
