"""Run streaming queries that resume from their checkpoints."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.operators.frames import cached, distinct_values, run_concurrently
from chartlake.storage.running import IncrementalTable
from chartlake.storage.table import Table


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: Table,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, which must be idempotent.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    terminates after processing all available input. The checkpoint is stored in the table
    directory, so the two are always deleted together.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{table.path}/_checkpoint")


def start_merge_stream(
    target: IncrementalTable, entries: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of entries into an incremental table, applying each batch exactly once."""
    target.require_sole_feed("stream")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.merge(f"stream_{batch_id}", batch_df)

    # Spark does not prune columns across foreachBatch, so apply the projection to the stream.
    return for_each_batch(target.seed(entries), merge_batch, target.table, interval)


def start_deduplicated_merge_stream(
    target: IncrementalTable,
    df: DataFrame,
    seen_keys: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each row of a stream exactly once, even if it arrives late or is redelivered.

    ``seen_keys`` stores the deduplication keys, partitioned by date. Duplicates share a date, so a
    batch is checked only against the partitions for its own dates. Each key is stored with its
    ``batch_id`` so that a replayed batch does not drop its own rows as duplicates.
    """
    dedup_keys = [
        name
        for name in seen_keys.schema.names
        if name not in ("batch_id", seen_keys.partition_by)
    ]

    def merge_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.dropDuplicates(dedup_keys)) as deduplicated:
            dates = distinct_values(deduplicated, seen_keys.partition_by)
            previous_keys = seen_keys.read_partitions(dates).filter(
                F.col("batch_id") < batch_id
            )
            new_rows = deduplicated.join(previous_keys, dedup_keys, "left_anti")
            with_batch_id = new_rows.withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: target.merge(f"stream_{batch_id}", new_rows),
                lambda: seen_keys.append(with_batch_id.select(seen_keys.schema.names)),
            )

    return for_each_batch(target.seed(df), merge_new_rows, target.table, interval)


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
