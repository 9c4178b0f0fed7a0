"""Monitor fetch runs whose pages may arrive out of order or more than once.

Both streams log a small summary per page, never the response body. Each micro-batch re-evaluates
only the affected runs, using their full log history. A replay only adds duplicate log rows,
which do not affect the results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.functions.dates import add_seconds, utc_date
from chartlake.operators.frames import cached
from chartlake.operators.joins import join_on_keys
from chartlake.sources.pages import (
    COMPLETE,
    MISSING_PAGE,
    build_page_blocks,
    compute_run_progress,
    summarise_pages,
)
from chartlake.storage.lake import Lake
from chartlake.storage.log import BatchLog
from chartlake.storage.merge import merge_batch
from chartlake.storage.table import Table
from chartlake.streaming.runner import for_each_batch

_PAGE_LOG_SCHEMA = """
    run_id bigint, page_no int, logged_at timestamp, outcome string, item_count int,
    last_video_id string
"""
_RUN_EVENT_LOG_SCHEMA = """
    run_id bigint, chart_id bigint, run_ts timestamp, page_no int, logged_at timestamp,
    outcome string
"""
_ENDED_RUNS_SCHEMA = """
    run_id bigint, is_complete boolean, pages_kept bigint, items_kept bigint, last_video_id string,
    batch_id bigint, segment int
"""
_STALLED_RUNS_SCHEMA = """
    run_id bigint, chart_id bigint, run_ts timestamp, timely_pages bigint, due_at timestamp,
    ingestion_date date
"""


def ended_runs(lake: Lake) -> Table:
    """Return the table of ended runs and their emitting batch IDs, partitioned by log segment."""
    return lake.table("monitoring/ended_runs", _ENDED_RUNS_SCHEMA, "segment")


def stalled_runs(lake: Lake) -> Table:
    """Return the table of runs with no on-time final page. Rows are actionable after ``due_at``."""
    return lake.dated_table("monitoring/stalled_runs", _STALLED_RUNS_SCHEMA)


def start_ended_runs_stream(
    lake: Lake, pages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Emit each run once, as soon as all pages up to a final or failed page have arrived."""
    log = BatchLog(lake, "state/page_log", _PAGE_LOG_SCHEMA, "run_id")
    sink = ended_runs(lake)

    def emit_ended_runs(summaries: DataFrame, batch_id: int) -> None:
        with cached(summaries.distinct()) as deduplicated:
            history = log.record(deduplicated, batch_id)
            previously_ended = _find_ended_runs(
                history.filter(F.col("batch_id") < batch_id)
            )
            segment = batch_id // log.batches_per_segment
            # Rows with this batch ID exist only if the batch is being replayed.
            already_written = sink.read_partitions([segment]).filter(
                F.col("batch_id") == batch_id
            )
            batch_columns = {
                "batch_id": F.lit(batch_id).cast("bigint"),
                "segment": F.lit(segment),
            }
            newly_ended = (
                _find_ended_runs(history)
                .join(previously_ended, "run_id", "left_anti")
                .join(already_written, "run_id", "left_anti")
                .withColumn("is_complete", F.col("stop_reason") == COMPLETE)
                .withColumns(batch_columns)
            )
            sink.append(newly_ended.select(sink.schema.names))

    return for_each_batch(summarise_pages(pages), emit_ended_runs, sink, interval)


def start_stalled_runs_stream(
    lake: Lake,
    runs: DataFrame,
    pages: DataFrame,
    timeout_minutes: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Track runs that logged no final page within ``timeout_minutes`` of starting.

    Either input stream may lag behind the other. An alert is retracted if a final page logged
    before the deadline arrives late, which a stream-stream outer join could not do.
    """
    log = BatchLog(lake, "state/run_event_log", _RUN_EVENT_LOG_SCHEMA, "run_id")
    alerts = stalled_runs(lake)
    start_events = runs.select("run_id", "chart_id", "run_ts")
    page_events = summarise_pages(pages).select(
        "run_id", "page_no", "logged_at", "outcome"
    )
    events = start_events.unionByName(page_events, allowMissingColumns=True)

    def merge_alerts(existing: DataFrame, statuses: DataFrame) -> DataFrame:
        stalled = statuses.filter("is_stalled").drop("is_stalled")
        return existing.join(statuses, "run_id", "left_anti").unionByName(stalled)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as deduplicated:
            statuses = _evaluate_run_timeouts(
                log.record(deduplicated, batch_id), timeout_minutes
            )
            merge_batch(alerts, f"stream_{batch_id}", statuses, merge_alerts)

    return for_each_batch(events, update_alerts, alerts, interval)


def _find_ended_runs(summaries: DataFrame) -> DataFrame:
    return compute_run_progress(build_page_blocks(summaries)).filter(
        F.col("stop_reason") != MISSING_PAGE
    )


def _evaluate_run_timeouts(events: DataFrame, timeout_minutes: int) -> DataFrame:
    """Compute each run's timeout status, skipping runs whose start event has not arrived yet."""
    due_at = add_seconds(F.col("run_ts"), timeout_minutes * 60)
    runs = (
        events.filter(F.col("run_ts").isNotNull())
        .select("run_id", "chart_id", "run_ts", due_at.alias("due_at"))
        .distinct()
    )
    pages = events.filter(F.col("page_no").isNotNull()).drop("chart_id", "run_ts")
    on_time_stats = (
        join_on_keys(pages, runs, ["run_id"])
        .filter(F.col("logged_at").between(F.col("run_ts"), F.col("due_at")))
        .groupBy("run_id")
        .agg(
            F.count_distinct("page_no").alias("pages"),
            F.bool_or(F.col("outcome") == COMPLETE).alias("has_ended"),
        )
    )
    return runs.join(on_time_stats, "run_id", "left").select(
        *runs.columns,
        utc_date(F.col("run_ts")).alias("ingestion_date"),
        F.coalesce("pages", F.lit(0)).alias("timely_pages"),
        (~F.coalesce("has_ended", F.lit(False))).alias("is_stalled"),
    )
