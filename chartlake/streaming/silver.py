"""Load silver continuously as snapshot files land."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.errors import WriteRefusedError
from chartlake.operators.frames import cached, distinct_values, run_concurrently
from chartlake.plans.silver import (
    exclude_takedowns,
    parse_for_loading,
    build_silver_rows,
)
from chartlake.sources.snapshots import (
    extract_file_items,
    get_unreadable_files,
    with_snapshot_date,
)
from chartlake.storage.lake import Lake
from chartlake.storage.stream_progress import StreamProgress
from chartlake.storage.table import Table
from chartlake.streaming.runner import for_each_batch


def start_silver_stream(
    lake: Lake, files: DataFrame, categories: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append the items of each incoming file to silver and quarantine unreadable files.

    Each file is parsed once for both outputs. While the stream is stopped, the silver batch job may
    reload any date. Existing rows are read for deduplication only when a batch's files may already
    be loaded: on reloaded dates and after an interrupted write. A replayed batch skips dates that
    were reloaded after its first attempt started.
    """
    progress = StreamProgress(lake.silver)
    if lake.silver.partitions() and not progress.has_stream():
        raise WriteRefusedError(
            f"{lake.silver.path} holds batch loads, which a stream may double"
        )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if progress.is_done(batch_id):
            return
        with progress.batch(batch_id) as (is_replay, reloaded):
            date_col = F.col("ingestion_date")
            superseded_dates = [
                day
                for day, last_batch_id in reloaded.items()
                if last_batch_id >= batch_id
            ]
            snapshots = with_snapshot_date(batch_df).filter(
                date_col.isNotNull() & ~date_col.isin(superseded_dates)
            )
            with cached(parse_for_loading(snapshots)) as parsed:
                dates = distinct_values(parsed, date_col)
                dedup_dates = [
                    day for day in dates if is_replay or str(day) in reloaded
                ]

                def append_new_rows(
                    table: Table, df: DataFrame, *join_keys: str
                ) -> None:
                    new_rows = df.join(
                        table.read_partitions(dedup_dates), list(join_keys), "left_anti"
                    )
                    table.append(new_rows, len(dates))

                entries = exclude_takedowns(
                    lake, build_silver_rows(extract_file_items(parsed), categories)
                )
                unreadable_files = get_unreadable_files(parsed)
                run_concurrently(
                    batch_df.sparkSession,
                    lambda: append_new_rows(lake.silver, entries, "entry_id"),
                    lambda: append_new_rows(
                        lake.quarantined_files,
                        unreadable_files,
                        "chart_id",
                        "file_path",
                    ),
                )

    return for_each_batch(files, load_batch, lake.silver, interval)
