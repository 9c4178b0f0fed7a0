"""Scheduled pipelines: the daily run and incremental catch-up of pending dates."""

import datetime as dt
import zlib
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.dates import as_date
from chartlake.plans.gold import refresh_gold
from chartlake.plans.landing import bronze_table, land_snapshots
from chartlake.plans.silver import load_files, load_landed
from chartlake.sources.snapshots import with_snapshot_date
from chartlake.storage.files import FileSystem
from chartlake.storage.lake import Lake
from chartlake.storage.merge import finish_rewrite

_LOADED_INTO = ", loaded into "


@dataclass(frozen=True)
class CatchUpResult:
    """The dates processed by each stage of a catch-up run."""

    silver_dates: list[dt.date]
    gold_dates: list[dt.date]


def run_daily(
    lake: Lake, runs: DataFrame, pages: DataFrame, categories: DataFrame
) -> list[dt.date]:
    """Process fetched pages through bronze, silver and gold, and return the dates they cover.

    Each stage reads the previous stage's stored output, and an error aborts the pipeline. Every
    stage overwrites its earlier output, so a failed run can be recovered by rerunning it.
    """
    dates = land_snapshots(runs, pages, lake.bronze_root)
    if dates:
        load_landed(lake, categories, dates)
        refresh_gold(lake, dates)
    return dates


def catch_up(
    lake: Lake, files: DataFrame, categories: DataFrame, **options: bool
) -> CatchUpResult:
    """Bring silver and gold level with the landing store, doing only what is unfinished.

    Each stage notes, per date, a fingerprint of the files that its output reflects. A date is due
    when the stage before has another fingerprint, which covers new dates, late files and a run that
    was stopped between stages. It is also due if another job, such as a backfill, has since
    replaced it in silver. All due dates are processed together.
    """
    silver_dates = catch_up_silver(lake, files, categories, **options)
    return CatchUpResult(silver_dates, catch_up_gold(lake))


def catch_up_silver(
    lake: Lake,
    files: DataFrame,
    categories: DataFrame,
    *,
    latest_run_only: bool = False,
) -> list[dt.date]:
    """Load snapshot files for dates that are missing or stale in silver, and return those dates."""
    load_fn = partial(load_files, lake, files, categories)
    return _load_pending_dates(
        lake, _compute_date_fingerprints(files), load_fn, latest_run_only
    )


def catch_up_from_bronze(
    lake: Lake,
    categories: DataFrame,
    since: dt.date | None = None,
    latest_run_only: bool = False,
) -> CatchUpResult:
    """Sync silver and gold with the lake's bronze table, detecting changes by file name."""
    bronze = bronze_table(lake.spark, lake.bronze_root)
    finish_rewrite(bronze)

    def compute_fingerprint(date: dt.date) -> str:
        file_names = bronze.files.names(f"{bronze.path}/{bronze.partition_by}={date}")
        return f"bronze {zlib.crc32(' '.join(file_names).encode()):x}"

    dates = [
        date for date in map(as_date, bronze.partitions()) if date >= (since or date)
    ]
    load_fn = partial(load_landed, lake, categories)
    silver_dates = _load_pending_dates(
        lake,
        {date: compute_fingerprint(date) for date in dates},
        load_fn,
        latest_run_only,
    )
    return CatchUpResult(silver_dates, catch_up_gold(lake))


@contextmanager
def still_caught_up(lake: Lake, dates: Collection[dt.date]) -> Iterator[None]:
    """Keep checkpoints valid across an in-place rewrite of silver, avoiding a catch-up reload."""
    checkpoint = _StageCheckpoint(lake, "silver")
    markers = {
        date: marker.partition(_LOADED_INTO)
        for date, marker in checkpoint.read().items()
    }
    valid_fingerprints = {
        date: fingerprint
        for date, (fingerprint, _, stamp) in markers.items()
        if date in dates and lake.silver.is_unchanged(date, stamp)
    }
    yield
    for date, fingerprint in valid_fingerprints.items():
        checkpoint.record(date, f"{fingerprint}{_LOADED_INTO}{lake.silver.stamp(date)}")


def catch_up_gold(lake: Lake) -> list[dt.date]:
    """Refresh gold for dates where its checkpoint lags behind silver's, and return those dates."""
    checkpoint = _StageCheckpoint(lake, "gold")
    silver_markers = _StageCheckpoint(lake, "silver").read()
    pending_dates = sorted(
        date for date, _ in silver_markers.items() - checkpoint.read().items()
    )
    if pending_dates:
        refresh_gold(lake, pending_dates)
    for date in pending_dates:
        checkpoint.record(date, silver_markers[date])
    return pending_dates


def _load_pending_dates(
    lake: Lake,
    fingerprints: dict[dt.date, str],
    load_fn: Callable,
    latest_run_only: bool,
) -> list[dt.date]:
    if latest_run_only:
        fingerprints = {
            date: f"last runs of {fingerprint}"
            for date, fingerprint in fingerprints.items()
        }
    checkpoint = _StageCheckpoint(lake, "silver")
    markers = checkpoint.read()

    def is_loaded(date: dt.date) -> bool:
        fingerprint, _, stamp = markers.get(date, "").partition(_LOADED_INTO)
        return fingerprint == fingerprints[date] and lake.silver.is_unchanged(
            date, stamp
        )

    pending_dates = sorted(date for date in fingerprints if not is_loaded(date))
    if pending_dates:
        load_fn(pending_dates, latest_run_only=latest_run_only)
    for date in pending_dates:
        checkpoint.record(
            date, f"{fingerprints[date]}{_LOADED_INTO}{lake.silver.stamp(date)}"
        )
    return pending_dates


def _compute_date_fingerprints(files: DataFrame) -> dict[dt.date, str]:
    """Compute per-date fingerprints that change if a snapshot is added, replaced or removed."""
    file_hash = F.xxhash64("chart_id", "file_path", "landed_at")
    fingerprints = (
        with_snapshot_date(files)
        .dropna(subset="ingestion_date")
        .groupBy("ingestion_date")
        .agg(F.format_string("%d files, hash %x", F.count("*"), F.bit_xor(file_hash)))
    )
    return dict(fingerprints.collect())


class _StageCheckpoint:
    """Persisted per-date completion markers for one pipeline stage."""

    def __init__(self, lake: Lake, stage: str):
        self._folder = f"{lake.root}/progress/{stage}"
        self._files = FileSystem(lake.spark, self._folder)

    def read(self) -> dict[dt.date, str]:
        names = self._files.names(self._folder)
        markers = {
            as_date(name): self._files.read_note(f"{self._folder}/{name}")
            for name in names
        }
        return {date: marker for date, marker in markers.items() if marker is not None}

    def record(self, date: dt.date, marker: str) -> None:
        self._files.write_note(f"{self._folder}/{date}", marker)
