"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import datetime as dt
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from chartlake.catalog import all_queries
from chartlake.dashboard.panels import WATCH_LINK_BASE
from chartlake.dashboard.view import PANELS, Dashboard
from chartlake.errors import ChartlakeError, InvalidDateError, NoSnapshotsError
from chartlake.functions.dates import as_date, dates_between
from chartlake.plans import (
    daily,
    gold,
    incremental,
    landing,
    maintenance,
    reports,
    silver,
)
from chartlake.quality import audit
from chartlake.quality.files import validate_bronze, validate_files
from chartlake.session import build_session
from chartlake.sources.inputs import Inputs
from chartlake.sources.landing_store import LandingStore
from chartlake.storage.lake import Lake
from chartlake.storage.scratch import job_scratch_space, materialize
from chartlake.streaming.jobs import STREAMS
from chartlake.streaming.runner import await_streams

logger = logging.getLogger("chartlake")

_MERGED_TABLES = {
    "channel-totals": incremental.ChannelTotals,
    "current-videos": incremental.CurrentVideos,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code for the scheduler."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "region", None) and not args.store:
        parser.error("--region describes a --store")
    if args.run is _cmd_stream and args.store and args.name != "silver":
        parser.error("only the silver stream reads a --store")
    if args.run is _list:
        _list()
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with job_scratch_space(spark):
            args.run(spark, args)
    except ChartlakeError as error:
        logger.error("%s", error)
        return 1
    except SparkRuntimeException as error:
        # Validations that run inside tasks, such as the category list check, raise this exception.
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        logger.error("%s", error.getMessageParameters()["errorMessage"])
        return 1
    return 0


def _cmd_land(spark: SparkSession, args: Namespace) -> None:
    """Land fetched pages as bronze snapshots."""
    runs, pages = Inputs(spark, args.data).fetches(args.since)
    dates = landing.land_snapshots(runs, pages, Lake(spark, args.lake).bronze_root)
    logger.info("landed %s", _format_dates(dates))


def _cmd_import(spark: SparkSession, args: Namespace) -> None:
    """Import snapshot files into bronze, alongside the runs written by the land command."""
    files = _get_source(spark, args).files(
        dates_between(args.since, _utc_today()) if args.since else ()
    )
    dates = landing.import_files(files, Lake(spark, args.lake).bronze_root)
    logger.info("imported %s", _format_dates(dates))


def _cmd_validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the landed files and quarantine the unreadable ones."""
    lake = Lake(spark, args.lake)
    if args.bronze:
        _output_result(validate_bronze(lake, strict=args.strict), args)
    else:
        files = _get_source(spark, args).files()
        _output_result(
            validate_files(files, lake.quarantined_files, strict=args.strict), args
        )


def _cmd_silver(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one silver date partition from its snapshot files."""
    source = _get_source(spark, args)
    if not (date := args.date or source.newest_date()):
        raise NoSnapshotsError(
            "the landing store has no date folder with a snapshot file"
        )
    lake = Lake(spark, args.lake)
    options = _get_load_options(args)
    silver.run_silver(lake, source.files([date]), source.categories(), date, **options)
    logger.info("loaded %s", date)


def _cmd_silver_from_bronze(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one silver date partition from landed and imported bronze snapshots."""
    lake = Lake(spark, args.lake)
    categories = _get_source(spark, args).categories()
    date = silver.run_silver_on_landed(
        lake, categories, args.date, **_get_load_options(args)
    )
    logger.info("loaded %s", date)


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Refresh gold from one silver date partition."""
    date = gold.run_gold(Lake(spark, args.lake), args.date)
    logger.info("refreshed %s", date or "no date")


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Process fetched pages through the bronze, silver and gold layers."""
    inputs = Inputs(spark, args.data)
    runs, pages = inputs.fetches(args.since)
    dates = daily.run_daily(Lake(spark, args.lake), runs, pages, inputs.categories())
    logger.info("processed %s", _format_dates(dates))


def _cmd_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Process every date that is new, has late-arriving files or was only partially processed."""
    source = _get_source(spark, args)
    lake = Lake(spark, args.lake)
    options = {"latest_run_only": args.latest_run_only}
    if args.bronze:
        result = daily.catch_up_from_bronze(
            lake, source.categories(), args.since, **options
        )
    else:
        files = source.files(
            dates_between(args.since, _utc_today()) if args.since else ()
        )
        result = daily.catch_up(lake, files, source.categories(), **options)
    logger.info(
        "silver: %s; gold: %s",
        _format_dates(result.silver_dates),
        _format_dates(result.gold_dates),
    )


def _cmd_backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all of silver and gold from the bronze items."""
    inputs = Inputs(spark, args.data)
    lake = Lake(spark, args.lake)
    backfill = (
        silver.backfill_silver_strictly if args.strict else silver.backfill_silver
    )
    backfill(lake, inputs.table("bronze_items"), inputs.categories())
    gold.rebuild_gold(lake, lake.silver.read())
    logger.info("rebuilt silver and gold in %s", lake.root)


def _cmd_audit(spark: SparkSession, args: Namespace) -> None:
    """Reconcile gold against silver and list the mismatched tables and dates."""
    lake = Lake(spark, args.lake)
    mismatches = materialize(audit.find_gold_mismatches(lake))
    _output_result(mismatches, args)
    if args.repair:
        logger.info("refreshed %s", _format_dates(audit.repair_gold(lake, mismatches)))


def _cmd_relabel(spark: SparkSession, args: Namespace) -> None:
    """Apply the current category lists to all of silver and the daily gold tables."""
    lookup = _get_source(spark, args).categories()
    lookup = maintenance.most_common_category_names(lookup) if args.majority else lookup
    _output_result(maintenance.relabel_categories(Lake(spark, args.lake), lookup), args)


def _cmd_take_down(spark: SparkSession, args: Namespace) -> None:
    """Delete videos from silver and gold, and exclude them from future loads."""
    video_ids = spark.createDataFrame(
        [(video_id,) for video_id in args.ids], "video_id string"
    )
    logger.info(
        "rewrote %s",
        _format_dates(maintenance.take_down(Lake(spark, args.lake), video_ids)),
    )


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in every silver date partition except the latest."""
    dates = maintenance.compact_silver(Lake(spark, args.lake), args.megabytes * 2**20)
    logger.info("compacted %s", _format_dates(dates))


def _cmd_report(spark: SparkSession, args: Namespace) -> None:
    """Compute reports from silver and publish them to gold."""
    for name in args.names:
        table = reports.publish_report(
            Lake(spark, args.lake), name, args.start, args.end
        )
        logger.info("published %s", table.path)


def _cmd_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the items that landed in a date range into an incremental table."""
    if args.end > _utc_today():
        raise InvalidDateError(
            f"items can still land before {args.end}, and would never be merged"
        )
    target = _MERGED_TABLES[args.table](Lake(spark, args.lake))
    incremental.merge_arrivals(
        target, Inputs(spark, args.data).entries(), args.start, args.end
    )
    logger.info("%s holds the arrivals before %s", target.table.path, args.end)


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream new input into a table, resuming from the last checkpoint."""
    await_streams(
        *STREAMS[args.name](
            Lake(spark, args.lake), _get_source(spark, args), args.interval
        )
    )


def _cmd_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Output the data for the full dashboard or a single panel."""
    # The line chart pivots categories into columns, and some names differ only in case.
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    lake = Lake(session, args.lake)
    dashboard = Dashboard(lake, args.start, args.end, args.categories, args.link_base)
    _output_result(PANELS[args.panel](dashboard), args)


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query against a data directory."""
    _output_result(all_queries()[args.name](spark, args.data), args)


def _list() -> None:
    """List the queries, and mark those that are also reports."""
    for name, query in all_queries().items():
        kind = "report" if name in reports.REPORTS else ""
        print(f"{name:33}{kind:8}{_get_doc_summary(query)}")


def _get_source(spark: SparkSession, args: Namespace) -> Inputs | LandingStore:
    if args.store:
        return LandingStore(spark, args.store, args.region, args.chart_id)
    return Inputs(spark, args.data)


def _get_load_options(args: Namespace) -> dict[str, bool]:
    return {"strict": args.strict, "latest_run_only": args.latest_run_only}


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _utc_today() -> dt.date:
    return dt.datetime.now(dt.UTC).date()


def _format_dates(dates: Sequence) -> str:
    return ", ".join(map(str, dates)) or "no date"


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("chartlake", description="Jobs of the trending-chart lake.")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "land", _cmd_land, _add_data_option, _add_lake_option, _add_since_option
    )
    add_command(
        "import", _cmd_import, _add_file_options, _add_lake_option, _add_since_option
    )
    snapshot_options = (_add_file_options, _add_lake_option, _add_bronze_option)
    add_command(
        "validate",
        _cmd_validate,
        *snapshot_options,
        _add_strict_option,
        _add_output_options,
    )
    load_options = (
        _add_file_options,
        _add_lake_option,
        _add_date_option,
        _add_strict_option,
        _add_latest_run_option,
    )
    add_command("silver", _cmd_silver, *load_options)
    add_command("silver-from-bronze", _cmd_silver_from_bronze, *load_options)
    add_command("gold", _gold, _add_lake_option, _add_date_option)
    add_command("daily", _daily, _add_data_option, _add_lake_option, _add_since_option)
    add_command(
        "catch-up",
        _cmd_catch_up,
        *snapshot_options,
        _add_since_option,
        _add_latest_run_option,
    )
    backfill_parser = add_command(
        "backfill", _cmd_backfill, _add_data_option, _add_lake_option
    )
    backfill_parser.add_argument(
        "--strict", action="store_true", help="quarantine malformed items"
    )
    audit_parser = add_command(
        "audit", _cmd_audit, _add_lake_option, _add_output_options
    )
    audit_parser.add_argument(
        "--repair", action="store_true", help="then refresh those dates"
    )
    relabel_parser = add_command(
        "relabel",
        _cmd_relabel,
        _add_file_options,
        _add_lake_option,
        _add_output_options,
    )
    relabel_parser.add_argument(
        "--majority", action="store_true", help="use each id's commonest name"
    )
    add_command("take-down", _cmd_take_down, _add_lake_option).add_argument(
        "ids", nargs="+", metavar="ID"
    )
    compact_parser = add_command("compact", _cmd_compact, _add_lake_option)
    compact_parser.add_argument(
        "--megabytes", type=int, default=128, help="the file size to aim for"
    )
    report_parser = add_command("report", _cmd_report, _add_lake_option)
    report_parser.add_argument(
        "names", nargs="+", choices=reports.REPORTS, metavar="NAME"
    )
    report_parser.add_argument(
        "--start", type=as_date, help="first date; by default the oldest"
    )
    report_parser.add_argument(
        "--end", type=as_date, help="last date; by default the newest"
    )
    merge_parser = add_command("merge", _cmd_merge, _add_data_option, _add_lake_option)
    merge_parser.add_argument("table", choices=_MERGED_TABLES)
    merge_parser.add_argument(
        "--start", type=as_date, help="first UTC date; by default all history"
    )
    merge_parser.add_argument(
        "--end", type=as_date, required=True, help="the UTC date after the last"
    )
    stream_parser = add_command(
        "stream", _cmd_stream, _add_file_options, _add_lake_option
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help='such as "5 minutes"; by default stop when caught up'
    )
    dashboard_parser = add_command(
        "dashboard", _cmd_dashboard, _add_lake_option, _add_output_options
    )
    dashboard_parser.add_argument(
        "--start", type=as_date, help="by default a week before the end"
    )
    dashboard_parser.add_argument(
        "--end", type=as_date, help="the snapshot date; by default the newest"
    )
    dashboard_parser.add_argument(
        "--categories", nargs="*", help="names to keep; give none for no filter"
    )
    dashboard_parser.add_argument("--panel", choices=PANELS, default="all")
    dashboard_parser.add_argument(
        "--link-base", default=WATCH_LINK_BASE, help="precedes the card's id"
    )
    query_parser = add_command(
        "query", _cmd_query, _add_data_option, _add_output_options
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    add_command("list", _list)
    return parser


def _add_data_option(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of the input tables")


def _add_lake_option(parser: ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="root folder of the lake")


def _add_file_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of the input tables")
    source_group.add_argument(
        "--store", help="root of JSON snapshot and category files"
    )
    parser.add_argument(
        "--region", help="the region of a store that holds only one chart"
    )
    parser.add_argument(
        "--chart-id", type=int, default=1, help="the id to give that chart"
    )


def _add_bronze_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--bronze", action="store_true", help="read the lake's own snapshots"
    )


def _add_latest_run_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--latest-run-only", action="store_true", help="keep each chart's last run"
    )


def _add_date_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date", type=as_date, help="YYYY-MM-DD; by default the newest"
    )


def _add_since_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--since", type=as_date, help="leave the input of older dates unread"
    )


def _add_strict_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable file"
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )
