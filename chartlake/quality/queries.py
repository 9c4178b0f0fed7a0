"""Entry points for running each data quality check on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.plans.gold import rebuild_gold
from chartlake.quality import audit, entries, fetches, reruns
from chartlake.sources.inputs import Inputs
from chartlake.sources.items import is_late
from chartlake.storage.lake import Lake


def fetch_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run fetched a complete chart and, if not, why it stopped."""
    return fetches.get_run_status(*Inputs(spark, data_dir).fetches())


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete and incomplete fetches by date, region and stop reason."""
    return fetches.compute_fetch_reliability(*Inputs(spark, data_dir).fetches())


def ingest_schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which no data was ingested for a chart."""
    return fetches.schedule_gaps(Inputs(spark, data_dir).table("bronze_items"))


def short_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charts and dates whose latest run is shorter than the chart's recent maximum."""
    return fetches.short_snapshots(Inputs(spark, data_dir).table("bronze_items"))


def landing_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of landing delays, in days, for each ingestion date."""
    return fetches.landing_delays(Inputs(spark, data_dir).entries())


def silver_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late and incomplete rows per date and region."""
    return entries.quality_profile(Inputs(spark, data_dir).named_entries())


def unlisted_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category ids missing from the regional category files, with the affected views."""
    inputs = Inputs(spark, data_dir)
    return entries.find_unlisted_categories(inputs.entries(), inputs.categories())


def category_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that the dashboard splits or merges due to regional naming conflicts."""
    return entries.name_conflicts(Inputs(spark, data_dir).named_entries())


def silver_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run for each chart and date, deduplicated by video."""
    return reruns.final_charts(Inputs(spark, data_dir).entries())


def rerun_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redeliveries, superseded runs and duplicate videos inflate daily totals."""
    return reruns.inflation(Inputs(spark, data_dir).entries())


def gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the discrepancies in gold when it is built daily without late-arriving snapshots."""
    history = Inputs(spark, data_dir).named_entries()
    lake = Lake.scratch(spark)
    rebuild_gold(lake, history.filter(~is_late()))
    return audit.audit_gold(lake, history)
