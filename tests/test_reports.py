"""Test that reports built from stored silver match their same-named queries on loaded items."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chartlake.catalog import all_queries
from chartlake.duckdb_sql import get_query_sql
from chartlake.plans.reports import REPORTS, publish_report
from chartlake.plans.silver import backfill_silver
from chartlake.sources.inputs import Inputs
from chartlake.storage.lake import Lake
from tests.comparing import assert_matches_sql
from tests.selecting import selected_cases


@pytest.fixture(scope="module")
def published(request, spark, awkward_dir, tmp_path_factory):
    """Publish the selected reports in background threads and yield futures keyed by report name."""
    inputs = Inputs(spark, awkward_dir)
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    backfill_silver(lake, inputs.table("bronze_items"), inputs.categories())
    report_names = [
        case["name"] for case in selected_cases(request, test_matches_its_query)
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(publish_report, lake, name) for name in report_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
def test_matches_its_query(published, awkward_dir, name):
    report_df = published[name].result().read()
    query_sql = get_query_sql(all_queries()[name])
    assert not report_df.isEmpty()
    if query_sql:
        assert_matches_sql(report_df, awkward_dir, query_sql)
