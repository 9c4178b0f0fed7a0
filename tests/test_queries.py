"""Every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from chartlake.catalog import Query, all_queries
from chartlake.duckdb_sql import get_query_sql
from chartlake.errors import NoSnapshotsError
from chartlake.plans.queries import bronze_to_silver
from tests.comparing import assert_matches_sql
from tests.selecting import selected_cases

# Read the edge-case data in a non-UTC session: results must not depend on the time zone.
TIME_ZONES = {
    "sample_dir": "UTC",
    "awkward_dir": "America/St_Johns",
    "empty_dir": "UTC",
}
CASES = [
    (folder, query)
    for folder in TIME_ZONES
    for query in all_queries().values()
    if (
        query is not bronze_to_silver if folder == "empty_dir" else get_query_sql(query)
    )
]


def compare(spark: SparkSession, folder: str, data_dir: str, query: Query) -> None:
    result_df = query(spark, data_dir)
    if get_query_sql(query) is None:
        assert result_df.collect() == [], "nothing can be estimated from empty tables"
    else:
        rows = assert_matches_sql(result_df, data_dir, get_query_sql(query))
        assert rows or folder != "awkward_dir"


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit the selected cases to a thread pool up front and yield their futures."""
    sessions = {folder: spark.newSession() for folder in TIME_ZONES}
    for folder, session in sessions.items():
        session.conf.set("spark.sql.session.timeZone", TIME_ZONES[folder])
    cases = selected_cases(request, test_matches_sql)
    selected = [(case["folder"], case["query"]) for case in cases]
    data_dirs = {folder: request.getfixturevalue(folder) for folder, _ in selected}
    pool = ThreadPoolExecutor(6)
    yield {
        (folder, query): pool.submit(
            compare, sessions[folder], folder, data_dirs[folder], query
        )
        for folder, query in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder, query", CASES)
def test_matches_sql(comparisons, folder, query):
    comparisons[folder, query].result()


def test_silver_job_raises_on_empty_store(spark, empty_dir):
    with pytest.raises(NoSnapshotsError, match="no date folder"):
        bronze_to_silver(spark, empty_dir)
