"""SparkSession setup for the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results do not depend on these settings, so the library also works with a caller-provided session.
# Adaptive query execution splits skewed partitions in joins and writes. Disabling artifact
# isolation and enlarging the codegen cache lets streaming micro-batches reuse generated code.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the default settings; resource sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("chartlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
