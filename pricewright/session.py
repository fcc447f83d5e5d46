"""Spark session setup. Jobs run on any classic (non-Connect) session; the CLI builds its own."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Timestamps in CSV inputs have no time zone and represent UTC.
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and incremental jobs rerun the same plans, so keep the generated classes cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Exceeding one of these limits fails the job, since it usually indicates a data quality problem.
# Each is a session setting and can be overridden per job.
MAX_INDICATORS = "spark.pricewright.maxIndicators"
MAX_CATEGORIES = "spark.pricewright.maxCategories"
MAX_SEASON_COHORTS = "spark.pricewright.maxSeasonCohorts"
MAX_SEASON_ITERATIONS = "spark.pricewright.maxSeasonIterations"
LIMITS = {
    MAX_INDICATORS: 2_000,
    MAX_CATEGORIES: 500,
    # Enough for every (first week, last week) pair in 27 years.
    MAX_SEASON_COHORTS: 1_000_000,
    MAX_SEASON_ITERATIONS: 1_000_000,
}

# Session settings measured in bytes of stored input: the target size per task when repartitioning
# by SKU, and the maximum size at which a table with indicator columns is written as plain CSV.
BYTES_PER_TASK = "spark.pricewright.bytesPerTask"
PLAIN_CSV_BYTES = "spark.pricewright.plainCsvBytes"
SIZES = {BYTES_PER_TASK: 8 << 20, PLAIN_CSV_BYTES: 32 << 20}


def build_session(name: str) -> SparkSession:
    """Get or create a session with `RECOMMENDED_SETTINGS` on top of the cluster configuration."""
    return (
        SparkSession.builder.appName(name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def get_job_limit(spark: SparkSession, key: str) -> int:
    """Return a limit from the session config, falling back to `LIMITS` or `SIZES`."""
    return int(spark.conf.get(key, str((LIMITS | SIZES)[key])))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def spark_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
