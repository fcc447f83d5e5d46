"""Partition sizing for stages where Spark's own estimate is inaccurate.

Adaptive query execution (AQE) sizes partitions by shuffle bytes. That gives too little parallelism
to compute-heavy stages with small inputs, such as parsing highly compressed text or expanding
narrow rows into features.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from pricewright.session import BYTES_PER_TASK, get_job_limit, spark_settings

# Spark estimates an unknown size as Long.MaxValue, scaled by row width.
_UNKNOWN_SIZE_THRESHOLD = 1 << 52
_BYTES_PER_NUMBER = 8


def scan_partition_count(scan_df: DataFrame) -> int:
    """Return the partition count of a table scan, with a minimum of one per core."""
    return max(
        scan_df.rdd.getNumPartitions(),
        scan_df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_for_parsing(df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Repartition evenly into `scan_partition_count` partitions before expensive parsing."""
    return df.repartition(scan_partition_count(scan_df))


def full_waves(spark: SparkSession, num_tasks: float) -> int:
    """Round a task count up to a multiple of the core count, so no core idles in the last wave."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(num_tasks / cores), 1)


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total source table size from plan statistics, ignoring unknown sizes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_THRESHOLD)


def partition_count_by_size(df: DataFrame) -> int:
    """Return a partition count that scales with input size, keeping partition size bounded."""
    spark = df.sparkSession
    return full_waves(
        spark, estimate_source_bytes(df) / get_job_limit(spark, BYTES_PER_TASK)
    )


def partition_count_by_rows(numeric_df: DataFrame) -> int:
    """Return a partition count for a numeric table from its uncompressed size. Triggers a count.

    Unlike `partition_count_by_size`, this ignores file sizes: sorted keys and small counters
    compress so well that file size is a poor estimate.
    """
    spark = numeric_df.sparkSession
    uncompressed_bytes = (
        numeric_df.count() * len(numeric_df.columns) * _BYTES_PER_NUMBER
    )
    return full_waves(spark, uncompressed_bytes / get_job_limit(spark, BYTES_PER_TASK))


def limit_shuffle_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily set the AQE advisory shuffle partition size to `bytesPerTask`.

    Spark's default suits wide rows. Narrow rows take ten times their shuffle size in memory.
    """
    target_bytes = get_job_limit(spark, BYTES_PER_TASK)
    return spark_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes}
    )


def repartition_by_sku(df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Hash-partition by SKU, using the larger of `partition_count_by_size` and `min_partitions`."""
    return df.repartition(max(partition_count_by_size(df), min_partitions), "sku")


def reuse_shuffles(df: DataFrame) -> DataFrame:
    """Rebuild a DataFrame from its RDD so that queries over it share the shuffle output.

    MLlib plans its input twice, and AQE would rerun the shuffles for each plan. An RDD retains the
    shuffle files without the memory cost of caching. Rows and partitions are unchanged, and the
    data never leaves the JVM.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
