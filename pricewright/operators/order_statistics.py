"""Exact order statistics for groups that are too large to sort in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.operators.joins import lookup_join

_BUCKETS_PER_LOG_UNIT = 1000


def values_at_ranks(
    value_counts: DataFrame, group_cols: list[str], ranks: Column
) -> DataFrame:
    """Return each non-null group's `total` count and its ascending `values` at the given ranks.

    `value_counts` holds the `count` of each non-null `value` and is read twice. `ranks` is an
    array of 1-based ranks computed from `total`. Values are counted in narrow logarithmic buckets,
    and only the buckets that contain a requested rank are sorted.
    """
    bucket = F.floor(
        F.signum("value") * F.log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = value_counts.withColumn("band", bucket)
    group_window = Window.partitionBy(group_cols)
    target_buckets = (
        bucketed.groupBy(*group_cols, "band")
        .agg(F.sum("count").alias("size"))
        .withColumn("total", F.sum("size").over(group_window))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("band")) - F.col("size")
        )
        .select("*", F.posexplode(ranks).alias("rank_no", "rank"))
        .where("rank BETWEEN before + 1 AND before + size")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "rank_no").orderBy("value")
    )
    return (
        lookup_join(bucketed, target_buckets, ["band", *group_cols], "inner")
        .withColumn("reached", F.col("before") + running_count)
        .where("reached >= rank")
        .groupBy(*group_cols, "rank_no", "total")
        .agg(F.min("value").alias("value"))
        .groupBy(*group_cols, "total")
        .agg(F.sort_array(F.collect_list("value")).alias("values"))
    )
