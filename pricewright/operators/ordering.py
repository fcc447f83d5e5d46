"""Global top-N, ranking and row numbering without shuffling all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import literal_array
from pricewright.operators.joins import lookup_join
from pricewright.sources.literals import create_small_dataframe


def first_rows(df: DataFrame, sort_cols: list[str], n: int) -> DataFrame:
    """Return the first `n` rows in ascending order, nulls last. Each task keeps only `n` rows."""
    return df.orderBy(*map(F.asc_nulls_last, sort_cols)).limit(n)


def last_rows(df: DataFrame, sort_cols: list[str], n: int) -> DataFrame:
    """Return the last `n` rows, in the same ascending order as `first_rows`."""
    tail_df = df.orderBy(*map(F.desc_nulls_first, sort_cols)).limit(n)
    return tail_df.orderBy(*map(F.asc_nulls_last, sort_cols))


def with_descending_rank(
    df: DataFrame, value_col: str, output_col: str, ranges: int = 64
) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a higher value, or null for nulls.

    Distinct values are range-partitioned by quantile. Each range is ranked independently and offset
    by the row count of the higher ranges. `df` is read several times, so materialize it first.
    """
    counts = df.where(F.isnotnull(value_col)).groupBy(value_col).count()
    probabilities = [i / ranges for i in range(1, ranges)]
    boundaries = literal_array(
        set(counts.approxQuantile(value_col, probabilities, 0.1 / ranges)), "double"
    )
    boundaries_above = F.filter(
        boundaries, lambda boundary: boundary > F.col(value_col)
    )
    counts = counts.withColumn("range", F.size(boundaries_above))

    range_counts = dict(counts.groupBy("range").sum("count").collect())
    start_ranks = accumulate(
        (range_counts.get(index, 0) for index in range(ranges)), initial=1
    )
    start_rank = F.get(literal_array(start_ranks, "bigint"), "range")
    running_count = F.sum("count").over(
        Window.partitionBy("range").orderBy(F.desc(value_col))
    )
    ranks = counts.select(
        value_col, (start_rank + running_count - F.col("count")).alias(output_col)
    )
    return lookup_join(df, ranks, [value_col])


def with_row_number_across_files(
    stored_df: DataFrame, sort_cols: list[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number to a sorted export, by file name and then `sort_cols`."""
    df = stored_df.withColumn("_file", F.col("_metadata.file_name"))
    rows_per_file = dict(sorted(df.groupBy("_file").count().collect()))
    file_offsets = zip(rows_per_file, accumulate(rows_per_file.values(), initial=0))
    offsets_df = create_small_dataframe(
        stored_df.sparkSession, file_offsets, "_file string, _before bigint"
    )
    file_row_number = F.row_number().over(
        Window.partitionBy("_file").orderBy(sort_cols)
    )
    numbered_df = df.withColumn(output_col, file_row_number).join(offsets_df, "_file")
    return numbered_df.select(
        (F.col("_before") + F.col(output_col)).alias(output_col), *stored_df.columns
    )
