"""Column profiles, each computed in a single pass over the table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pricewright.functions.columns import literal_array, quoted
from pricewright.operators.one_hot import EncodedTable
from pricewright.sources.literals import create_small_dataframe

# 2^14 HyperLogLog registers: a standard error of 0.8% in 16 KB.
_SKETCH_BITS = 14


def exact_profile(rows: DataFrame) -> DataFrame:
    """Return the row count, null count and exact distinct count of each column."""

    def build_metrics_sql(column: str, _data_type: str) -> str:
        return (
            f"count(*) AS row_count, count(*) - count({column}) AS null_count,"
            f" count(DISTINCT {column}) AS distinct_count"
        )

    return _profile_columns(rows, build_metrics_sql)


def approximate_profile(rows: DataFrame) -> DataFrame:
    """Return each column's non-null and approximate distinct counts. Only sketches are shuffled."""

    def build_metrics_sql(column: str, data_type: str) -> str:
        # Hash the values because HLL sketches ignore empty strings and support few types. Adding
        # zero normalizes -0.0 to 0.0.
        hashed = (
            f"xxhash64({column} + 0)"
            if data_type == "double"
            else f"xxhash64({column})"
        )
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, {hashed}), {_SKETCH_BITS})"
        return f"count({column}) AS filled_count, hll_sketch_estimate({sketch}) AS approx_distinct"

    return _profile_columns(rows, build_metrics_sql)


def _profile_columns(
    rows: DataFrame, build_metrics_sql: Callable[[str, str], str]
) -> DataFrame:
    profiles_sql = ", ".join(
        f"struct({build_metrics_sql(quoted(name), dtype)})"
        for name, dtype in rows.dtypes
    )
    column_name = F.get(literal_array(rows.columns, "string"), "place").alias(
        "column_name"
    )
    return (
        rows.selectExpr(f"array({profiles_sql}) AS profiles")
        .selectExpr("posexplode(profiles) AS (place, profile)")
        .select(column_name, "profile.*")
    )


def numeric_columns(table: EncodedTable) -> list[str]:
    """Return the names of the numeric columns, excluding encoded categorical columns."""
    return [
        field.name
        for field in table.rows.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in table.vocabulary.values
    ]


def numeric_profile(table: EncodedTable) -> DataFrame:
    """Return the non-null and null counts, min, max and mean of each numeric column and indicator.

    Indicator statistics are derived from level frequencies, without expanding the 0/1 columns. The
    aggregation yields one row per column or level, and the profile is assembled on the driver.
    """
    numeric_cols = numeric_columns(table)
    encoded_cols = list(table.vocabulary.values)
    casts_sql = ", ".join(
        f"CAST({quoted(name)} AS double)" for name in numeric_cols + encoded_cols
    )
    stats_df = (
        table.rows.selectExpr(f"posexplode(array({casts_sql})) AS (place, value)")
        .groupBy(
            "place",
            F.expr(f"IF(place >= {len(numeric_cols)}, int(value), NULL) AS level"),
        )
        .agg(
            F.count("*"),
            F.count("value"),
            F.min("value"),
            F.max("value"),
            F.avg("value"),
        )
    )
    stats_by_key = {(row.place, row.level): row[2:] for row in stats_df.collect()}
    row_count = sum(
        summary[0] for (col_index, _), summary in stats_by_key.items() if col_index == 0
    )

    profile = []
    for col_index, name in enumerate(numeric_cols):
        _, non_null_count, *stats = stats_by_key.get(
            (col_index, None), (0, 0, None, None, None)
        )
        profile.append((name, non_null_count, row_count - non_null_count, *stats))
    for col_index, column in enumerate(encoded_cols, start=len(numeric_cols)):
        level_counts = {
            level: summary[1]
            for (index, level), summary in stats_by_key.items()
            if index == col_index
        }
        non_null_count = sum(level_counts.values())
        for indicator in table.vocabulary.indicators_of(column):
            stats = _indicator_range_and_mean(
                level_counts.get(indicator.level, 0), non_null_count
            )
            profile.append(
                (indicator.name, non_null_count, row_count - non_null_count, *stats)
            )
    return create_small_dataframe(
        table.rows.sparkSession,
        profile,
        "column_name string, filled_count bigint, null_count bigint,"
        " min_value double, max_value double, mean_value double",
    )


def _indicator_range_and_mean(
    ones: int, non_null_count: int
) -> tuple[float | None, ...]:
    return (
        (float(ones == non_null_count), float(ones > 0), ones / non_null_count)
        if non_null_count
        else (None,) * 3
    )
