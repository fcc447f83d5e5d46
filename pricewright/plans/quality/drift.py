"""Detect drift between the demand model's inputs and its training data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import quoted, sum_or_zero
from pricewright.functions.dates import Month, month_start
from pricewright.models.demand import HOLDOUT_MONTH
from pricewright.operators.features import load_or_build_train_set
from pricewright.operators.joins import lookup_join
from pricewright.operators.one_hot import EncodedTable
from pricewright.operators.order_statistics import values_at_ranks
from pricewright.operators.profiling import numeric_columns
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.literals import create_small_dataframe
from pricewright.sources.outputs import materialize

# Bins 0 to 9 are the decile bins, and the last bin holds nulls.
_NULL_BIN = 10
_BINS = [f"bin{index}" for index in range(_NULL_BIN + 1)]
_EDGE_TOLERANCE = 1e-6


def demand_feature_drift(
    spark: SparkSession, source: Source, *, holdout: Month = HOLDOUT_MONTH
) -> DataFrame:
    """Measure the monthly drift of the label and each feature against the training baseline.

    `psi` is the population stability index over the exact deciles of the rows outside the holdout
    month, with a separate bin for nulls and additive smoothing of 0.5 per bin. A value above 0.25
    is commonly treated as a signal to retrain.
    """
    counts = materialize(_value_counts(load_or_build_train_set(Inputs(spark, source))))
    is_baseline = F.col("month_start") != holdout.first_day
    decile_ranks = F.expr(
        "transform(sequence(1, 9), tenths -> (tenths * total + 9) DIV 10)"
    )
    bin_edges = values_at_ranks(
        counts.where(is_baseline).dropna(), ["column_name"], decile_ranks
    )

    edges_below = F.filter(
        "values", lambda edge: F.col("value") - edge > _EDGE_TOLERANCE
    )
    bin_index = F.nvl2(
        "value", F.coalesce(F.array_size(edges_below), F.lit(0)), F.lit(_NULL_BIN)
    )
    bin_counts = (
        sum_or_zero("count", F.col("bin") == n).alias(name)
        for n, name in enumerate(_BINS)
    )
    monthly_histograms = (
        lookup_join(counts, materialize(bin_edges), ["column_name"])
        .withColumn("bin", bin_index)
        .groupBy("column_name", "month_start")
        .agg(F.sum("count").alias("row_count"), *bin_counts)
    )

    def sum_baseline(name: str) -> Column:
        return F.sum(F.when(is_baseline, F.col(name)).otherwise(0)).over(
            Window.partitionBy("column_name")
        )

    def compute_psi_term(bin_name: str) -> Column:
        actual = (F.col(bin_name) + 0.5) / (F.col("row_count") + len(_BINS) / 2)
        expected = (sum_baseline(bin_name) + 0.5) / (
            sum_baseline("row_count") + len(_BINS) / 2
        )
        return (actual - expected) * F.log(actual / expected)

    return monthly_histograms.select(
        "column_name",
        "month_start",
        "row_count",
        F.col(_BINS[_NULL_BIN]).alias("null_count"),
        sum(map(compute_psi_term, _BINS)).alias("psi"),
    )


def _value_counts(train_set: EncodedTable) -> DataFrame:
    """Count each column's values by month, deriving one-hot indicators from category levels."""
    numeric_names = [name for name in numeric_columns(train_set) if name != "sku"]
    stored_names = [*numeric_names, *train_set.vocabulary.values]
    column_specs = [
        (position, name, None) for position, name in enumerate(numeric_names)
    ]
    for name, column, level in train_set.vocabulary.indicators:
        column_specs.append((stored_names.index(column), name, level))
    column_lookup = create_small_dataframe(
        train_set.rows.sparkSession, column_specs, "place int, name string, level int"
    )
    exploded = F.posexplode(
        F.array(*(F.col(quoted(name)).cast("double") for name in stored_names))
    )
    value_sql = "IF(level IS NULL, value, double(value = level)) AS value"
    return (
        train_set.rows.select(
            month_start().alias("month_start"), *map(quoted, stored_names)
        )
        .select("month_start", exploded.alias("place", "value"))
        .groupBy("month_start", "place", "value")
        .count()
        .join(column_lookup, "place")
        .selectExpr("name AS column_name", "month_start", value_sql, "count")
    )
