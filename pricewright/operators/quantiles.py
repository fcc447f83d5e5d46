"""Approximate quantiles of frequency-weighted values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import literal_array

_POINTS_PER_SKETCH = 500
_SKETCH_ACCURACY = 1_000


def weighted_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return an observed value per group and `pct`, with a rank error of at most 0.2% of `total`.

    Spark's quantile sketch does not support weights, and replicating rows would reintroduce the
    skew that pre-aggregation removed. Instead, each positive integer weight is decomposed into
    powers of two, with one sketch per power. Evenly spaced points from these sketches, at most
    63 * 500 per group, then approximate the distribution.
    """
    powers = F.expr(f"explode(sequence(0, length(bin({weight_col})) - 1)) AS power")
    midpoints = ((i + 0.5) / _POINTS_PER_SKETCH for i in range(_POINTS_PER_SKETCH))
    probabilities = literal_array(midpoints, "double")
    sketches = (
        df.select(group_col, value_col, weight_col, powers)
        .where(f"bit_get({weight_col}, power) = 1")
        .groupBy(group_col, "power")
        .agg(
            F.percentile_approx(value_col, probabilities, _SKETCH_ACCURACY).alias(
                "points"
            ),
            F.expr("shiftleft(count(*), power)").alias("mass"),
        )
    )
    group_window = Window.partitionBy(group_col)
    points = sketches.select(
        group_col, "mass", F.explode("points").alias(value_col)
    ).withColumns(
        {
            "mass_so_far": F.sum("mass").over(group_window.orderBy(value_col)),
            "all_mass": F.sum("mass").over(group_window),
        }
    )
    return (
        points.withColumn("pct", F.explode(F.lit(list(percentiles))))
        .where("mass_so_far / all_mass >= pct / 100")
        .groupBy(group_col, "pct")
        .agg(
            F.expr(f"max(all_mass) DIV {_POINTS_PER_SKETCH} AS total"),
            F.min(value_col).alias(value_col),
        )
    )
