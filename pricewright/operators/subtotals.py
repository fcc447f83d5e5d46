"""Aggregate at multiple grains in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import sum_or_zero
from pricewright.sources.literals import create_small_dataframe


def with_subtotals(
    df: DataFrame, grains: Mapping[str, Sequence[str]], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by each named grouping set and add a grand total, labeling each row in `grain`.

    The label distinguishes a subtotal from a group with a null key. The `total` row is always
    present, with zeros for empty input, where grouping sets alone would return no rows.
    """
    grains = {**grains, "total": []}
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))
    names_by_id = [""] * 2 ** len(keys)
    for name, grain in grains.items():
        grouping_id = sum(
            2**bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )
        names_by_id[grouping_id] = name
    grain_name = F.get(F.lit(names_by_id), F.grouping_id().cast("int")).alias("grain")
    return (
        df.groupingSets(list(grains.values()), *keys)
        .agg(grain_name, *(measure.alias(name) for name, measure in measures.items()))
        .unionByName(
            create_small_dataframe(df.sparkSession, [["total"]], "grain string"),
            allowMissingColumns=True,
        )
        .groupBy("grain", *keys)
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
    )
