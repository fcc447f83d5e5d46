"""Union, skew-aware join and as-of join helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import all_not_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, join_keys: list[str], how: str = "left"
) -> DataFrame:
    """Join unaggregated facts with potentially skewed keys to a computed lookup table.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. A lookup just aggregated by the join key needs no further shuffle, which would disable
    that optimization. Wrapping the key in a no-op expression forces Spark to reshuffle the lookup,
    unless it is small enough to broadcast.
    """
    return facts.join(
        lookup.withColumn(join_keys[0], F.greatest(join_keys[0], join_keys[0])),
        join_keys,
        how,
    )


def as_of_join(
    left: DataFrame,
    history: DataFrame,
    join_keys: list[str],
    *,
    time: str = "dates",
    inclusive: bool
) -> DataFrame:
    """Join each `left` row to the latest earlier `history` row with the same key.

    `inclusive` also allows exact time matches. Both sides must already have one row per key and
    time, so that window partition size is bounded by the time range rather than by data volume.
    Uses a union and a single sort to avoid generating row pairs. Unmatched rows get nulls.
    """
    value_cols = [name for name in history.columns if name not in (*join_keys, time)]
    right = history.where(all_not_null(*join_keys, time)).select(
        *join_keys, time, F.struct(value_cols).alias("_known")
    )
    is_left = F.isnull("_known")
    window = Window.partitionBy(join_keys).orderBy(
        time, is_left if inclusive else F.desc(is_left)
    )
    return (
        left.unionByName(right, allowMissingColumns=True)
        .withColumn("_latest", F.last("_known", ignorenulls=True).over(window))
        .where(is_left)
        .select(*left.columns, "_latest.*")
    )
