"""Aggregate purchases to SKU-day grain: one row per SKU and date.

Nearly every job starts here. Partial aggregation runs before the shuffle, and the result has at
most one row per SKU and day regardless of sales volume, so windows and joins by SKU are not skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricewright.functions.columns import all_not_null
from pricewright.functions.dates import calendar_fields
from pricewright.partitioning import (
    partition_count_by_size,
    repartition_by_sku,
    partition_count_by_rows,
)
from pricewright.sources.schemas import DAY_KEY

LAG_DEPTH = 7
LAGGED_COLUMNS = ("price", "num_purchases")


def sku_date_window() -> WindowSpec:
    return Window.partitionBy("sku").orderBy("dates")


def drop_null_keys(purchases: DataFrame) -> DataFrame:
    """Drop rows with a null SKU or date."""
    return purchases.where(all_not_null(*DAY_KEY))


def daily_demand(purchases: DataFrame) -> DataFrame:
    """Compute `num_purchases` (rows with a non-null `user_id`) and mean `price` per SKU-day."""
    return (
        drop_null_keys(purchases)
        .groupBy(DAY_KEY)
        .agg(F.count("user_id").alias("num_purchases"), F.avg("price").alias("price"))
    )


def daily_totals(purchases: DataFrame) -> DataFrame:
    """Compute `daily_demand` as partial sums and counts for `aggregate_daily_totals` to merge.

    Each task holds all its groups in memory, so large inputs are first spread over more partitions.
    Their key is salted with the input partition ID to avoid skew from best sellers, which yields
    one row per SKU-day and input partition.
    """
    df = drop_null_keys(purchases)
    key = DAY_KEY
    num_partitions = partition_count_by_size(purchases)
    if num_partitions > purchases.sparkSession.sparkContext.defaultParallelism:
        key = [*DAY_KEY, "_split"]
        salted = df.select(
            *DAY_KEY, "user_id", "price", F.spark_partition_id().alias("_split")
        )
        df = salted.repartition(num_partitions, *key)
    return (
        df.groupBy(key)
        .agg(
            F.count("user_id").alias("num_purchases"),
            F.sum("price").alias("price_sum"),
            F.count("price").alias("priced_rows"),
        )
        .drop("_split")
    )


def add_totals(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Merge two tables of daily totals by summing each counter per SKU-day."""
    return aggregate_daily_totals(
        stored.unionByName(arriving), partition_count_by_rows(stored)
    )


def aggregate_daily_totals(totals: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Sum partial totals into one row per SKU-day.

    Keys rarely repeat, so map-side aggregation would hold whole partitions in memory for no gain.
    The rows are repartitioned by SKU first, and later per-SKU steps can reuse that partitioning.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in totals.columns if name not in DAY_KEY
    ]
    return repartition_by_sku(totals, min_partitions).groupBy(DAY_KEY).agg(*sum_exprs)


def mean_price() -> Column:
    """Return the mean price expression for a `daily_totals` row."""
    return F.try_divide("price_sum", "priced_rows")


def demand_from_totals(totals: DataFrame) -> DataFrame:
    return totals.withColumn("price", mean_price()).drop("price_sum", "priced_rows")


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add year, month, day of month and ISO week of `dates`."""
    return rows.withColumns(calendar_fields())


def lag_name(column: str, offset: int) -> str:
    return f"{column}_lag{offset}"


def lag_specs(
    columns: Sequence[str] = LAGGED_COLUMNS, depth: int = LAG_DEPTH
) -> dict[str, tuple[str, int]]:
    """Map each lag feature name to its source column and offset, in feature order."""
    return {
        lag_name(column, offset): (column, offset)
        for offset in range(1, depth + 1)
        for column in columns
    }


def with_lags(
    daily: DataFrame, columns: Sequence[str] = LAGGED_COLUMNS, depth: int = LAG_DEPTH
) -> DataFrame:
    """Add lag features from each SKU's previous sales days. Dates without a row are skipped."""
    lag_exprs = (
        f"lag({column}, {offset}) OVER (PARTITION BY sku ORDER BY dates) AS {name}"
        for name, (column, offset) in lag_specs(columns, depth).items()
    )
    return daily.selectExpr("*", *lag_exprs)


def with_as_of_lags(target_days: DataFrame, daily: DataFrame) -> DataFrame:
    """Add point-in-time lag features to arbitrary SKU-days, using only strictly earlier sales.

    `target_days` should have at most a few rows per SKU-day. The as-of join unions both tables to
    share one shuffle: each sales day builds a struct of its own and preceding values, which is
    forward-filled to the target days. The structs are expensive, so sales days outside every
    target day's lag window are filtered out first.
    """
    sales = daily.select(*DAY_KEY, F.struct(*LAGGED_COLUMNS).alias("_sale"))
    is_sale = F.isnotnull("_sale")
    sales_first_window = "PARTITION BY sku ORDER BY _sale IS NULL, dates"
    as_of_window = Window.partitionBy("sku").orderBy("dates", is_sale)
    in_lag_range = F.max(~is_sale).over(
        as_of_window.rowsBetween(Window.currentRow, LAG_DEPTH)
    )
    lags_sql = ", ".join(
        f"lag(_sale.{column}, {offset - 1}) OVER ({sales_first_window}) AS {name}"
        for name, (column, offset) in lag_specs().items()
    )
    return (
        target_days.unionByName(sales, allowMissingColumns=True)
        .withColumn("_needed", in_lag_range)
        .where("_needed")
        .withColumn("_recent", F.when(is_sale, F.expr(f"struct({lags_sql})")))
        .withColumn("_recent", F.last("_recent", ignorenulls=True).over(as_of_window))
        .where(~is_sale)
        .select(*target_days.columns, "_recent.*")
    )


def last_price() -> Column:
    """Return an aggregate for the latest non-null daily mean price, or null if there is none."""
    return F.max_by("price", F.when(F.isnotnull("price"), F.col("dates")))


def last_prices(daily: DataFrame) -> DataFrame:
    """Return each SKU's `last_train_price`, the fallback when no competitor price is usable."""
    return daily.groupBy("sku").agg(last_price().alias("last_train_price"))


def fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Fill date gaps between each SKU's first and last sale with zero demand and a null price."""
    day_before_next = F.date_sub(F.lead("dates").over(sku_date_window()), 1)
    is_sales_day = F.col("offset") == 0
    return (
        daily.withColumn("until", F.coalesce(day_before_next, "dates"))
        .select("*", F.posexplode(F.sequence("dates", "until")).alias("offset", "day"))
        .select(
            F.col("day").alias("dates"),
            "sku",
            F.when(is_sales_day, F.col("num_purchases"))
            .otherwise(0)
            .alias("num_purchases"),
            F.when(is_sales_day, F.col("price")).alias("price"),
        )
    )
