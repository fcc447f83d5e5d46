"""Exploratory profiles and previews of the tables."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.operators.daily import daily_demand, drop_null_keys, with_lags
from pricewright.operators.features import load_or_build_train_set
from pricewright.operators.joins import union_all
from pricewright.operators.ordering import first_rows, last_rows
from pricewright.operators.profiling import (
    approximate_profile,
    exact_profile,
    numeric_profile,
)
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.schemas import DAY_KEY, FEATURE_INPUTS

_PURCHASE_COLUMNS = ["dates", "sku", "user_id", "price"]


def profile_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows, missing values and exact distinct values of every input column."""
    return _profile_tables(Inputs(spark, source), FEATURE_INPUTS, exact_profile)


def approx_column_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each input column's cardinality to within about 1%, without shuffling its values."""
    tables = (*FEATURE_INPUTS, "price_requests")
    return _profile_tables(Inputs(spark, source), tables, approximate_profile)


def column_cardinality(
    spark: SparkSession, source: Source, *, table: str = "sku_catalog"
) -> DataFrame:
    """Count the distinct values in each column of one table."""
    return exact_profile(Inputs(spark, source)[table]).select(
        "column_name", "distinct_count"
    )


def profile_train_set(spark: SparkSession, source: Source) -> DataFrame:
    """Report the missing values, range and mean of the label and of every feature."""
    train_set = load_or_build_train_set(Inputs(spark, source))
    return numeric_profile(train_set.with_rows(train_set.rows.drop("sku")))


def daily_distinct_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct sale prices per SKU and day to show the variation that a daily mean hides."""
    return (
        drop_null_keys(Inputs(spark, source)["purchases"])
        .select(*DAY_KEY, "price")
        .distinct()
        .groupBy(DAY_KEY)
        .agg(
            F.count("price").alias("diff_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def sku_demand_history(
    spark: SparkSession, source: Source, *, sku: int | None = None
) -> DataFrame:
    """Return one SKU's daily demand and its first lag, defaulting to the best-selling SKU."""
    purchases = drop_null_keys(Inputs(spark, source)["purchases"])
    if sku is None:
        best_seller = (
            purchases.groupBy("sku").count().orderBy(F.desc("count"), "sku").first()
        )
        sku = best_seller.sku if best_seller else None
    history = daily_demand(purchases.where(F.col("sku") == F.lit(sku))).drop("price")
    return with_lags(history, ["num_purchases"], depth=1)


def head_rows(
    spark: SparkSession, source: Source, *, table: str = "purchases", count: int = 5
) -> DataFrame:
    """Return a table's first rows, ordered by all its columns."""
    df = Inputs(spark, source)[table]
    return first_rows(df, df.columns, count)


def tail_rows(
    spark: SparkSession, source: Source, *, table: str = "purchases", count: int = 5
) -> DataFrame:
    """Return a table's last rows, ordered by all its columns."""
    df = Inputs(spark, source)[table]
    return last_rows(df, df.columns, count)


def purchases_head_tail(
    spark: SparkSession, source: Source, *, count: int = 5
) -> DataFrame:
    """Return the first and last purchases in load order."""
    purchases = Inputs(spark, source)["purchases"]
    sort_columns = ["loaded_at", *_PURCHASE_COLUMNS]
    head = first_rows(purchases, sort_columns, count).withColumn("side", F.lit("head"))
    tail = last_rows(purchases, sort_columns, count).withColumn("side", F.lit("tail"))
    row_number = F.row_number().over(
        Window.partitionBy("side").orderBy(*map(F.asc_nulls_last, sort_columns))
    )
    return head.unionByName(tail).select(
        "side", row_number.alias("slot"), *_PURCHASE_COLUMNS
    )


def _profile_tables(
    inputs: Inputs, tables: Iterable[str], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    profiles = (
        profile_fn(inputs[table]).select(F.lit(table).alias("table_name"), "*")
        for table in tables
    )
    return union_all(profiles)
