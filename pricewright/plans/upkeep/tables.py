"""Incrementally update the stored competitor prices and training set."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.rivals import competitor_price_stats
from pricewright.operators.features import Dimensions, prepared_catalog
from pricewright.operators.increments import (
    refresh_features,
    load_stored_vocabulary,
    split_by_time,
    upsert_quotes,
)
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.store import Store


def upsert_competitor_prices(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    increments: int = 2,
) -> DataFrame:
    """Upsert competitor price quotes and corrections, keeping one current row per SKU and week.

    The latest load replaces the entire row. Updates to the `rival_prices` store are idempotent and
    order-independent. Rows with a null key go to its `quarantined_quotes` table.
    """
    store = Store(spark, f"{resolve_output_folder(spark, output_dir)}/rival_prices")
    for quotes in split_by_time(
        Inputs(spark, source)["competitor_prices"], "loaded_at", increments
    ):
        with store.increment() as increment:
            upsert_quotes(increment, quotes)
    return (
        store.read("current_quotes")
        .drop("loaded_at")
        .withColumns(competitor_price_stats())
    )


def refresh_train_set(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    first_build_before: datetime = datetime(2019, 11, 1, tzinfo=UTC),
) -> DataFrame:
    """Refresh the training set with new and late-arriving purchases, recomputing affected lags.

    If the `refreshed_train_set` store is empty, it is initialized from purchases loaded before
    `first_build_before`. The refreshed table matches a full rebuild. Returns the SKU-days
    recomputed by the latest refresh.
    """
    inputs = Inputs(spark, source)
    store = Store(
        spark, f"{resolve_output_folder(spark, output_dir)}/refreshed_train_set"
    )
    dimensions = Dimensions.of(
        inputs, prepared_catalog(inputs, load_stored_vocabulary(store))
    )
    purchases = inputs["purchases"]
    if "train_set" not in store:
        refresh_features(
            store, purchases.where(F.col("loaded_at") < first_build_before), dimensions
        )
    refresh_features(store, purchases, dimensions)
    return store.read("refreshed_days")
