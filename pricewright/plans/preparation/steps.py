"""Standalone steps of the train set pipeline, for debugging unexpected feature values."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.rivals import (
    competitor_price_diffs,
    competitor_price_ratios,
    competitor_price_stats,
)
from pricewright.operators import catalog, features
from pricewright.operators.daily import daily_demand, with_calendar, with_lags
from pricewright.operators.one_hot import Vocabulary
from pricewright.partitioning import repartition_by_sku
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.schemas import DAY_KEY


def rename_sku_key(spark: SparkSession, source: Source) -> DataFrame:
    """Rename the catalog's SKU column to match the join key of the other tables."""
    return catalog.with_sku_key(Inputs(spark, source)["sku_catalog"])


def drop_unused_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Drop the catalog's subcategory codes, which are not used as features."""
    return catalog.without_unused_codes(Inputs(spark, source)["sku_catalog"])


def sku_lifespan_days(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the days from each product's creation to its expiration."""
    products = rename_sku_key(spark, source).select(
        "sku", "creation_date", "expiration_date"
    )
    return products.withColumns(catalog.lifespan_days())


def one_hot_encode(
    spark: SparkSession,
    source: Source,
    *,
    column: str = "fincode",
    prefix: str | None = None
) -> DataFrame:
    """Replace a catalog column with a 0/1 column per value, named `prefix_value`."""
    products = Inputs(spark, source)["sku_catalog"]
    encoded = Vocabulary.fit(products, [column]).encode(products)
    return encoded.wide(None if prefix is None else {column: prefix})


def static_sku_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the prepared catalog without saving it."""
    return features.prepared_catalog(Inputs(spark, source)).listed()


def daily_demand_and_price(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the purchase count and mean price per SKU-day."""
    return daily_demand(Inputs(spark, source)["purchases"])


def daily_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Count the purchases with a known buyer per SKU-day."""
    return daily_demand_and_price(spark, source).drop("price")


def daily_mean_price(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean price per SKU-day."""
    return daily_demand_and_price(spark, source).drop("num_purchases")


def daily_prices_by_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily mean prices sorted by date and SKU."""
    return daily_mean_price(spark, source).orderBy(DAY_KEY)


def calendar_features(spark: SparkSession, source: Source) -> DataFrame:
    """Add the year, month, day of month and ISO week to each SKU-day."""
    return with_calendar(daily_demand_and_price(spark, source))


def week_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each SKU-day's join keys for the weekly tables: calendar year and ISO week."""
    return calendar_features(spark, source).select(*DAY_KEY, "year_num", "week_num")


def price_lags(spark: SparkSession, source: Source) -> DataFrame:
    """Add mean price lags for each SKU's previous seven days with sales."""
    return with_lags(daily_mean_price(spark, source), ["price"])


def demand_lags(spark: SparkSession, source: Source) -> DataFrame:
    """Add purchase count lags for each SKU's previous seven days with sales."""
    return with_lags(daily_purchases(spark, source), ["num_purchases"])


def join_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Join daily sales to the prepared catalog."""
    prepared = features.prepared_catalog(Inputs(spark, source))
    joined = features.join_dimension(
        _daily_sales_with_calendar(spark, source), prepared.rows, "sku_catalog"
    )
    return prepared.with_rows(joined).listed()


def join_competitors(spark: SparkSession, source: Source) -> DataFrame:
    """Join daily sales to weekly competitor prices."""
    return _join_daily_sales_to_dimension(spark, source, "competitor_prices")


def join_promos(spark: SparkSession, source: Source) -> DataFrame:
    """Join daily sales to weekly discounts."""
    return _join_daily_sales_to_dimension(spark, source, "promo_weeks")


def join_sales_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Join daily sales to monthly sales targets."""
    return _join_daily_sales_to_dimension(spark, source, "sales_plan")


def join_wholesale(spark: SparkSession, source: Source) -> DataFrame:
    """Join daily sales to wholesale costs by week and month."""
    return _join_daily_sales_to_dimension(spark, source, "wholesale_costs")


def sku_age_days(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the days from a product's creation to each sale date."""
    daily_sales = join_catalog(spark, source).select(*DAY_KEY, "creation_date")
    return daily_sales.withColumns(features.age_days())


def sku_days_to_expiry(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the days from each sale date to the product's expiration; negative once expired."""
    daily_sales = join_catalog(spark, source).select(*DAY_KEY, "expiration_date")
    return daily_sales.withColumns(features.days_to_expiry())


def price_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Subtract the min, max and mean competitor price from each SKU-day's price."""
    return _daily_prices_with_rival_stats(spark, source).withColumns(
        competitor_price_diffs()
    )


def price_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Divide each SKU-day's price by the min, max and mean competitor price."""
    return _daily_prices_with_rival_stats(spark, source).withColumns(
        competitor_price_ratios()
    )


def promo_price(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each SKU-day's discount amount from its price and the weekly discount."""
    daily_sales = join_promos(spark, source).select(*DAY_KEY, "price", "discount")
    return daily_sales.withColumns(features.promo_amount())


def train_set(spark: SparkSession, source: Source) -> DataFrame:
    """Return the complete train set without saving it."""
    return features.load_or_build_train_set(Inputs(spark, source)).listed()


def _daily_sales_with_calendar(spark: SparkSession, source: Source) -> DataFrame:
    return with_calendar(repartition_by_sku(daily_demand_and_price(spark, source)))


def _join_daily_sales_to_dimension(
    spark: SparkSession, source: Source, dimension: str
) -> DataFrame:
    return features.join_dimension(
        _daily_sales_with_calendar(spark, source),
        Inputs(spark, source)[dimension],
        dimension,
    )


def _daily_prices_with_rival_stats(spark: SparkSession, source: Source) -> DataFrame:
    price_stats = competitor_price_stats()
    daily_sales = join_competitors(spark, source).withColumns(price_stats)
    return daily_sales.select(*DAY_KEY, "price", *price_stats)
