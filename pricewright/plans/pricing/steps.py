"""Individual pricing steps for tracing how a request was priced. No step writes output."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.dates import format_date
from pricewright.functions.strategies import Strategy
from pricewright.operators.pricing import (
    PriceModel,
    filter_valid_requests,
    select_submission_columns,
    rival_stats,
)
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.schemas import WEEK_KEY

_REQUEST_COLUMNS = ("dates", "sku", "user_id")


def parse_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid requests with `dates` parsed as a date."""
    return filter_valid_requests(Inputs(spark, source)["price_requests"]).select(
        *_REQUEST_COLUMNS
    )


def format_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid requests with `dates` formatted for submission."""
    return parse_dates(spark, source).withColumn("dates", format_date("dates"))


def competitor_mean(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean competitor price per quote row, or null if any of the three is missing."""
    return _select_rival_stat(spark, source, "mean_canc_price")


def competitor_min(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum non-null competitor price per quote row."""
    return _select_rival_stat(spark, source, "min_canc_price")


def competitor_max(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum non-null competitor price per quote row."""
    return _select_rival_stat(spark, source, "max_canc_price")


def last_price_per_sku(spark: SparkSession, source: Source) -> DataFrame:
    """Return each SKU's fallback price: its latest non-null daily mean price."""
    return PriceModel.of(Inputs(spark, source)).last_price


def join_request_competitors(spark: SparkSession, source: Source) -> DataFrame:
    """Join requests to the competitor statistics for their week."""
    return PriceModel.of(Inputs(spark, source)).with_rival_stats(
        parse_dates(spark, source)
    )


def join_request_last_price(spark: SparkSession, source: Source) -> DataFrame:
    """Join requests to the fallback price for their SKU."""
    return PriceModel.of(Inputs(spark, source)).with_last_price(
        parse_dates(spark, source)
    )


def price_min_related(spark: SparkSession, source: Source) -> DataFrame:
    """Price each request below the minimum competitor price, without the fallback."""
    return _price_from_rivals(spark, source, Strategy("min_related"))


def price_max_related(spark: SparkSession, source: Source) -> DataFrame:
    """Price each request below the maximum competitor price, without the fallback."""
    return _price_from_rivals(spark, source, Strategy("max_related"))


def price_mean(spark: SparkSession, source: Source) -> DataFrame:
    """Price each request at the mean competitor price, without the fallback."""
    return _price_from_rivals(spark, source, Strategy("mean"))


def price_fallback(spark: SparkSession, source: Source) -> DataFrame:
    """Price each request with the default strategy and fallback, and include the price source."""
    priced = PriceModel.of(Inputs(spark, source)).price(parse_dates(spark, source))
    return priced.select(*_REQUEST_COLUMNS, "price", "price_source")


def submission_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Select the four submission columns from the priced requests."""
    return select_submission_columns(price_fallback(spark, source))


def _select_rival_stat(
    spark: SparkSession, source: Source, stat_column: str
) -> DataFrame:
    return rival_stats(Inputs(spark, source)["competitor_prices"]).select(
        *WEEK_KEY, stat_column
    )


def _price_from_rivals(
    spark: SparkSession, source: Source, strategy: Strategy
) -> DataFrame:
    return join_request_competitors(spark, source).select(
        *_REQUEST_COLUMNS, strategy.price().alias("price")
    )
