"""Dimension lookups deduplicated to one row per key.

The sources contain duplicate keys, sometimes with conflicting values. Reports join these lookups
rather than the raw tables, so that join fan-out never double-counts a sale.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pricewright.functions.columns import positive, all_not_null, quoted
from pricewright.functions.rivals import (
    COMPETITOR_PRICE_COLUMNS,
    max_competitor_price,
    min_competitor_price,
)
from pricewright.sources.schemas import COST_KEY, MONTH_KEY, WEEK_KEY


def group_by_non_null_key(rows: DataFrame, key_cols: list[str]) -> GroupedData:
    """Group by `key_cols`, dropping rows with a null key since they can never match in a join."""
    return rows.where(all_not_null(*key_cols)).groupBy(key_cols)


def deduplicate_by_key(rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the greatest row per key, comparing columns in order with nulls lowest."""
    value_struct = F.struct(
        *(quoted(name) for name in rows.columns if name not in key_cols)
    )
    return (
        group_by_non_null_key(rows, key_cols)
        .agg(F.max(value_struct).alias("_row"))
        .select(*key_cols, "_row.*")
    )


def sku_categories(catalog: DataFrame) -> DataFrame:
    """Return each SKU's smallest top-level category code as `category`."""
    by_sku = group_by_non_null_key(catalog.withColumnRenamed("sku_id", "sku"), ["sku"])
    return by_sku.agg(F.min("ui1_code").alias("category"))


def with_category(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `category` to rows that are already aggregated by SKU and period."""
    return rows.join(sku_categories(catalog), "sku", "left")


def sku_lifetimes(catalog: DataFrame) -> DataFrame:
    """Return each SKU's earliest creation date and latest expiration date."""
    return group_by_non_null_key(
        catalog.withColumnRenamed("sku_id", "sku"), ["sku"]
    ).agg(
        F.min("creation_date").alias("creation_date"),
        F.max("expiration_date").alias("expiration_date"),
    )


def unit_costs(wholesale_costs: DataFrame) -> DataFrame:
    """Return the highest (most conservative) wholesale cost per SKU, month and week."""
    return group_by_non_null_key(wholesale_costs, COST_KEY).agg(
        F.max("wholesale_cost").alias("wholesale_cost")
    )


def monthly_targets(sales_plan: DataFrame) -> DataFrame:
    """Return the highest sales target per SKU and month."""
    return group_by_non_null_key(sales_plan, MONTH_KEY).agg(
        F.max("plan_units").alias("plan_units")
    )


def promoted_weeks(promo_weeks: DataFrame) -> DataFrame:
    """Return the SKU-weeks with a positive discount, flagged as `is_promoted`."""
    discounted = promo_weeks.where("discount > 0")
    return group_by_non_null_key(discounted, WEEK_KEY).agg(
        F.lit(True).alias("is_promoted")
    )


def competitor_quotes(competitor_prices: DataFrame) -> DataFrame:
    """Return each competitor's lowest positive price per SKU-week."""
    min_price_exprs = (
        F.min(positive(name)).alias(name) for name in COMPETITOR_PRICE_COLUMNS
    )
    return group_by_non_null_key(competitor_prices, WEEK_KEY).agg(*min_price_exprs)


def cheapest_quotes(competitor_prices: DataFrame) -> DataFrame:
    """Return the lowest positive competitor price as `quote`, for SKU-weeks that have one."""
    quotes = competitor_quotes(competitor_prices)
    return quotes.select(*WEEK_KEY, min_competitor_price().alias("quote")).where(
        all_not_null("quote")
    )


def quote_ranges(competitor_prices: DataFrame) -> DataFrame:
    """Return the lowest and highest competitor price per SKU-week, including zero prices."""
    return group_by_non_null_key(competitor_prices, WEEK_KEY).agg(
        F.min(min_competitor_price()).alias("min_canc_price"),
        F.max(max_competitor_price()).alias("max_canc_price"),
    )


def quote_version() -> Column:
    """Return the sort key for a SKU-week's quotes: load time, with prices as tiebreakers."""
    return F.struct("loaded_at", *COMPETITOR_PRICE_COLUMNS)


def current_quotes(competitor_prices: DataFrame) -> DataFrame:
    """Return the latest record per SKU-week, so that corrections supersede earlier quotes."""
    latest = group_by_non_null_key(competitor_prices, WEEK_KEY).agg(
        F.max(quote_version()).alias("latest")
    )
    return latest.select(*WEEK_KEY, "latest.*")


def min_quotes_per_load(competitor_prices: DataFrame) -> DataFrame:
    """Return the lowest competitor price per SKU-week and load, including zero prices."""
    by_load = group_by_non_null_key(competitor_prices, [*WEEK_KEY, "loaded_at"])
    return by_load.agg(F.min(min_competitor_price()).alias("min_canc_price"))
