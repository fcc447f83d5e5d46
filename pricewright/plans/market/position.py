"""Price positioning against competitors, by category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import PRICE_TOLERANCE
from pricewright.functions.rivals import unpivot_competitor_prices
from pricewright.operators.daily import daily_demand, drop_null_keys, with_calendar
from pricewright.operators.joins import lookup_join
from pricewright.operators.lookups import (
    cheapest_quotes,
    competitor_quotes,
    with_category,
)
from pricewright.operators.quantiles import weighted_percentiles
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.schemas import WEEK_KEY


def competitor_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a price index against each competitor by category and month, weighted by units sold.

    An index above 1 means that the same basket would have cost less at the competitor.
    """
    inputs = Inputs(spark, source)
    daily_sales = daily_demand(inputs["purchases"]).where(
        "price > 0 AND num_purchases > 0"
    )
    quotes = with_category(
        competitor_quotes(inputs["competitor_prices"]), inputs["sku_catalog"]
    )
    return (
        with_calendar(daily_sales)
        .join(quotes, WEEK_KEY)
        .select("*", unpivot_competitor_prices())
        .where("rival_price IS NOT NULL")
        .groupBy("category", "year_num", "month_num", "rival")
        .agg(
            F.count("*").alias("sku_days"),
            F.expr(f"count_if(price - rival_price > {PRICE_TOLERANCE}) AS dearer_days"),
            F.expr(
                "sum(num_purchases * price) / sum(num_purchases * rival_price) AS price_index"
            ),
        )
    )


def approx_price_ratio_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate quantiles of the ratio of price paid to lowest competitor price, by category."""
    inputs = Inputs(spark, source)
    purchases = with_calendar(drop_null_keys(inputs["purchases"]).where("price > 0"))
    price_counts = purchases.groupBy(*WEEK_KEY, "price").agg(
        F.count("*").alias("purchases")
    )
    quotes = with_category(
        cheapest_quotes(inputs["competitor_prices"]), inputs["sku_catalog"]
    )
    joined = lookup_join(price_counts, quotes, WEEK_KEY, "inner")
    ratios = joined.withColumn("ratio", F.expr("price / quote"))
    quantiles = weighted_percentiles(ratios, "category", "ratio", "purchases", percents)
    return quantiles.withColumnRenamed("total", "ratio_count")
