"""Lead-lag analysis of competitor price changes against our own."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.functions.dates import iso_week_start, week_start
from pricewright.functions.rivals import (
    COMPETITOR_PRICE_COLUMNS,
    unpivot_competitor_prices,
)
from pricewright.operators.daily import drop_null_keys
from pricewright.operators.lookups import competitor_quotes, with_category
from pricewright.sources.inputs import Inputs, Source

_EPSILON = 1e-9


def rival_price_reactions(
    spark: SparkSession, source: Source, *, max_lag_weeks: int = 4
) -> DataFrame:
    """Measure each competitor's response to our price changes, by category and lag in weeks.

    Changes are weekly log differences of our median price paid or of a competitor's quote.
    `pass_through` is the regression slope of the competitor's changes on ours `lag_weeks` earlier,
    so a negative lag means the competitor leads. Weeks are true ISO weeks, including across year
    boundaries. Estimates are null if either series is constant.
    """
    inputs = Inputs(spark, source)
    own_prices = (
        drop_null_keys(inputs["purchases"].where("price > 0"))
        .groupBy("sku", week_start().alias("week_start"))
        .agg(F.median("price").alias("own"))
    )
    lag_weeks = F.explode(F.sequence(F.lit(-max_lag_weeks), F.lit(max_lag_weeks)))
    own_changes = (
        with_category(
            _weekly_log_changes(own_prices, "own").where("own IS NOT NULL"),
            inputs["sku_catalog"],
        )
        .withColumn("lag_weeks", lag_weeks)
        .withColumn("week_start", F.expr("week_start + 7 * lag_weeks"))
    )
    quotes = competitor_quotes(inputs["competitor_prices"]).withColumn(
        "week_start", iso_week_start()
    )
    rival_changes = _weekly_log_changes(
        quotes.where("week_start IS NOT NULL"), *COMPETITOR_PRICE_COLUMNS
    )

    own, rival = F.col("own"), F.col("rival_price")
    both_vary = (
        F.least(F.max(own) - F.min(own), F.max(rival) - F.min(rival)) >= _EPSILON
    )

    def normalized_covariance(denominator: Column) -> Column:
        ratio = F.when(both_vary, F.try_divide(F.covar_pop(own, rival), denominator))
        return F.when(F.abs(ratio) <= _EPSILON, 0.0).otherwise(ratio)

    return (
        own_changes.join(rival_changes, ["sku", "week_start"])
        .select("category", "lag_weeks", own, unpivot_competitor_prices())
        .where(rival.isNotNull())
        .groupBy("category", "rival", "lag_weeks")
        .agg(
            F.count("*").alias("pairs"),
            normalized_covariance(F.var_pop(own)).alias("pass_through"),
            normalized_covariance(F.sqrt(F.var_pop(own) * F.var_pop(rival))).alias(
                "correlation"
            ),
        )
    )


def _weekly_log_changes(weekly_prices: DataFrame, *price_cols: str) -> DataFrame:
    """Replace prices with week-over-week log changes, or null if the previous week is missing."""
    window = Window.partitionBy("sku").orderBy("week_start")
    is_consecutive = F.datediff("week_start", F.lag("week_start").over(window)) == 7
    changes = (F.log(F.col(name) / F.lag(name).over(window)) for name in price_cols)
    change_cols = (
        F.when(is_consecutive, change).alias(name)
        for name, change in zip(price_cols, changes)
    )
    return weekly_prices.select("sku", "week_start", *change_cols)
