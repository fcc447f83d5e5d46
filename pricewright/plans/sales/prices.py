"""Shelf price history and own-price elasticity of demand."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.daily import daily_demand, drop_null_keys, sku_date_window
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.schemas import DAY_KEY

# A meaningful slope needs a price range of at least a cent; near-zero estimates are rounding noise.
_MIN_PRICE_RANGE = 0.01
_EPSILON = 1e-9


def price_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each SKU's purchases into spells (periods of constant shelf price) with units sold.

    The daily shelf price is the most frequent positive price, with ties going to the lowest. Days
    without sales do not end a spell. `change_ratio` is the price divided by the previous spell's.
    """
    daily_prices = (
        drop_null_keys(Inputs(spark, source)["purchases"])
        .where("price > 0")
        .groupBy(*DAY_KEY, "price")
        .agg(F.count("*").alias("times_paid"), F.count("user_id").alias("units"))
        .groupBy(DAY_KEY)
        .agg(
            F.expr("min_by(price, (-times_paid, price)) AS shelf_price"),
            F.sum("units").alias("units"),
        )
    )
    sku_window = sku_date_window()
    spells = (
        daily_prices.withColumn("previous_price", F.lag("shelf_price").over(sku_window))
        .withColumn("is_change", F.expr("shelf_price IS DISTINCT FROM previous_price"))
        .withColumn("spell", F.count_if("is_change").over(sku_window))
        .groupBy("sku", "spell")
        .agg(
            F.min("dates").alias("first_day"),
            F.max("dates").alias("last_day"),
            F.max("shelf_price").alias("shelf_price"),
            F.count("*").alias("selling_days"),
            F.sum("units").alias("units"),
            F.expr(
                "max(shelf_price / previous_price) FILTER (WHERE is_change) AS change_ratio"
            ),
        )
    )
    return spells.drop("spell")


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the own-price elasticity of daily demand for each SKU.

    `elasticity` is the least-squares slope of log demand on log price: at -2, a 1% higher price
    is associated with 2% fewer purchases. It is null if demand or price is constant.
    """
    demand = daily_demand(Inputs(spark, source)["purchases"]).where(
        "num_purchases > 0 AND price > 0"
    )
    log_demand = F.log("num_purchases")
    log_price = F.log("price")
    has_variation = F.expr(
        "max(num_purchases) > min(num_purchases)"
        f" AND max(price) - min(price) >= {_MIN_PRICE_RANGE}"
    )

    def clean_estimate(estimate: Column) -> Column:
        return F.when(
            has_variation, F.when(F.abs(estimate) <= _EPSILON, 0.0).otherwise(estimate)
        )

    return demand.groupBy("sku").agg(
        F.count("*").alias("sku_days"),
        clean_estimate(F.regr_slope(log_demand, log_price)).alias("elasticity"),
        clean_estimate(F.regr_intercept(log_demand, log_price)).alias("intercept"),
        clean_estimate(F.regr_r2(log_demand, log_price)).alias("r_squared"),
    )
