"""Reports on the coverage, margins and losses of the pricing strategies.

Requests are pre-aggregated by SKU and period before any join, so frequently requested SKUs do not
cause data skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import PRICE_TOLERANCE, literal_array, sum_or_zero
from pricewright.functions.dates import Month, parse_date_prefix
from pricewright.functions.strategies import (
    DEFAULT_COEFFICIENT,
    Strategy,
    all_strategies,
)
from pricewright.models.demand import HOLDOUT_MONTH
from pricewright.operators.daily import daily_demand, with_calendar
from pricewright.operators.lookups import (
    group_by_non_null_key,
    quote_ranges,
    unit_costs,
)
from pricewright.operators.pricing import (
    PriceModel,
    filter_dated_requests,
    has_invalid_date,
)
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.literals import create_small_dataframe
from pricewright.sources.schemas import COST_KEY, DAY_KEY, WEEK_KEY


def price_source_coverage(
    spark: SparkSession, source: Source, *, coefficient: float = DEFAULT_COEFFICIENT
) -> DataFrame:
    """Count competitor-priced, fallback-priced and unpriced rows per strategy and batch.

    `not_positive` counts prices of zero or less, and `rejected` counts requests with an unparseable
    date. As in pricing, a request counts once per matching competitor quote row for its week.
    """
    inputs = Inputs(spark, source)
    model = PriceModel.of(inputs)
    strategies = all_strategies(coefficient)

    def count_prices(strategy: Strategy) -> Column:
        price = strategy.price()
        counts = F.count(price).alias("priced"), F.count_if(price <= 0).alias(
            "not_positive"
        )
        return F.struct(*counts).alias(strategy.name)

    weekly_quote_counts = group_by_non_null_key(model.rival_stats, WEEK_KEY).agg(
        F.count("*").alias("matches"), *map(count_prices, strategies)
    )
    weekly_request_counts = (
        inputs["price_requests"]
        .withColumns(
            {"is_rejected": has_invalid_date(), "dates": parse_date_prefix("dates")}
        )
        .transform(with_calendar)
        .groupBy("batch_idx", *WEEK_KEY)
        .agg(
            F.expr("count_if(NOT is_rejected) AS accepted"),
            F.expr("count_if(is_rejected) AS rejected"),
        )
    )
    id_columns = ["batch_idx", "accepted", "rejected", "matches", "last_train_price"]
    outcomes = (
        model.with_last_price(weekly_request_counts)
        .join(weekly_quote_counts, WEEK_KEY, "left")
        .unpivot(
            id_columns, [strategy.name for strategy in strategies], "strategy", "quotes"
        )
        .selectExpr(
            "*",
            "accepted * quotes.priced AS quoted",
            "accepted * quotes.not_positive AS quoted_not_positive",
            "accepted * coalesce(matches - quotes.priced, 1) AS unquoted",
        )
    )
    last_price = F.col("last_train_price")
    not_positive = sum_or_zero("quoted_not_positive") + sum_or_zero(
        "unquoted", last_price <= 0
    )
    return outcomes.groupBy("strategy", "batch_idx").agg(
        sum_or_zero("quoted").alias("from_rivals"),
        sum_or_zero("unquoted", F.isnotnull(last_price)).alias("from_fallback"),
        sum_or_zero("unquoted", F.isnull(last_price)).alias("unpriced"),
        not_positive.alias("not_positive"),
        F.sum("rejected").alias("rejected"),
    )


def strategy_backtest(
    spark: SparkSession,
    source: Source,
    *,
    holdout: Month = HOLDOUT_MONTH,
    coefficient: float = DEFAULT_COEFFICIENT,
) -> DataFrame:
    """Compare each strategy's prices with the actual prices paid in the holdout month, per SKU.

    Demand is held fixed, and the fallback price uses only purchases from before that month.
    """
    inputs = Inputs(spark, source)
    purchases = inputs["purchases"]
    strategies = all_strategies(coefficient)
    train_purchases = purchases.where(F.col("dates") < holdout.first_day)
    holdout_demand = daily_demand(purchases.where(holdout.contains())).where(
        "price IS NOT NULL"
    )
    offers = (
        PriceModel.fit(inputs["competitor_prices"], train_purchases)
        .with_lookups(holdout_demand)
        .groupBy(DAY_KEY)
        .agg(
            F.max("num_purchases").alias("num_purchases"),
            F.max("price").alias("price"),
            *(
                F.avg(strategy.price_or_fallback()).alias(strategy.name)
                for strategy in strategies
            ),
        )
        .unpivot(holdout_demand.columns, None, "strategy", "offer")
        .where("offer IS NOT NULL")
    )
    return offers.groupBy("strategy", "sku").agg(
        F.count("*").alias("sku_days"),
        F.sum("num_purchases").alias("units"),
        F.expr("sum(num_purchases * price) AS actual_revenue"),
        F.expr("sum(num_purchases * offer) AS strategy_revenue"),
        F.expr("avg(abs(offer - price)) AS mean_abs_gap"),
    )


def coefficient_sweep(
    spark: SparkSession,
    source: Source,
    *,
    lowest_percent: int = 90,
    highest_percent: int = 110,
) -> DataFrame:
    """Compute offered value, margin and below-cost offer count for each coefficient in a range.

    Only requests with both a quote and a cost are included, so all rows cover the same requests.
    """
    inputs = Inputs(spark, source)
    costs = unit_costs(inputs["wholesale_costs"]).where("wholesale_cost IS NOT NULL")
    quotes = quote_ranges(inputs["competitor_prices"]).where(
        "min_canc_price IS NOT NULL"
    )
    weekly_requests = (
        with_calendar(filter_dated_requests(inputs["price_requests"]))
        .groupBy(COST_KEY)
        .agg(F.count("*").alias("requests"))
        .join(costs, COST_KEY)
        .join(quotes, WEEK_KEY)
        .drop(*COST_KEY)
        .withColumnsRenamed(
            {"min_canc_price": "min_related", "max_canc_price": "max_related"}
        )
    )
    # A zero-request placeholder row keeps every coefficient in the result without changing totals.
    placeholder = create_small_dataframe(
        spark, [(0, 0.0, 0.0, 0.0)], weekly_requests.schema.simpleString()
    )
    percents = literal_array(range(lowest_percent, highest_percent + 1), "int")
    return (
        weekly_requests.unionByName(placeholder)
        .unpivot(["requests", "wholesale_cost"], None, "strategy", "quote")
        .withColumn("coef_percent", F.explode(percents))
        .withColumn("price", F.expr("quote * coef_percent / 100"))
        .groupBy("strategy", "coef_percent")
        .agg(
            F.sum("requests").alias("requests"),
            F.expr("sum(requests * price) AS offered_value"),
            F.expr("sum(requests * (price - wholesale_cost)) AS margin"),
            sum_or_zero("requests", _is_below_cost()).alias("below_cost"),
        )
    )


def requests_priced_below_cost(
    spark: SparkSession, source: Source, *, coefficient: float = DEFAULT_COEFFICIENT
) -> DataFrame:
    """Find the SKU-days on which the `min_related` strategy prices below wholesale cost."""
    inputs = Inputs(spark, source)
    requests = filter_dated_requests(inputs["price_requests"])
    daily_requests = group_by_non_null_key(requests, DAY_KEY).agg(
        F.count("*").alias("requests")
    )
    return (
        PriceModel.of(inputs, Strategy("min_related", coefficient))
        .price(daily_requests)
        .join(unit_costs(inputs["wholesale_costs"]), COST_KEY)
        .where(_is_below_cost())
        .groupBy(*DAY_KEY, "wholesale_cost")
        .agg(
            F.sum("requests").alias("losing_rows"),
            F.min("price").alias("lowest_price"),
            F.expr("sum(requests * (wholesale_cost - price)) AS total_loss"),
        )
    )


def _is_below_cost() -> Column:
    return F.col("wholesale_cost") - F.col("price") > PRICE_TOLERANCE
