"""Competitor quote reports: lowest-price share, forward fill and year-end week key mismatches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.functions.dates import iso_year
from pricewright.functions.rivals import (
    COMPETITOR_PRICE_COLUMNS,
    min_competitor_price,
    mean_competitor_price,
    unpivot_competitor_prices,
)
from pricewright.functions.strategies import DEFAULT_COEFFICIENT, Strategy
from pricewright.operators.daily import drop_null_keys, with_calendar
from pricewright.operators.lookups import (
    group_by_non_null_key,
    quote_ranges,
    competitor_quotes,
)
from pricewright.operators.pricing import filter_dated_requests
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.schemas import DAY_KEY, WEEK_KEY

_RIVAL_PRICE_COUNT_SQL = " + ".join(
    f"int({name} IS NOT NULL)" for name in COMPETITOR_PRICE_COLUMNS
)


def cheapest_rival_share(spark: SparkSession, source: Source) -> DataFrame:
    """Report by week how often each competitor has the lowest price, which drives undercutting.

    The share covers only SKUs that another competitor also quotes. Ties count for each competitor.
    """
    return (
        competitor_quotes(Inputs(spark, source)["competitor_prices"])
        .withColumn("lowest", min_competitor_price())
        .withColumn("contested", F.expr(f"{_RIVAL_PRICE_COUNT_SQL} > 1"))
        .select("*", unpivot_competitor_prices())
        .where("rival_price IS NOT NULL")
        .groupBy("year_num", "week_num", "rival")
        .agg(
            F.count("*").alias("quoted_skus"),
            F.count_if("contested").alias("contested_skus"),
            F.expr("count_if(contested AND rival_price = lowest) AS cheapest_skus"),
        )
        .withColumn("cheapest_share", F.try_divide("cheapest_skus", "contested_skus"))
    )


def competitor_quotes_carried_forward(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill each competitor's latest quote to every week with sales, with no age limit.

    `carried` counts the competitors whose price comes from an earlier week.
    """
    inputs = Inputs(spark, source)
    sales_weeks = (
        with_calendar(drop_null_keys(inputs["purchases"])).select(WEEK_KEY).distinct()
    )
    window = Window.partitionBy("sku").orderBy("year_num", "week_num")
    return (
        sales_weeks.withColumn("has_sales", F.lit(True))
        .join(competitor_quotes(inputs["competitor_prices"]), WEEK_KEY, "full")
        .withColumn("fresh", F.expr(_RIVAL_PRICE_COUNT_SQL))
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(window)
                for name in COMPETITOR_PRICE_COLUMNS
            }
        )
        .where("has_sales")
        .selectExpr(
            *WEEK_KEY,
            *COMPETITOR_PRICE_COLUMNS,
            f"{_RIVAL_PRICE_COUNT_SQL} - fresh AS carried",
        )
        .withColumn("mean_canc_price", mean_competitor_price())
    )


def year_end_week_key_impact(
    spark: SparkSession, source: Source, *, coefficient: float = DEFAULT_COEFFICIENT
) -> DataFrame:
    """Report the year-end requests that are priced from quotes of the wrong year.

    The join key pairs the calendar year with the ISO week, so 2019-12-30 matches quotes from
    January 2019. `calendar_price` uses that key, while `iso_price` uses the correct ISO year.
    """
    inputs = Inputs(spark, source)
    requests = filter_dated_requests(inputs["price_requests"]).where(
        F.year("dates") != iso_year("dates")
    )
    daily_counts = with_calendar(
        group_by_non_null_key(requests, DAY_KEY).agg(F.count("*").alias("requests"))
    )
    quotes = quote_ranges(inputs["competitor_prices"].where("week_num IN (1, 52, 53)"))
    price = Strategy("min_related", coefficient).price()
    return (
        daily_counts.join(
            quotes.select(*WEEK_KEY, price.alias("calendar_price")), WEEK_KEY, "left"
        )
        .withColumn("year_num", iso_year("dates"))
        .join(quotes.select(*WEEK_KEY, price.alias("iso_price")), WEEK_KEY, "left")
        .select(*DAY_KEY, "requests", "calendar_price", "iso_price")
    )
