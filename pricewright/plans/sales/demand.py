"""Demand trends by day, week, promotion and product lifecycle."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import clamp, all_not_null, sum_or_zero
from pricewright.functions.dates import dates_for_week_key, month_start, week_start
from pricewright.models.seasonality import fit_seasonality
from pricewright.operators.daily import (
    daily_demand,
    fill_missing_dates,
    sku_date_window,
    with_calendar,
)
from pricewright.operators.lookups import (
    sku_lifetimes,
    group_by_non_null_key,
    promoted_weeks,
)
from pricewright.operators.subtotals import with_subtotals
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import save_table
from pricewright.sources.schemas import DAY_KEY, WEEK_KEY

# Width of each product lifecycle bucket in days; the first and last buckets are open-ended.
_PERIOD_DAYS = 30
_FIRST_PERIOD, _LAST_PERIOD = -1, 24

# 2^13 HyperLogLog registers: a standard error of 1.2% in at most 8 KB.
_BUYER_SKETCH_BITS = 13


def dense_demand_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build calendar-day demand lags and rolling means, zero-filling days without sales.

    The train set's lags skip those days, so its seventh lag may be months old for a slow seller.
    """
    window = sku_date_window()

    def compute_trailing_mean(days: int) -> Column:
        previous_running_total = F.lag("running_total").over(window)
        total = previous_running_total - F.lag("running_total", days + 1, 0).over(
            window
        )
        return F.try_divide(total, F.least("days_before", F.lit(days))).alias(
            f"mean_{days}d"
        )

    running_columns = {
        "running_total": F.sum("num_purchases").over(window),
        "days_before": F.row_number().over(window) - 1,
        "last_price": F.last("price", ignorenulls=True).over(window),
    }
    dense_demand = fill_missing_dates(
        daily_demand(Inputs(spark, source)["purchases"])
    ).withColumns(running_columns)
    return dense_demand.select(
        *DAY_KEY,
        "num_purchases",
        "last_price",
        F.lag("num_purchases", 1).over(window).alias("purchases_1d_ago"),
        F.lag("num_purchases", 7).over(window).alias("purchases_7d_ago"),
        compute_trailing_mean(7),
        compute_trailing_mean(28),
    )


def promo_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each SKU's daily demand in promotion and non-promotion weeks.

    Includes all days between a SKU's first and last sale, even those without sales. Day counts are
    derived from the promotion weeks, which avoids generating a full date spine.
    """
    inputs = Inputs(spark, source)
    weekly_sales = group_by_non_null_key(
        with_calendar(inputs["purchases"]), WEEK_KEY
    ).agg(
        F.count("user_id").alias("units"),
        F.min("dates").alias("first_day"),
        F.max("dates").alias("last_day"),
    )
    is_promoted = F.col("is_promoted")
    sku_window = Window.partitionBy("sku")
    date_bounds = {
        "first_day": F.min("first_day").over(sku_window),
        "last_day": F.max("last_day").over(sku_window),
    }
    active_dates = F.filter(
        dates_for_week_key(),
        lambda day: day.between(F.col("first_day"), F.col("last_day")),
    )
    uplift = F.expr(
        "try_divide(promo_units / promo_days, try_divide(other_units, other_days))"
    )
    return (
        weekly_sales.join(promoted_weeks(inputs["promo_weeks"]), WEEK_KEY, "full")
        .withColumns(date_bounds)
        .groupBy("sku", F.expr("datediff(last_day, first_day) + 1 AS days"))
        .agg(
            sum_or_zero(F.array_size(active_dates), is_promoted).alias("promo_days"),
            sum_or_zero("units", is_promoted).alias("promo_units"),
            sum_or_zero("units", F.isnull(is_promoted)).alias("other_units"),
        )
        .where("promo_days > 0")
        .withColumn("other_days", F.expr("days - promo_days"))
        .select("sku", "promo_days", "other_days", "promo_units", "other_units")
        .withColumn("uplift", uplift)
    )


def demand_by_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate demand and price by product age and by time to expiry.

    `period_no` is the index of a 30-day bucket. It is -1 for sales outside the catalog lifetime and
    null when the catalog date is missing.
    """
    inputs = Inputs(spark, source)
    period = clamp(
        F.floor(F.col("days") / _PERIOD_DAYS), _FIRST_PERIOD, _LAST_PERIOD
    ).cast("int")
    axes = {
        "age": F.datediff("dates", "creation_date"),
        "to_expiry": F.datediff("expiration_date", "dates"),
    }
    return (
        daily_demand(inputs["purchases"])
        .join(sku_lifetimes(inputs["sku_catalog"]), "sku", "left")
        .withColumns(axes)
        .unpivot(["sku", "num_purchases", "price"], list(axes), "axis", "days")
        .groupBy("axis", period.alias("period_no"))
        .agg(
            F.count("*").alias("sku_days"),
            F.count_distinct("sku").alias("skus"),
            F.sum("num_purchases").alias("units"),
            F.avg("price").alias("mean_price"),
        )
    )


def demand_seasonality_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose demand into weekly seasonality and SKU levels, allowing for assortment changes.

    A SKU's expected units in a week are its `sku_level` times the `week_factor`; factors average 1.
    """
    purchases = Inputs(spark, source)["purchases"].where(
        all_not_null(*DAY_KEY, "user_id")
    )
    by_sku_week = purchases.groupBy("sku", week_start().alias("week_start"))
    return fit_seasonality(by_sku_week.agg(F.count("*").alias("units")))


def approx_distinct_buyers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per SKU and month, per SKU, per month and overall.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. One sketch per SKU and
    month is saved to `buyer_sketches`, and all coarser grains are rolled up from those.
    """
    sketches = (
        Inputs(spark, source)["purchases"]
        .where(all_not_null(*DAY_KEY, "user_id"))
        .groupBy("sku", month_start().alias("month_start"))
        .agg(
            F.count("*").alias("units"),
            F.hll_sketch_agg("user_id", _BUYER_SKETCH_BITS).alias("buyers"),
        )
    )
    saved_sketches = save_table(
        sketches, f"{resolve_output_folder(spark, output_dir)}/buyer_sketches"
    )
    grains = {
        "sku_month": ["sku", "month_start"],
        "sku": ["sku"],
        "month": ["month_start"],
    }
    approx_buyers = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return with_subtotals(
        saved_sketches,
        grains,
        {"units": F.sum("units"), "approx_buyers": approx_buyers},
    )
