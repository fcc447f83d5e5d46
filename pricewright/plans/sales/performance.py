"""Monthly sales reports: plan attainment, gross margin and top-selling SKUs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import positive, all_not_null, sum_or_zero
from pricewright.functions.dates import month_start
from pricewright.operators.daily import daily_demand, with_calendar
from pricewright.operators.lookups import monthly_targets, unit_costs, with_category
from pricewright.operators.subtotals import with_subtotals
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.schemas import COST_KEY, DAY_KEY, MONTH_KEY


def plan_attainment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each SKU's monthly sales with its plan and find the date the plan was reached.

    Includes months with a plan but no sales, and months with sales but no plan.
    """
    inputs = Inputs(spark, source)
    daily_sales = with_calendar(daily_demand(inputs["purchases"]))
    month_to_date = Window.partitionBy(MONTH_KEY).orderBy("dates")
    # The target row has a null date and sorts first, so it is in every daily row's window frame.
    cumulative_sales = (
        daily_sales.unionByName(
            monthly_targets(inputs["sales_plan"]), allowMissingColumns=True
        )
        .withColumn("plan_units", F.max("plan_units").over(month_to_date))
        .withColumn("sold", F.sum("num_purchases").over(month_to_date))
    )
    units = sum_or_zero("num_purchases")
    plan_units = F.max("plan_units")
    return cumulative_sales.groupBy(MONTH_KEY).agg(
        units.alias("units"),
        plan_units.alias("plan_units"),
        (units / positive(plan_units)).alias("attainment"),
        F.expr(
            "min(dates) FILTER (WHERE plan_units > 0 AND sold >= plan_units) AS reached_on"
        ),
    )


def gross_margin_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Report revenue, wholesale cost and margin by category and month, with subtotals.

    SKU-days with a null price or cost would distort the margin, so they only count toward
    `uncovered_units`.
    """
    inputs = Inputs(spark, source)
    is_covered = all_not_null("price", "wholesale_cost")
    monthly_sales = (
        with_calendar(daily_demand(inputs["purchases"]))
        .join(unit_costs(inputs["wholesale_costs"]), COST_KEY, "left")
        .groupBy("sku", month_start().alias("month_start"))
        .agg(
            sum_or_zero("num_purchases", is_covered).alias("units"),
            sum_or_zero(F.expr("num_purchases * price"), is_covered).alias("revenue"),
            sum_or_zero(F.expr("num_purchases * wholesale_cost"), is_covered).alias(
                "total_cost"
            ),
            sum_or_zero("num_purchases", ~is_covered).alias("uncovered_units"),
        )
        .transform(with_category, inputs["sku_catalog"])
    )
    grains = {"category_month": ["category", "month_start"], "category": ["category"]}
    sums = {
        name: F.sum(name)
        for name in ("units", "revenue", "total_cost", "uncovered_units")
    }
    return with_subtotals(monthly_sales, grains, sums).selectExpr(
        "* EXCEPT (uncovered_units)",
        "revenue - total_cost AS margin",
        "uncovered_units",
    )


def top_skus_per_category(
    spark: SparkSession, source: Source, *, places: int = 10
) -> DataFrame:
    """Return the top-selling SKUs per category and month, with their share of units sold.

    Totals are aggregated separately from the ranking so that each task can apply the top-N limit
    before the shuffle. This avoids moving all of a large category into a single partition.
    """
    inputs = Inputs(spark, source)
    sales = (
        inputs["purchases"]
        .where(all_not_null(*DAY_KEY, "user_id"))
        .groupBy("sku", month_start().alias("month_start"))
        .agg(F.count("*").alias("units"))
        .transform(with_category, inputs["sku_catalog"])
        .select(F.struct("category", "month_start").alias("chart"), "sku", "units")
    )
    rank = F.row_number().over(
        Window.partitionBy("chart").orderBy(F.desc("units"), "sku")
    )
    return (
        sales.withColumn("place", rank)
        .where(F.col("place") <= places)
        .join(sales.groupBy("chart").agg(F.sum("units").alias("all_units")), "chart")
        .selectExpr(
            "chart.*", "place", "sku", "units", "units / all_units AS unit_share"
        )
    )
