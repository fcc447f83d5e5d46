"""Decompose weekly sales into a level per SKU and a seasonal factor per week.

Raw weekly totals confound seasonality with assortment changes. Iterative proportional fitting
alternately rescales the levels and factors until they match both the SKU and the weekly totals.
Each SKU is counted only from its first week with sales to its last.
"""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.session import MAX_SEASON_COHORTS, MAX_SEASON_ITERATIONS, get_job_limit
from pricewright.sources.literals import create_small_dataframe
from pricewright.sources.outputs import materialize

_COHORT_KEY = ["first_week", "last_week"]


def fit_seasonality(weekly_units: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Return every week in each SKU's active range with its `sku_level` and `week_factor`.

    Expects `sku`, `week_start` and positive `units`. SKUs with the same first and last week affect
    the factors only through their total units, so Spark aggregates them into cohorts. The cohort
    count is bounded by the calendar, not the data volume, so the potentially many iterations run
    on the driver without rescanning the data.
    """
    spark = weekly_units.sparkSession
    sku_window = Window.partitionBy("sku")
    window_cols = {
        "next_week": F.lead("week_start").over(sku_window.orderBy("week_start")),
        "first_week": F.min("week_start").over(sku_window),
        "last_week": F.max("week_start").over(sku_window),
        "sku_units": F.sum("units").over(sku_window),
    }
    sku_weeks = materialize(weekly_units.withColumns(window_cols))
    max_cohorts = get_job_limit(spark, MAX_SEASON_COHORTS)
    cohorts = sku_weeks.groupBy(_COHORT_KEY).sum("units").take(max_cohorts + 1)
    if len(cohorts) > max_cohorts:
        raise ValueError(
            f"the sales span too many weeks for {MAX_SEASON_COHORTS}; check the dates"
        )
    week_totals = sku_weeks.groupBy("week_start").sum("units").collect()
    max_iter = get_job_limit(spark, MAX_SEASON_ITERATIONS)
    exposure_rows, factor_rows = _fit_seasonal_factors(
        cohorts, week_totals, tolerance, max_iter
    )
    exposures = create_small_dataframe(
        spark, exposure_rows, "first_week date, last_week date, exposure double"
    )
    factors = create_small_dataframe(
        spark, factor_rows, "week_start date, week_factor double"
    )

    weeks_sql = (
        "sequence(week_start, coalesce(next_week - 7, week_start), INTERVAL 7 DAYS)"
    )
    return (
        sku_weeks.join(exposures, _COHORT_KEY)
        .withColumn("sku_level", F.col("sku_units") / F.col("exposure"))
        .selectExpr(
            "sku", "units", "sku_level", f"posexplode({weeks_sql}) AS (gap, week_start)"
        )
        .withColumn("units", F.expr("IF(gap = 0, units, 0)"))
        .join(factors, "week_start")
        .select("sku", "week_start", "units", "sku_level", "week_factor")
    )


def _fit_seasonal_factors(
    cohorts: list, week_totals: list, tolerance: float, max_iter: int
) -> tuple[list, list]:
    """Return each cohort's exposure (its summed weekly factors) and each active week's factor."""
    if not cohorts:
        return [], []
    origin = min(week for week, _ in week_totals)
    start = np.array([(first - origin).days // 7 for first, _, _ in cohorts])
    stop = np.array([(last - origin).days // 7 + 1 for _, last, _ in cohorts])
    cohort_units = np.array([units for _, _, units in cohorts], dtype=float)
    week_units = np.zeros(stop.max())
    for week, units in week_totals:
        week_units[(week - origin).days // 7] = units

    def sum_by_cohort(week_values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0.0], np.cumsum(week_values)])
        return prefix_sums[stop] - prefix_sums[start]

    def sum_by_week(values: np.ndarray) -> np.ndarray:
        size = len(week_units) + 1
        return np.cumsum(
            np.bincount(start, values, size) - np.bincount(stop, values, size)
        )[:-1]

    has_sales = week_units > 0
    factors = has_sales.astype(float)
    for _ in range(max_iter):
        fitted = factors * sum_by_week(cohort_units / sum_by_cohort(factors))
        correction = week_units[has_sales] / fitted[has_sales]
        if np.abs(correction - 1).max() <= tolerance:
            break
        factors[has_sales] *= correction
    else:
        raise RuntimeError(
            f"the weekly factors did not settle; raise {MAX_SEASON_ITERATIONS}"
        )

    active_weeks = np.flatnonzero(sum_by_week(np.ones(len(cohorts))))
    factors /= factors[active_weeks].mean()
    return (
        [
            (*cohort[:2], total)
            for cohort, total in zip(cohorts, sum_by_cohort(factors).tolist())
        ],
        [
            (origin + timedelta(weeks=i), float(factors[i]))
            for i in active_weeks.tolist()
        ],
    )
