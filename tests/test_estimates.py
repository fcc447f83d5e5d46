"""Tests comparing approximate and iterative results with exact values."""

from datetime import date, timedelta

import numpy as np
import pytest

from pricewright.models.seasonality import fit_seasonality
from pricewright.operators.quantiles import weighted_percentiles
from pricewright.plans.market.position import approx_price_ratio_quantiles
from pricewright.plans.quality.profiles import approx_column_cardinality
from pricewright.plans.sales.demand import (
    approx_distinct_buyers,
    demand_seasonality_factors,
)
from tests.helpers import run_sql_definition, collect_rows


@pytest.fixture(params=["sample_dir", "messy_shop_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.03 * exact, 1)


def test_column_cardinality(spark, folder):
    estimates = {
        row[:2]: row[2:] for row in approx_column_cardinality(spark, folder).collect()
    }
    for table, column, row_count, null_count, distinct_count in collect_rows(
        run_sql_definition(folder, "input_column_profiles")
    ):
        non_null_count, estimate = estimates.pop((table, column))
        assert non_null_count == row_count - null_count and is_close_count(
            estimate, distinct_count
        )
    assert {table for table, _ in estimates} == {"price_requests"}


def test_distinct_buyers(spark, folder):
    estimates = {
        row[:4]: row[4] for row in approx_distinct_buyers(spark, folder).collect()
    }
    exact = {
        row[:4]: row[4]
        for row in collect_rows(run_sql_definition(folder, "exact_distinct_buyers"))
    }
    assert estimates.keys() == exact.keys()
    assert all(is_close_count(estimates[key], exact[key]) for key in exact)


def test_price_ratio_quantiles(spark, folder):
    ratios = collect_rows(run_sql_definition(folder, "purchase_price_ratios"))
    quantiles = approx_price_ratio_quantiles(spark, folder).collect()
    assert len(quantiles) == 7 * len({category for category, _ in ratios})
    for row in quantiles:
        category_ratios = np.array(
            [ratio for category, ratio in ratios if category == row.category]
        )
        target_rank = len(category_ratios) * row.pct / 100
        tolerance = len(category_ratios) / 500 + 1
        assert row.ratio_count == len(category_ratios) and row.ratio in category_ratios
        assert (
            (category_ratios < row.ratio).sum() + 1 - tolerance
            <= target_rank
            <= (category_ratios <= row.ratio).sum() + tolerance
        )


def test_quantiles_with_skewed_weights(spark):
    rows = [("g", float(value), 1_000_003) for value in range(2_000)] + [
        ("g", 500.5, 10**9)
    ]
    df = spark.createDataFrame(rows, "g string, value double, weight long")
    actual = {
        row.pct: row.value
        for row in weighted_percentiles(
            df, "g", "value", "weight", [10, 30, 80]
        ).collect()
    }
    assert actual == {
        10: pytest.approx(300, abs=7),
        30: 500.5,
        80: pytest.approx(1400, abs=7),
    }


def assert_marginals_match(pdf) -> None:
    pdf = pdf.assign(fitted=pdf.sku_level * pdf.week_factor)
    for key, factor_col in (("sku", "sku_level"), ("week_start", "week_factor")):
        totals = pdf.groupby(key)[["units", "fitted"]].sum()
        assert np.allclose(totals.fitted, totals.units, rtol=2e-4, atol=0)
        assert (pdf.groupby(key)[factor_col].nunique() == 1).all() and (
            pdf[factor_col] >= 0
        ).all()
    assert pdf.groupby("week_start").week_factor.first().mean() == pytest.approx(1)


def test_seasonality(spark, folder):
    pdf = demand_seasonality_factors(spark, folder).toPandas()
    assert_marginals_match(pdf)
    assert pdf.units.sum() == sum(
        run_sql_definition(folder, "sku_days")["num_purchases"].to_pylist()
    )
    for _, weeks in pdf.groupby("sku").week_start:
        assert sorted(weeks) == [
            weeks.min() + timedelta(weeks=n) for n in range(len(weeks))
        ]


def test_seasonality_converges_when_factor_tends_to_zero(spark):
    # SKU 1 has no sales in SKU 2's only week, so its fitted value there can only approach zero.
    start = date(2019, 1, 7)
    rows = [
        (1, start, 5),
        (1, start + timedelta(weeks=2), 7),
        (2, start + timedelta(weeks=1), 1),
    ]
    weekly_sales = spark.createDataFrame(rows, "sku long, week_start date, units long")
    assert_marginals_match(fit_seasonality(weekly_sales).toPandas())


def test_estimates_handle_empty_input(spark, empty_shop_dir):
    assert demand_seasonality_factors(spark, empty_shop_dir).isEmpty()
    assert approx_price_ratio_quantiles(spark, empty_shop_dir).isEmpty()
    assert collect_rows(approx_distinct_buyers(spark, empty_shop_dir)) == [
        ("total", None, None, 0, 0)
    ]
