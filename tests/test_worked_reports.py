"""Test the reports on a synthetic shop dataset against hand-calculated values."""

import math
from datetime import timedelta

import numpy as np
import pytest

from pricewright.plans.market import position, reactions, rivals
from pricewright.plans.pricing import cold_start, reports, requests
from pricewright.plans.quality.drift import demand_feature_drift
from pricewright.plans.sales import buyers, demand, performance, prices
from pricewright.sources.outputs import load_table
from tests import shop
from tests.helpers import assert_same_rows
from tests.shop import utc_timestamp, day

OCTOBER = day("2019-10-01")
NOVEMBER = day("2019-11-01")


def sold(sale_date, sku: int, price: float, units: int = 1) -> list[tuple]:
    return [
        (day(str(sale_date)), sku, user_id, price, utc_timestamp("2019-12-01"))
        for user_id in range(units)
    ]


def make_product(sku: int, *category_codes: str | None) -> tuple:
    return (sku, "F", *category_codes, "V", "B", day("2019-01-01"), day("2020-01-01"))


# 30 October is in ISO week 44; 4 to 6 November are in ISO week 45.
TABLES = {
    "purchases": [
        *sold("2019-10-30", 1, 20.0),
        *sold("2019-11-04", 1, 10.0, 4),
        *sold("2019-11-06", 1, 10.0, 4),
        *sold("2019-11-05", 2, 30.0, 2),
    ],
    "sku_catalog": [
        make_product(1, "food", "a", "b"),
        make_product(2, "food", "a", "b"),
    ],
    "competitor_prices": [
        (1, 2019, 45, 8.0, 10.0, 15.0, utc_timestamp("2019-11-05 06:00")),
        (2, 2019, 45, 40.0, 20.0, None, utc_timestamp("2019-11-04 06:00")),
    ],
    "promo_weeks": [(1, 2019, 45, 0.5)],
    "sales_plan": [(1, 2019, 11, 5), (2, 2019, 11, 8), (3, 2019, 11, 1)],
    "wholesale_costs": [(1, 2019, 11, 45, 8.0), (1, 2019, 10, 44, 12.0)],
    "price_requests": [
        ("2019-11-04", 1, 7, 0),
        ("2019-11-05", 1, 8, 0),
        ("2019-11-01", 2, 9, 0),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return shop.write(tmp_path_factory.mktemp("paper_shop"), TABLES)


def test_promo_uplift(spark, source):
    assert_same_rows(
        demand.promo_uplift(spark, source), [(1, 3, 5, 8, 1, (8 / 3) / (1 / 5))]
    )


def test_price_spells(spark, source):
    assert_same_rows(
        prices.price_spells(spark, source),
        [
            (1, day("2019-10-30"), day("2019-10-30"), 20.0, 1, 1, None),
            (1, day("2019-11-04"), day("2019-11-06"), 10.0, 2, 8, 0.5),
            (2, day("2019-11-05"), day("2019-11-05"), 30.0, 1, 2, None),
        ],
    )


def test_price_elasticity(spark, source):
    # Halving the price quadruples demand: demand = 400 / price**2.
    expected = [(1, 3, -2.0, math.log(400), 1.0), (2, 1, None, None, None)]
    assert_same_rows(prices.price_elasticity(spark, source), expected)


def test_plan_attainment(spark, source):
    assert_same_rows(
        performance.plan_attainment(spark, source),
        [
            (1, 2019, 10, 1, None, None, None),
            (1, 2019, 11, 8, 5, 1.6, day("2019-11-06")),
            (2, 2019, 11, 2, 8, 0.25, None),
            (3, 2019, 11, 0, 1, 0.0, None),
        ],
    )


def test_gross_margin_rollup(spark, source):
    assert_same_rows(
        performance.gross_margin_rollup(spark, source),
        [
            ("category_month", "food", OCTOBER, 1, 20.0, 12.0, 8.0, 0),
            ("category_month", "food", NOVEMBER, 8, 80.0, 64.0, 16.0, 2),
            ("category", "food", None, 9, 100.0, 76.0, 24.0, 2),
            ("total", None, None, 9, 100.0, 76.0, 24.0, 2),
        ],
    )


def test_top_skus_per_category(spark, source):
    expected = [
        (OCTOBER, 1, 1, 1, 1.0),
        (NOVEMBER, 1, 1, 8, 0.8),
        (NOVEMBER, 2, 2, 2, 0.2),
    ]
    result = performance.top_skus_per_category(spark, source)
    assert_same_rows(result, [("food", *row) for row in expected])


def test_strategy_backtest(spark, source):
    # SKU 2 is missing a competitor price required for the mean, and has no earlier fallback price.
    assert_same_rows(
        reports.strategy_backtest(spark, source),
        [
            ("min_related", 1, 2, 8, 80.0, 8 * 7.92, 2.08),
            ("max_related", 1, 2, 8, 80.0, 8 * 14.85, 4.85),
            ("mean", 1, 2, 8, 80.0, 88.0, 1.0),
            ("min_related", 2, 1, 2, 60.0, 39.6, 10.2),
            ("max_related", 2, 1, 2, 60.0, 79.2, 9.6),
        ],
    )


def test_coefficient_sweep(spark, source):
    sweep_df = reports.coefficient_sweep(spark, source)
    assert sweep_df.count() == 42
    assert_same_rows(
        sweep_df.where("coef_percent IN (90, 100)"),
        [
            ("min_related", 90, 2, 14.4, -1.6, 2),
            ("min_related", 100, 2, 16.0, 0.0, 0),
            ("max_related", 90, 2, 27.0, 11.0, 0),
            ("max_related", 100, 2, 30.0, 14.0, 0),
        ],
    )


def test_requests_priced_below_cost(spark, source):
    expected = [(day(f"2019-11-0{n}"), 1, 8.0, 1, 7.92, 0.08) for n in (4, 5)]
    assert_same_rows(reports.requests_priced_below_cost(spark, source), expected)


def test_price_source_coverage(spark, source):
    expected = [
        (strategy, 0, 2, 1, 0, 0, 0)
        for strategy in ("min_related", "max_related", "mean")
    ]
    assert_same_rows(reports.price_source_coverage(spark, source), expected)


def test_price_requests_as_of(spark, source):
    assert_same_rows(
        requests.price_requests_as_of(spark, source),
        [
            (day("2019-11-04"), 1, 7, 20.0, "history", day("2019-10-30")),
            (day("2019-11-05"), 1, 8, 7.92, "rivals", day("2019-11-05")),
            (day("2019-11-01"), 2, 9, None, "none", None),
        ],
    )


def test_cheapest_rival_share(spark, source):
    expected = [(1, 2, 2, 1, 0.5), (2, 2, 2, 1, 0.5), (3, 1, 1, 0, 0.0)]
    result = rivals.cheapest_rival_share(spark, source)
    assert_same_rows(result, [(2019, 45, *row) for row in expected])


def test_competitor_price_index(spark, source):
    expected = [(1, 3, 2, 140 / 144), (2, 3, 1, 140 / 120), (3, 2, 0, 80 / 120)]
    result = position.competitor_price_index(spark, source)
    assert_same_rows(result, [("food", 2019, 11, *row) for row in expected])


def test_feature_drift(spark, source):
    # The baseline is October's single label value; all three November values exceed it.
    baseline_dist = np.array([1.5, *[0.5] * 10]) / 6.5
    november_dist = np.array([*[0.5] * 10, 3.5]) / 8.5
    psi = float(
        ((november_dist - baseline_dist) * np.log(november_dist / baseline_dist)).sum()
    )
    label_drift_df = demand_feature_drift(spark, source).where(
        "column_name = 'num_purchases'"
    )
    assert_same_rows(
        label_drift_df.drop("column_name"),
        [(OCTOBER, 1, 0, 0.0), (NOVEMBER, 3, 0, psi)],
    )


def test_cold_start_prices(spark, tmp_path):
    tables = {
        "sku_catalog": [make_product(sku, "a", "b", "c") for sku in (1, 2, 3, 4)]
        + [make_product(5, "a", "b", "d"), make_product(6, None, None, None)],
        "purchases": [
            row for sku in (1, 2, 3) for row in sold("2019-11-04", sku, 10.0 * 2**sku)
        ],
        "wholesale_costs": [
            (sku, 2019, 11, 45, 10.0 if sku < 4 else 3.0) for sku in (1, 2, 3, 4)
        ],
    }
    result = cold_start.cold_start_prices(
        spark, shop.write(tmp_path, tables), min_peers=3
    )
    assert_same_rows(
        result.select("sku", "basis", "peers", "price"),
        [(1, "all", 2, 60.0), (2, "all", 2, 50.0), (3, "all", 2, 30.0)]
        + [(4, "ui3_code", 3, 12.0), (5, "ui2_code", 3, 40.0), (6, "all", 3, 40.0)],
    )


def test_rival_price_reactions_with_one_week_lag_across_year_boundary(spark, tmp_path):
    own_prices = {
        day("2018-12-17") + timedelta(weeks=n): p
        for n, p in enumerate([4.0, 9.0, 1.0, 16.0])
    }
    tables = {
        "sku_catalog": [],
        "purchases": [
            row
            for monday, price in own_prices.items()
            for row in sold(monday, 1, price)
        ],
        "competitor_prices": [
            (
                1,
                *(monday + timedelta(7)).isocalendar()[:2],
                price**0.5,
                5.0,
                None,
                utc_timestamp("2019-12-01"),
            )
            for monday, price in own_prices.items()
        ],
    }
    result = reactions.rival_price_reactions(spark, shop.write(tmp_path, tables))
    expected = [(None, 1, 1, 3, 0.5, 1.0), (None, 2, 1, 3, None, None)]
    assert_same_rows(result.where("lag_weeks = 1"), expected)


def test_buyer_metrics(spark, source, empty_shop_dir):
    expected = [(0, 4, 70.0, 0, 0.5, 1), (1, 3, 50.0, 0, 2 / 3, 2)]
    expected += [(user_id, 2, 20.0, 0, 1.0, 3) for user_id in (2, 3)]
    assert_same_rows(buyers.buyer_segments(spark, source), expected)
    assert buyers.buyer_segments(spark, empty_shop_dir).count() == 0


def test_buyers_are_assigned_to_nearest_centroid(spark, sample_dir, tmp_path):
    buyers.buyer_segments(spark, sample_dir, str(tmp_path))
    buyers_pdf = load_table(spark, f"{tmp_path}/buyer_segments").toPandas()
    features = buyers_pdf[["recency_days", "promo_share"]].join(
        np.log(buyers_pdf[["units", "spend"]])
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers_pdf.segment).mean()
    nearest_segments = (
        np.linalg.norm(features.values[:, None] - centroids.values, axis=2).argmin(
            axis=1
        )
        + 1
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and (nearest_segments == buyers_pdf.segment).mean() >= 0.99
    )
    assert buyers_pdf.groupby("segment").spend.mean().is_monotonic_decreasing
