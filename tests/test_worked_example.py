"""Test each pipeline step on the shop test dataset against hand-calculated values."""

import pytest

from pricewright.plans.feed.runs import score_progress
from pricewright.plans.forecasting import steps as model_steps
from pricewright.plans.preparation import steps as feature_steps
from pricewright.plans.preparation.train_set import build_train_set
from pricewright.plans.pricing import steps as pricing_steps
from pricewright.plans.pricing.requests import price_requests
from tests.helpers import assert_same_rows, collect_rows
from tests.shop import day

# The five (date, SKU) keys in the test dataset, sorted by SKU and then date.
SKU_DAYS = [
    (day("2019-01-02"), 1),
    (day("2019-11-04"), 1),
    (day("2019-11-05"), 1),
    (day("2019-11-04"), 2),
    (day("2019-12-30"), 2),
]

FEATURE_CASES = [
    (feature_steps.daily_purchases, "num_purchases", [2, 1, 1, 1, 1]),
    (feature_steps.daily_mean_price, "price", [110.0, 90.0, None, 50.0, 60.0]),
    (feature_steps.daily_demand_and_price, "price", [110.0, 90.0, None, 50.0, 60.0]),
    (feature_steps.calendar_features, "day_num", [2, 4, 5, 4, 30]),
    (feature_steps.week_keys, "week_num", [1, 45, 45, 45, 1]),
    (feature_steps.week_keys, "year_num", [2019] * 5),
    (feature_steps.join_catalog, "creation_expiration_days", [365, 365, 365, 183, 183]),
    (feature_steps.join_competitors, "ret_net_1_price", [100.0, 80.0, 80.0, 0.0, 40.0]),
    (feature_steps.join_promos, "discount", [0.25, None, None, None, None]),
    (feature_steps.join_sales_plan, "plan_units", [None, 30, 30, None, None]),
    (feature_steps.join_wholesale, "wholesale_cost", [None, None, None, None, 35.0]),
    (
        feature_steps.price_gaps,
        "price_minus_mean_canc_price",
        [-10.0, None, None, 20.0, 10.0],
    ),
    (
        feature_steps.price_ratios,
        "price_div_min_canc_price",
        [1.1, 1.125, None, None, 1.5],
    ),
    (feature_steps.promo_price, "promo_price", [27.5, None, None, None, None]),
    (feature_steps.sku_age_days, "date_creation_date", [1, 307, 308, 156, 212]),
    (feature_steps.sku_days_to_expiry, "expiration_dates_date", [364, 58, 57, 27, -29]),
    (feature_steps.price_lags, "price_lag1", [None, 110.0, 90.0, None, 50.0]),
    (feature_steps.demand_lags, "num_purchases_lag2", [None, None, 2, None, None]),
    (feature_steps.train_set, "max_canc_price", [150.0, 100.0, 100.0, 60.0, 60.0]),
]

# The six price requests in the test dataset have user IDs 20 to 25.
USERS = range(20, 26)
UNDERCUT_PRICES = [99.0, 79.2, 90.0, 0.0, 39.6, None]
REQUEST_DAYS = [
    "2019-01-03",
    "2019-11-06",
    "2019-12-10",
    "2019-11-06",
    "2019-12-30",
    "2019-12-10",
]

PRICING_CASES = [
    (pricing_steps.parse_dates, "dates", [day(date_str) for date_str in REQUEST_DAYS]),
    (pricing_steps.format_dates, "dates", REQUEST_DAYS),
    (
        pricing_steps.join_request_competitors,
        "min_canc_price",
        [100, 80, None, 0, 40, None],
    ),
    (
        pricing_steps.join_request_last_price,
        "last_train_price",
        [90, 90, 90, 60, 60, None],
    ),
    (pricing_steps.price_min_related, "price", [99.0, 79.2, None, 0.0, 39.6, None]),
    (pricing_steps.price_max_related, "price", [148.5, 99.0, None, 59.4, 59.4, None]),
    (pricing_steps.price_mean, "price", [120.0, None, None, 30.0, 50.0, None]),
    (pricing_steps.price_fallback, "price", UNDERCUT_PRICES),
    (pricing_steps.submission_projection, "price", UNDERCUT_PRICES),
]


@pytest.fixture(scope="module")
def train_set(spark, shop_dir):
    return build_train_set(spark, shop_dir).toArrow()


@pytest.mark.parametrize(("step", "column", "values"), FEATURE_CASES)
def test_feature_values_in_step_and_train_set(
    spark, shop_dir, train_set, step, column, values
):
    expected = [(*sku_day, value) for sku_day, value in zip(SKU_DAYS, values)]
    assert_same_rows(step(spark, shop_dir).select("dates", "sku", column), expected)
    assert_same_rows(train_set.select(["dates", "sku", column]), expected)


@pytest.mark.parametrize(("step", "column", "values"), PRICING_CASES)
def test_pricing_step(spark, shop_dir, step, column, values):
    assert_same_rows(
        step(spark, shop_dir).select("user_id", column), zip(USERS, values)
    )


@pytest.mark.parametrize(
    ("strategy", "prices"),
    [
        ("min_related", [50.0, 40.0, 90.0, 0.0, 20.0, None]),
        ("max_related", [75.0, 50.0, 90.0, 30.0, 30.0, None]),
        ("mean", [120.0, 90.0, 90.0, 30.0, 50.0, None]),
    ],
)
def test_coefficient_does_not_scale_mean_or_fallback_price(
    spark, shop_dir, strategy, prices
):
    priced_df = price_requests(spark, shop_dir, strategy=strategy, coefficient=0.5)
    assert_same_rows(priced_df.select("user_id", "price"), zip(USERS, prices))


@pytest.mark.parametrize(
    ("step", "values"),
    [
        (pricing_steps.competitor_mean, [120.0, None, 50.0, 30.0, 900.0]),
        (pricing_steps.competitor_min, [100.0, 80.0, 40.0, 0.0, 900.0]),
        (pricing_steps.competitor_max, [150.0, 100.0, 60.0, 60.0, 900.0]),
    ],
)
def test_only_mean_requires_all_competitor_prices(spark, shop_dir, step, values):
    assert [row[-1] for row in sorted(collect_rows(step(spark, shop_dir)))] == values


def test_last_price_ignores_null_prices(spark, shop_dir):
    assert_same_rows(
        pricing_steps.last_price_per_sku(spark, shop_dir), [(1, 90.0), (2, 60.0)]
    )


def test_catalog_steps(spark, shop_dir):
    assert feature_steps.rename_sku_key(spark, shop_dir).columns[0] == "sku"
    remaining_columns = feature_steps.drop_unused_codes(spark, shop_dir).columns
    assert [name for name in remaining_columns if name.startswith("ui")] == ["ui1_code"]
    lifespans_df = feature_steps.sku_lifespan_days(spark, shop_dir)
    assert_same_rows(
        lifespans_df.select("sku", "creation_expiration_days"), [(1, 365), (2, 183)]
    )
    encoded_df = feature_steps.one_hot_encode(spark, shop_dir, column="vendor")
    assert encoded_df.columns[-1] == "vendor_V0" and "vendor" not in encoded_df.columns
    assert_same_rows(encoded_df.select("sku_id", "vendor_V0"), [(1, 1), (2, 0)])
    features_df = feature_steps.static_sku_features(spark, shop_dir).where("sku = 2")
    assert features_df.first().hot_indicators == [
        "fincode_F1",
        "ui1_code_U0",
        "brand_code_B0",
    ]


def test_daily_prices_are_sorted_by_date(spark, shop_dir):
    rows = feature_steps.daily_prices_by_date(spark, shop_dir).collect()
    assert [(row.dates, row.sku) for row in rows] == sorted(SKU_DAYS)


def test_months_after_holdout_are_in_train_split(spark, shop_dir):
    splits_df = model_steps.month_holdout_split(spark, shop_dir).select(
        "dates", "sku", "split_name"
    )
    split_names = ["train", "validation", "validation", "validation", "train"]
    assert_same_rows(
        splits_df, [(*sku_day, name) for sku_day, name in zip(SKU_DAYS, split_names)]
    )


def test_identifiers_are_not_features(spark, shop_dir, train_set):
    model_input_df = model_steps.feature_label_split(spark, shop_dir)
    assert model_input_df.columns[0] == "num_purchases"
    excluded_columns = set(train_set.column_names) - set(model_input_df.columns)
    assert excluded_columns == {"dates", "sku", "creation_date", "expiration_date"}


def test_lag_forecast_errors(spark, shop_dir):
    # In November the lag-1 forecast has absolute errors of 1 and 0, on total demand of 2 units.
    expected_errors = {model_steps.metric_mae: 0.5, model_steps.metric_rmse: 0.5**0.5}
    for step, error in (
        expected_errors | {model_steps.custom_eval_metric: 0.5}
    ).items():
        errors_by_forecast = dict(collect_rows(step(spark, shop_dir)))
        assert (
            errors_by_forecast["lag1"] == pytest.approx(error)
            and errors_by_forecast["lag7"] is None
        )


def test_first_score_change_is_measured_from_zero(spark, shop_dir):
    score_diffs_df = score_progress(spark, shop_dir).select("batch_idx", "score_diff")
    assert_same_rows(score_diffs_df, [(0, 10.0), (1, 15.0), (2, -2.5)])
