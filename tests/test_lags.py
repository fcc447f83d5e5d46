"""Tests for as-of lag features on scoring dates."""

import random
import re
from datetime import date, timedelta

from pricewright.operators.daily import LAG_DEPTH, with_as_of_lags
from tests.helpers import assert_same_rows


def test_as_of_lags_filter_unneeded_sales_before_window(spark, capsys):
    rng = random.Random(4)
    days = [date(2019, 1, 1) + timedelta(n) for n in range(120)]
    # Each SKU's ID equals its number of days with sales.
    skus = (0, 1, LAG_DEPTH, LAG_DEPTH + 1, 40, 120)
    sales = [
        (day, sku, rng.choice([None, rng.random()]), day.day)
        for sku in skus
        for day in rng.sample(days, sku)
    ]
    scoring_days = [
        None,
        *(days[n] for n in (0, 3, 30, 30, 31, 38, 46, 90)),
        date(2020, 1, 1),
    ]
    scoring_rows = [(day, sku) for day in scoring_days for sku in (None, *skus)]

    def compute_expected_lags(day, sku):
        prior_sales = [
            sale for sale in sales if day and sale[1] == sku and sale[0] < day
        ]
        latest_sales = sorted(prior_sales, reverse=True) + [(None,) * 4] * LAG_DEPTH
        return [value for sale in latest_sales[:LAG_DEPTH] for value in sale[2:]]

    result = with_as_of_lags(
        spark.createDataFrame(scoring_rows, "dates date, sku long"),
        spark.createDataFrame(
            sales, "dates date, sku long, price double, num_purchases long"
        ),
    )
    result.explain()
    assert_same_rows(
        result, [(*row, *compute_expected_lags(*row)) for row in scoring_rows]
    )
    assert re.search(
        r"Window \[lag.* Filter .* Exchange", capsys.readouterr().out, re.DOTALL
    )
