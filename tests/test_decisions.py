"""Tests for model-based forecasts and prices, checked against naive reference implementations."""

import math
import random
from dataclasses import replace
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pricewright.models.conversion import ConversionModel
from pricewright.plans.feed.adaptive import adaptive_repricing
from pricewright.plans.forecasting.conversion import purchase_probability_model
from tests import shop
from tests.helpers import assert_same_rows, run_sql_definition

STRATEGY_DEFINITIONS = {
    "min_related": "prices_under_cheapest_rival",
    "max_related": "prices_under_dearest_rival",
    "mean": "prices_at_rival_mean",
}


def test_conversion_model_beats_base_rate_on_holdout_batches(
    spark, sample_dir, tmp_path
):
    result = purchase_probability_model(spark, sample_dir, str(tmp_path))
    offers = run_sql_definition(sample_dir, "quoted_offers").to_pandas()
    scored = result.toPandas()
    assert len(scored) == (offers.batch_idx >= 24).sum()
    assert scored.base_rate[0] == pytest.approx(
        offers.bought[offers.batch_idx < 24].mean()
    )

    def log_loss(probability) -> float:
        return -np.log(
            np.where(scored.bought == 1, probability, 1 - probability)
        ).mean()

    assert log_loss(scored.probability) < log_loss(scored.base_rate) < math.inf
    reloaded = ConversionModel.load(spark, f"{tmp_path}/conversion_model")
    assert_same_rows(reloaded.predict(result.drop("probability")), result)


def test_adaptive_repricing_uses_only_feedback_already_received_in_same_run(
    spark, tmp_path
):
    # Synthetic runs with competitor prices of 100, 120 and 140. Only offers at 90 convert.
    start = shop.utc_timestamp("2019-12-02 08:00")
    request = shop.make_request("2019-12-02", 1, 7)
    feedback = [
        {**request, "price": price, "bought": int(price == 90)}
        for price in (90, 99, 105)
    ]
    tables = {
        "purchases": [],
        "competitor_prices": [(1, 2019, 49, 100.0, 120.0, 140.0, start)],
        "request_batches": [
            (run, batch, start + timedelta(batch), shop.as_records(request))
            for run, batch in product(("prompt", "late"), range(3))
        ],
        "feedback_batches": [
            ("prompt", 0, start + timedelta(hours=2), shop.as_records(*feedback * 20)),
            ("late", 0, start + timedelta(hours=30), shop.as_records(*feedback * 20)),
        ],
        "score_replies": [
            ("prompt", 0, start + timedelta(hours=3), '{"result": 10}'),
            ("prompt", 1, start + timedelta(hours=27), '{"result": 4}'),
        ],
    }
    result = adaptive_repricing(spark, shop.write(tmp_path, tables), exploration=2.0)
    assert_same_rows(
        result.select("run_id", "batch_idx", "strategy", "exploring", "offered_value"),
        [
            ("prompt", 0, "min_related", False, 99.0),
            ("prompt", 1, "min_related", False, 90.0),
            ("prompt", 2, "mean", True, 120.0),
            ("late", 0, "min_related", False, 99.0),
            ("late", 1, "min_related", False, 99.0),
            ("late", 2, "min_related", False, 90.0),
        ],
    )


def test_adaptive_repricing_prices_every_accepted_request_once(spark, messy_shop_dir):
    result = adaptive_repricing(spark, messy_shop_dir)
    request_count = run_sql_definition(
        messy_shop_dir, "feed_priced_at_receipt"
    ).num_rows
    assert tuple(result.agg(F.count("*"), F.sum("requests")).first()) == (
        6,
        request_count,
    )
