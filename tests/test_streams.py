"""Test that streaming results are independent of input order, batch boundaries and restarts."""

import json

import pyarrow.parquet as pq
import pytest
from pricewright.streaming.alerts import stream_undercut_alerts
from pricewright.streaming.demand import (
    stream_daily_demand,
    stream_demand_lags,
    stream_last_price,
)
from pricewright.streaming.repricing import (
    stream_repricing,
    stream_repricing_live_quotes,
)
from pricewright.streaming.runs import stream_request_feedback_match, stream_run_scores
from tests import shop
from tests.helpers import IncrementalSource, assert_same_rows, run_sql_definition

EXPECTED_STREAM_OUTPUTS = {
    stream_request_feedback_match: ("request_outcomes", "outcomes"),
    stream_repricing_live_quotes: ("live_repricing", "prices"),
}


def make_reply(batch_idx: int, timestamp: str) -> tuple:
    return (
        "run",
        batch_idx,
        shop.utc_timestamp(timestamp),
        shop.as_records(shop.make_request("2019-12-01", 1, 2)),
    )


def test_restart_with_different_strategy_raises(spark, shop_dir, tmp_path):
    stream_repricing(spark, shop_dir, str(tmp_path))
    with pytest.raises(ValueError, match="fitted with"):
        stream_repricing(spark, shop_dir, str(tmp_path), strategy="mean")


def test_stream_result_is_empty_until_first_file_arrives(spark, shop_dir, tmp_path):
    feed = IncrementalSource(shop_dir, tmp_path, "purchases")
    output_dir = f"{tmp_path}/out"
    assert stream_last_price(spark, feed.source, output_dir).count() == 0
    feed.deliver("purchases", *feed.shuffled("purchases", pieces=1))
    result = stream_last_price(spark, feed.source, output_dir)
    assert_same_rows(result, run_sql_definition(shop_dir, "last_priced_days"))
