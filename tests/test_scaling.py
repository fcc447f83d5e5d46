"""Test the query plan properties that determine how jobs scale on large, skewed inputs."""

import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from pricewright.functions.dates import dates_for_week_key
from pricewright.operators.joins import as_of_join
from pricewright.operators.order_statistics import values_at_ranks
from pricewright.operators.ordering import with_descending_rank
from pricewright.operators.pricing import PriceModel
from pricewright.plans.feed import runs
from pricewright.plans.market import position, reactions, rivals
from pricewright.plans.preparation import steps
from pricewright.plans.pricing import cold_start, reports, requests
from pricewright.plans.quality import audits, profiles
from pricewright.plans.sales import demand, performance, prices
from pricewright.session import spark_settings
from tests.helpers import assert_same_rows

# At scale no table is small enough to broadcast.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        steps.train_set,
        requests.price_requests_as_of,
        reports.price_source_coverage,
        reports.coefficient_sweep,
        reports.strategy_backtest,
        rivals.competitor_quotes_carried_forward,
        position.approx_price_ratio_quantiles,
        audits.train_set_coverage,
        cold_start.cold_start_prices,
        reactions.rival_price_reactions,
        runs.run_leaderboard,
        runs.conversion_by_price_gap,
        demand.dense_demand_features,
        demand.promo_uplift,
        prices.price_spells,
        performance.gross_margin_rollup,
        performance.top_skus_per_category,
    ],
)
def test_plan_has_no_broadcast_cross_join_single_partition_or_udf(
    spark, shop_dir, plan_of, job
):
    with spark_settings(spark, NO_BROADCASTS):
        plan = plan_of(job(spark, shop_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Pandas", plan)


def test_pricing_joins_split_skewed_partitions(spark, plan_of):
    requests_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS sku",
        "DATE '2019-12-02' + int(id % 7) AS dates",
        "hash(id) AS user_id",
    )
    quotes_df = spark.range(4000).selectExpr(
        "id DIV 4 AS sku",
        "int(2018 + id % 2) AS year_num",
        "int(48 + id % 4 DIV 2) AS week_num",
        *(f"double(id) AS ret_net_{competitor}_price" for competitor in (1, 2, 3)),
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": 64,
    }
    with spark_settings(spark, NO_BROADCASTS | skew_join_conf):
        priced_df = PriceModel.fit(
            quotes_df, requests_df.withColumn("price", F.lit(1.0))
        ).price(requests_df)
        totals_df = priced_df.agg(
            F.count("price"),
            F.sum("user_id"),
            F.sum("last_train_price"),
            F.sum("price"),
        )
        assert totals_df.collect()[0][0] == 300_000
    assert plan_of(totals_df).count("skew=true") == 2


def test_weekly_dimension_joins_share_one_train_set_shuffle(spark, shop_dir, plan_of):
    with spark_settings(spark, NO_BROADCASTS):
        plan = plan_of(steps.train_set(spark, shop_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(sku#\w+, year_num", plan)) == 0
    assert len(re.findall(r"Exchange hashpartitioning\(sku#", plan)) == 1


def test_values_at_ranks_matches_full_sort(spark):
    rng = random.Random(9)
    rows = [
        (n % 2, rng.choice([0.0, 1.0, rng.gauss(0, 1e3), 1 + n / 1e9]), 2)
        for n in range(600)
    ]
    counts_df = spark.createDataFrame(rows, "key int, value double, count long")
    result = values_at_ranks(
        counts_df, ["key"], F.expr("array(1, 77, 77, total DIV 2, 480, total)")
    )
    sorted_values = [
        sorted([value for row_key, value, _ in rows if row_key == key] * 2)
        for key in (0, 1)
    ]
    expected = [
        [values[rank - 1] for rank in (1, 77, 77, 300, 480, 600)]
        for values in sorted_values
    ]
    assert_same_rows(
        result, [(key, 600, values) for key, values in enumerate(expected)]
    )


def test_top_skus_applies_group_limit_before_shuffle(spark, shop_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(performance.top_skus_per_category(spark, shop_dir)),
    )


def test_sku_lookup_pushes_down_filter_and_prunes_columns(spark, shop_dir, plan_of):
    plan = plan_of(profiles.sku_demand_history(spark, shop_dir, sku=2))
    assert (
        "EqualTo(sku,2)" in plan
        and "struct<dates:date,sku:bigint,user_id:bigint>" in plan
    )


def test_request_date_is_parsed_once(spark, shop_dir, plan_of):
    assert (
        plan_of(reports.requests_priced_below_cost(spark, shop_dir)).count("RLIKE") == 1
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_matches_linear_search(spark, inclusive):
    rng = random.Random(5)
    key_times = [(key, time) for key in (1, 2, None) for time in (None, *range(12))]
    history = [
        (*key_time, rng.choice([None, rng.random()]))
        for key_time in rng.sample(key_times, 18)
    ]

    def get_latest_value(key, time):
        if key is None or time is None:
            return None
        candidates = [row for row in history if row[0] == key and row[1] is not None]
        return max(
            (row for row in candidates if row[1] < time + inclusive), default=[None]
        )[-1]

    left_df = spark.createDataFrame(key_times, "key int, time int")
    history_df = spark.createDataFrame(history, "key int, time int, value double")
    joined_df = as_of_join(
        left_df, history_df, ["key"], time="time", inclusive=inclusive
    )
    assert_same_rows(
        joined_df, [(*key_time, get_latest_value(*key_time)) for key_time in key_times]
    )


def test_range_partitioned_rank_matches_brute_force(spark):
    rng = random.Random(7)
    scores = [
        rng.choice([None, 1.0, 0.0, -0.0, round(rng.gauss(0, 9), 1)])
        for _ in range(900)
    ]
    non_null_scores = [score for score in scores if score is not None]
    scores_df = spark.createDataFrame(enumerate(scores), "id int, score double")
    ranked_df = with_descending_rank(scores_df, "score", "rank", ranges=8).select(
        "id", "rank"
    )
    ranks = (
        None if score is None else 1 + sum(other > score for other in non_null_scores)
        for score in scores
    )
    assert_same_rows(ranked_df, enumerate(ranks))


def test_dates_for_week_key_matches_python_calendar(spark):
    days = [date(2015, 1, 1) + timedelta(offset) for offset in range(2922)]
    week_keys = [(year, week) for year in range(2015, 2023) for week in range(55)]
    weeks_df = spark.createDataFrame(week_keys, "year_num int, week_num int")
    expected = [(day.year, day.isocalendar().week, day) for day in days]
    assert_same_rows(
        weeks_df.withColumn("day", F.explode(dates_for_week_key())), expected
    )
