"""Tests for profiling and lookup behaviour not covered by the SQL definitions."""

import pytest

from pricewright.operators.one_hot import Vocabulary
from pricewright.plans.quality import profiles
from tests.helpers import assert_same_rows, collect_rows
from tests.shop import day


def test_empty_table_profiles_have_zero_counts(spark, empty_shop_dir):
    column_stats = collect_rows(profiles.profile_inputs(spark, empty_shop_dir))
    assert len(column_stats) == 34 and {row[2:] for row in column_stats} == {(0, 0, 0)}
    feature_stats = collect_rows(profiles.profile_train_set(spark, empty_shop_dir))
    assert len(feature_stats) == 39 and {row[1:] for row in feature_stats} == {
        (0, 0, None, None, None)
    }


def test_column_cardinality_for_selected_table(spark, shop_dir):
    counts = profiles.column_cardinality(spark, shop_dir, table="price_requests")
    assert_same_rows(
        counts, [("dates", 4), ("sku", 3), ("user_id", 6), ("batch_idx", 2)]
    )


def test_demand_history_for_selected_sku(spark, shop_dir):
    history = profiles.sku_demand_history(spark, shop_dir, sku=2)
    assert_same_rows(
        history, [(day("2019-11-04"), 2, 1, None), (day("2019-12-30"), 2, 1, 1)]
    )


def test_head_and_tail_sort_nulls_last(spark, shop_dir):
    assert [row.price for row in profiles.head_rows(spark, shop_dir).take(2)] == [
        100,
        110,
    ]
    assert [
        row.price for row in profiles.tail_rows(spark, shop_dir, count=2).collect()
    ] == [60, 70]


def test_vocabulary_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="over 10 values"):
        Vocabulary.fit(spark.range(11), ["id"], max_indicators=10)
