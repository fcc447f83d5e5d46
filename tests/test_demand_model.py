"""Tests for demand model training, early stopping, persistence and scoring."""

import math
import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pricewright.cli import find_jobs
from pricewright.config import parameters_of
from pricewright.functions.metrics import mae, measure
from pricewright.models.boosting import (
    BoostingSettings,
    best_round,
    schedule_fits,
    training_task_count,
    truncate_at_early_stop,
)
from pricewright.models.demand import DemandModel, error_metrics
from pricewright.models.layout import FeatureLayout
from pricewright.operators.features import load_or_build_train_set
from pricewright.operators.one_hot import EncodedTable, Vocabulary
from pricewright.plans.preparation.train_set import build_train_set
from pricewright.sources.schemas import SchemaError
from tests.helpers import assert_same_rows, run_sql_definition

STUMP_SETTINGS = BoostingSettings(
    rounds=3, learning_rate=0.5, max_depth=1, row_share=1, feature_share=1
)


@pytest.fixture(scope="module")
def features(sample_dir):
    """Return the sample train set as a pandas DataFrame with the holdout month flagged."""
    pdf = run_sql_definition(sample_dir, "demand_features").to_pandas()
    return pdf.assign(is_holdout=(pdf.year_num == 2019) & (pdf.month_num == 11))


def make_synthetic_train_set(
    spark, colours=("red", "blue"), label="IF(colour = 'red', 10, 2)"
) -> EncodedTable:
    """Build an encoded train set whose label is a SQL expression the trees can learn."""
    colour = F.get(F.lit(list(colours)), (F.col("id") % len(colours)).cast("int"))
    df = (
        spark.range(0, 600, numPartitions=2)
        .select(
            colour.alias("colour"),
            F.expr("IF(id % 5 = 0, NULL, double(id % 7)) AS price"),
        )
        .withColumn("num_purchases", F.expr(label))
    )
    return Vocabulary.fit(df, ["colour"]).encode(df)


def test_default_settings_configure_full_training_run(spark):
    regressor = BoostingSettings().regressor(1000)
    assert (regressor.getMaxIter(), regressor.getMaxBins()) == (1000, 512)
    assert (
        2 ** regressor.getMaxDepth() == BoostingSettings().as_used().max_leaves == 128
    )
    settings_params = [
        parameters_of(job).get("settings") for job in find_jobs().values()
    ]
    assert {parameter.default for parameter in settings_params if parameter} == {
        BoostingSettings()
    }


def test_max_depth_is_validated_and_effective_depth_is_saved(spark, tmp_path):
    assert BoostingSettings(max_depth=12).regressor(1).getMaxDepth() == 12
    with pytest.raises(ValueError, match="128 leaves"):
        BoostingSettings(max_depth=8, max_leaves=128)
    DemandModel.fit(
        make_synthetic_train_set(spark), None, BoostingSettings(rounds=1)
    ).save(spark, str(tmp_path))
    assert DemandModel.load(spark, str(tmp_path)).settings.max_depth == 7


def test_patience_counts_from_earliest_best_round():
    losses = [5.0, 4.0, 4.0, 4.5, 3.0, 3.5]
    assert (
        truncate_at_early_stop(losses, patience=2) == losses[:4]
        and best_round(losses[:4]) == 2
    )
    assert (
        truncate_at_early_stop(losses, patience=3) == losses and best_round(losses) == 5
    )


def test_trees_can_split_on_missing_values(spark):
    table = make_synthetic_train_set(spark, label="IF(price IS NULL, 9, 1)")
    scored = DemandModel.fit(table, None, STUMP_SETTINGS).predict(table)
    assert scored.agg(*error_metrics()).first().mae == pytest.approx(0)


def test_scoring_resolves_features_by_name(spark):
    model = DemandModel.fit(make_synthetic_train_set(spark), None, STUMP_SETTINGS)
    new_table = make_synthetic_train_set(spark, colours=("amber", "blue", "red"))
    reordered = new_table.with_rows(
        new_table.rows.select("num_purchases", "colour", "price")
    )
    scored = (
        model.predict(reordered)
        .where("colour > 1")
        .select("num_purchases", "prediction")
    )
    assert_same_rows(scored.distinct(), [(2, 2.0), (10, 10.0)])
    with pytest.raises(SchemaError, match="price"):
        model.predict(new_table.with_rows(new_table.rows.drop("price")))


def test_early_stopping_keeps_best_round(spark, tmp_path):
    # Only colour generalises to the holdout, so every tree after the first overfits.
    train = make_synthetic_train_set(
        spark, label="IF(colour = 'red', 10, 2) + nvl(price, 3) - 3"
    )
    holdout = make_synthetic_train_set(spark)
    model = DemandModel.fit(
        train, holdout, replace(STUMP_SETTINGS, rounds=1000, patience=3)
    )
    assert len(model.history["rmse"]) == 4 and model.rounds_kept == 1

    model.save(spark, f"{tmp_path}/new/folder")
    reloaded = DemandModel.load(spark, f"{tmp_path}/new/folder")
    assert (reloaded.rounds_kept, reloaded.settings) == (1, model.settings)
    holdout_rmse = reloaded.predict(holdout).agg(*error_metrics()).first().rmse
    assert holdout_rmse == pytest.approx(model.history["rmse"][0])


def test_training_continues_while_holdout_error_improves(spark, monkeypatch):
    monkeypatch.setattr("pricewright.models.boosting._FEWEST_ROUNDS_TO_TRY", 2)
    table = make_synthetic_train_set(
        spark, label="IF(colour = 'red', 10, 2) * nvl(price, 3)"
    )
    model = DemandModel.fit(table, table, replace(STUMP_SETTINGS, rounds=6, patience=1))
    assert model.rounds_kept == len(model.history["rmse"]) == 6


def test_custom_metric_can_select_best_round(spark):
    table = make_synthetic_train_set(
        spark, label="IF(colour = 'red', 10, 2) * nvl(price, 3)"
    )
    model = DemandModel.fit(
        table, table, replace(STUMP_SETTINGS, rounds=27), mae, also_track=["mae"]
    )
    assert model.history[mae] == pytest.approx(model.history["mae"])
    with pytest.raises(ValueError, match="unknown metric"):
        measure("mape", "label", "prediction")


def test_bundled_and_unbundled_indicators_give_same_model(spark, monkeypatch):
    label = "CASE colour WHEN 'a' THEN 40 WHEN 'b' THEN 17 WHEN 'e' THEN 6 ELSE nvl(price, 1) END"
    table = make_synthetic_train_set(
        spark, colours=("a", "b", "c", "d", "e", ""), label=label
    )
    settings = replace(STUMP_SETTINGS, max_depth=2)
    unbundled = DemandModel.fit(table, None, settings)
    monkeypatch.setattr("pricewright.models.demand._SMALL_FIT_ROWS", 0)
    bundled = DemandModel.fit(table, None, settings)

    assert (bundled.trees.numFeatures, unbundled.trees.numFeatures) == (4, 6)
    assert_same_rows(bundled.predict(table), unbundled.predict(table))
    expected = dict(
        zip(unbundled.layout.names, unbundled.trees.featureImportances.toArray())
    )
    assert bundled.importances() == pytest.approx(expected)
    assert expected["colour_a"] > expected["colour_b"] > expected["colour_e"] > 0


def test_large_fit_uses_small_partitions_across_all_cores(spark):
    task_count = training_task_count(spark, 200_000_000)
    assert task_count >= 800 and task_count % spark.sparkContext.defaultParallelism == 0
    assert training_task_count(spark, 600) == 1


@pytest.fixture
def turns(monkeypatch) -> list[int]:
    """Record the size of each batch of concurrent fits, with no memory budget for a second fit."""
    batch_sizes = []

    def run_and_record(spark, fits):
        batch_sizes.extend([len(fits)] if fits else [])
        return [fit() for fit in fits]

    monkeypatch.setattr("pricewright.models.boosting._ROWS_HELD_PER_CORE", 0)
    monkeypatch.setattr("pricewright.models.boosting.side_by_side", run_and_record)
    return batch_sizes


def test_small_fits_run_concurrently(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(schedule_fits(spark, [(100, barrier.wait)] * 2)) == [0, 1]


def test_candidates_exceeding_memory_budget_are_fitted_sequentially(spark, turns):
    models = DemandModel.fit_each(
        make_synthetic_train_set(spark),
        [replace(STUMP_SETTINGS, rounds=n) for n in (2, 1)],
    )
    assert [model.rounds_kept for model in models] == [2, 1] and turns == [1, 1]


def test_large_fit_reads_and_shuffles_rows_once(spark, monkeypatch):
    monkeypatch.setattr("pricewright.models.demand._SMALL_FIT_ROWS", 0)
    table = make_synthetic_train_set(spark)
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_reads(price):
        rows_read.add(1)
        return price

    instrumented = table.with_rows(table.rows.withColumn("price", count_reads("price")))
    model = DemandModel.fit(instrumented, None, STUMP_SETTINGS)
    assert rows_read.value == table.rows.count()
    assert model.predict(table).agg(*error_metrics()).first().mae == pytest.approx(0)


def test_large_fit_builds_each_feature_vector_once(spark, monkeypatch):
    table = make_synthetic_train_set(spark)
    vectors_built = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def count_vectors(values):
        vectors_built.add(1)
        return values

    monkeypatch.setattr("pricewright.models.demand._SMALL_FIT_ROWS", 0)
    monkeypatch.setattr(
        "pricewright.models.layout.array_to_vector",
        lambda col: array_to_vector(count_vectors(col)),
    )
    model = DemandModel.fit(table, None, STUMP_SETTINGS)
    assert vectors_built.value == table.rows.count()
    assert model.predict(table).agg(*error_metrics()).first().mae == pytest.approx(0)
