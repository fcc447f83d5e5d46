"""Test that task counts scale with input size to limit per-task memory, spill and output."""

import csv
import gzip

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F
from pricewright.operators.daily import add_totals, daily_totals, aggregate_daily_totals
from pricewright.operators.one_hot import EncodedTable
from pricewright.partitioning import full_waves
from pricewright.plans.preparation.steps import join_sales_plan
from pricewright.plans.preparation.train_set import build_train_set
from pricewright.plans.pricing.end_to_end import run_all
from pricewright.plans.upkeep.tables import refresh_train_set
from pricewright.plans.upkeep.till_files import merge_purchase_files
from pricewright.session import BYTES_PER_TASK, PLAIN_CSV_BYTES
from pricewright.sources.inputs import Inputs
from pricewright.streaming import demand
from tests.helpers import assert_same_rows, run_sql_definition


@pytest.fixture
def tight(spark):
    """Return a session with size thresholds low enough to treat the test dataset as large."""
    session = spark.newSession()
    session.conf.set(BYTES_PER_TASK, 1200 // spark.sparkContext.defaultParallelism)
    session.conf.set(PLAIN_CSV_BYTES, 100)
    return session


@pytest.fixture
def assert_spread_out(spark, tight, messy_shop_dir, monkeypatch):
    """Check that a job requests more tasks than cores for a large input, with unchanged results."""

    def check(job) -> None:
        expected = job(spark, messy_shop_dir).toArrow()
        task_counts = []

        def record_and_cap_task_count(session, tasks: float) -> int:
            task_counts.append(full_waves(session, tasks))
            return min(task_counts[-1], 2 * spark.sparkContext.defaultParallelism)

        monkeypatch.setattr(
            "pricewright.partitioning.full_waves", record_and_cap_task_count
        )
        assert_same_rows(job(tight, messy_shop_dir), expected)
        assert task_counts[0] > spark.sparkContext.defaultParallelism

    return check


def test_large_train_set_is_written_as_compressed_csv(tight, messy_shop_dir, tmp_path):
    result = build_train_set(tight, messy_shop_dir, str(tmp_path))
    records = []
    for path in (tmp_path / "train_set").glob("part-*"):
        with gzip.open(path, "rt", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    assert len(records) == result.count()
    assert {record["fincode_F0"] for record in records} == {"0", "1", ""}
    stored_table = EncodedTable.load(tight, f"{tmp_path}/train_set")
    assert_same_rows(
        stored_table.listed(), run_sql_definition(messy_shop_dir, "demand_features")
    )


def test_resumed_run_reuses_compressed_train_set(spark, shop_dir, tmp_path):
    session = spark.newSession()
    session.conf.set(PLAIN_CSV_BYTES, 100)
    run_all(session, shop_dir, str(tmp_path), stop_after="train_set")
    assert {path.suffix for path in (tmp_path / "train_set").glob("part-*")} == {".gz"}
    summary_df = run_all(session, shop_dir, str(tmp_path), stop_after="train_set")
    train_set_row = summary_df.where("output_name = 'train_set'").first()
    assert train_set_row.reused and train_set_row.row_count == len(
        run_sql_definition(shop_dir, "demand_features")
    )


def test_stream_last_price_scales_task_count(assert_spread_out):
    assert_spread_out(demand.stream_last_price)


def test_merge_purchase_files_scales_task_count(assert_spread_out):
    assert_spread_out(merge_purchase_files)


def test_stream_demand_lags_scales_task_count(assert_spread_out):
    assert_spread_out(demand.stream_demand_lags)


def test_stream_daily_demand_scales_task_count(assert_spread_out):
    assert_spread_out(demand.stream_daily_demand)


def test_refresh_train_set_scales_task_count(assert_spread_out):
    assert_spread_out(refresh_train_set)


def test_join_sales_plan_scales_task_count(assert_spread_out):
    assert_spread_out(join_sales_plan)


def test_large_purchase_input_is_repartitioned_before_aggregation(spark):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    session.conf.set(BYTES_PER_TASK, 12_000 // num_cores)
    purchases_df = session.range(0, 6000, 1, 3).selectExpr(
        "DATE '2019-11-05' + int(id DIV 6000) AS dates",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 2000 > 1 THEN id % 2000 END AS sku",
        "IF(id < 2000, NULL, id) AS user_id",
        "IF(id < 4000, 1.5D, NULL) AS price",
    )
    partial_totals_df = daily_totals(purchases_df)
    assert partial_totals_df.rdd.getNumPartitions() >= 4 * num_cores
    assert partial_totals_df.where("sku = 0").count() == 3
    expected = [
        (0, 2000, 3000.0, 2000),
        *((sku, 2, 3.0, 2) for sku in range(3, 2000, 2)),
    ]
    assert_same_rows(aggregate_daily_totals(partial_totals_df).drop("dates"), expected)


def test_stored_totals_task_count_uses_row_count_not_compressed_size(spark, tmp_path):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    session.conf.set(BYTES_PER_TASK, 120_000)
    num_rows = 20_000 * num_cores
    session.range(0, num_rows, 1, 1).selectExpr(
        "DATE '2019-11-01' + int(id % 20) AS dates",
        "id DIV 20 AS sku",
        "1L AS num_purchases",
    ).write.parquet(f"{tmp_path}/totals")
    stored_df = session.read.parquet(f"{tmp_path}/totals")
    merged_df = add_totals(stored_df, stored_df.where("sku = 0"))
    assert (
        max(
            size
            for _, size in merged_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 8000
    )
    assert_same_rows(
        merged_df.groupBy("num_purchases").count(), [(1, num_rows - 20), (2, 20)]
    )


@pytest.fixture
def assert_written_in_shares(spark, shop_dir, tmp_path):
    """Check that each output file holds less than half the rows for a date with many SKUs."""

    def check(job) -> None:
        session, num_skus = spark.newSession(), 40_000
        session.conf.set(BYTES_PER_TASK, 50_000)
        input_paths = {
            "purchases": f"{tmp_path}/purchases",
            "purchase_files": Inputs(spark, shop_dir).path("purchase_files"),
        }
        session.range(num_skus).selectExpr(
            "DATE '2021-03-05' AS dates",
            "id AS sku",
            "id AS user_id",
            "2D AS price",
            "TIMESTAMP '2021-03-06' AS loaded_at",
        ).write.parquet(input_paths["purchases"])
        daily_df = job(session, input_paths, f"{tmp_path}/output").where(
            "dates = '2021-03-05'"
        )
        assert_same_rows(
            daily_df.groupBy("num_purchases", "price").count(), [(1, 2.0, num_skus)]
        )
        output_files = tmp_path.glob("output/*/daily_totals/*/*/*.parquet")
        assert (
            max(parquet.read_metadata(path).num_rows for path in output_files)
            < num_skus / 2
        )

    return check


def test_stream_daily_demand_writes_large_partition_in_parallel(
    assert_written_in_shares,
):
    assert_written_in_shares(demand.stream_daily_demand)


def test_merge_purchase_files_writes_large_partition_in_parallel(
    assert_written_in_shares,
):
    assert_written_in_shares(merge_purchase_files)
