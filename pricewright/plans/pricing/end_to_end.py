"""Resumable end-to-end pipeline from raw inputs to priced requests."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.config import run_job_from_config_file
from pricewright.functions.strategies import (
    DEFAULT_COEFFICIENT,
    DEFAULT_STRATEGY,
    Strategy,
)
from pricewright.operators.catalog import prepare_catalog
from pricewright.operators.features import Dimensions, build_features
from pricewright.operators.joins import union_all
from pricewright.operators.one_hot import EncodedTable
from pricewright.operators.pricing import (
    PriceModel,
    filter_valid_requests,
    select_submission_columns,
    rejected_requests,
)
from pricewright.sources import files
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import is_saved, load_table, save_table
from pricewright.sources.schemas import FEATURE_INPUTS

_INPUTS = (*FEATURE_INPUTS, "price_requests")


def run_all(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strategy: str = DEFAULT_STRATEGY,
    coefficient: float = DEFAULT_COEFFICIENT,
    stop_after: str | None = None,
) -> DataFrame:
    """Prepare the catalog, build the train set, fit the price model and price the requests.

    Each stage reads the saved outputs of earlier stages. Rerunning with the same folder reuses
    completed outputs and rebuilds partially written ones. `stop_after` names the last output to
    build. Returns each output's row and SKU counts and whether it was reused.
    """
    inputs = Inputs(spark, source)
    pricing_strategy = Strategy(strategy, coefficient)
    inputs.open(*_INPUTS)
    folder = files.resolve_output_folder(spark, output_dir)
    stages = _build_stages(inputs, folder, pricing_strategy)
    if stop_after is not None and stop_after not in stages:
        raise ValueError(f"unknown output {stop_after!r}; use one of {list(stages)}")
    _register_run(
        spark,
        folder,
        {
            "strategy": asdict(pricing_strategy),
            "inputs": {name: inputs.path(name) for name in _INPUTS},
        },
    )

    summaries = []
    for name, build in stages.items():
        path = f"{folder}/{name}"
        reused = is_saved(spark, path)
        if not reused:
            build(path)
        summaries.append(_summarize_output(load_table(spark, path), name, reused))
        if name == stop_after:
            break
    return union_all(summaries)


def rehearse_restart(
    spark: SparkSession,
    source: Source,
    *,
    strategy: str = DEFAULT_STRATEGY,
    coefficient: float = DEFAULT_COEFFICIENT,
    stop_after: str = "train_set",
) -> DataFrame:
    """Run the pipeline from a JSON config, stop once `stop_after` is saved, and resume.

    Tests recovery in a scratch folder on the cluster's own storage. Returns the summary of the
    resumed run, which shows which outputs were reused.
    """
    inputs = Inputs(spark, source)
    folder = files.create_scratch_folder(spark)
    config = {
        "inputs": {name: inputs.path(name) for name in _INPUTS},
        "output_dir": f"{folder}/outputs",
        "strategy": strategy,
        "coefficient": coefficient,
    }
    config_path = f"{folder}/config.json"
    files.publish_json(spark, config_path, config)
    run_job_from_config_file(spark, run_all, config_path, stop_after=stop_after)
    return run_job_from_config_file(spark, run_all, config_path)


def _build_stages(
    inputs: Inputs, folder: str, strategy: Strategy
) -> dict[str, Callable[[str], object]]:
    """Map each output name to the function that writes it to a path, in execution order."""
    spark = inputs.spark
    requests = inputs["price_requests"]
    model = PriceModel.of(inputs, strategy)
    metadata = asdict(strategy)

    def write_train_set(path: str) -> None:
        catalog = EncodedTable.load(spark, f"{folder}/prepared_catalog")
        build_features(inputs["purchases"], Dimensions.of(inputs, catalog)).save(
            path, "csv"
        )

    def write_priced_requests(path: str) -> None:
        tables = (
            load_table(spark, f"{folder}/{name}")
            for name in ("rival_stats", "last_price")
        )
        priced = PriceModel(strategy, *tables).price(filter_valid_requests(requests))
        save_table(select_submission_columns(priced), path)

    return {
        "prepared_catalog": lambda path: prepare_catalog(inputs["sku_catalog"]).save(
            path, "csv"
        ),
        "train_set": write_train_set,
        "rival_stats": lambda path: save_table(model.rival_stats, path, notes=metadata),
        "last_price": lambda path: save_table(model.last_price, path, notes=metadata),
        "priced_requests": write_priced_requests,
        "rejected_requests": lambda path: save_table(rejected_requests(requests), path),
    }


def _register_run(spark: SparkSession, folder: str, run_config: dict) -> None:
    """Record the run config, or check it against the saved one to avoid reusing other outputs."""
    path = f"{folder}/_run.json"
    if not files.is_file(spark, path):
        files.publish_json(spark, path, run_config)
    elif files.read_json(spark, path) != run_config:
        raise ValueError(
            f"{folder} belongs to a run with other inputs or another strategy"
        )


def _summarize_output(df: DataFrame, name: str, reused: bool) -> DataFrame:
    return df.agg(
        F.lit(name).alias("output_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("sku").alias("sku_count"),
        F.lit(reused).alias("reused"),
    )
