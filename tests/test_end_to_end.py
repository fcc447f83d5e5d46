"""End-to-end tests for the CLI, JSON config files and resumable pipeline runs."""

import json
from unittest.mock import patch

import pytest

from pricewright import cli
from pricewright.operators.one_hot import EncodedTable
from pricewright.plans.pricing.end_to_end import run_all
from pricewright.sources import files
from pricewright.sources.outputs import load_table
from pricewright.sources.schemas import SchemaError
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    run_sql_definition,
    input_paths,
)


@pytest.fixture
def command(spark):
    with patch.object(cli, "build_session", return_value=spark):
        yield lambda *arguments: cli.main([str(argument) for argument in arguments])


def test_cli_builds_train_set_from_config_paths(
    spark, command, messy_shop_dir, tmp_path
):
    config = {
        "inputs": input_paths(messy_shop_dir),
        "output_dir": str(tmp_path),
        "strategy": "mean",
    }
    (tmp_path / "run.json").write_text(json.dumps(config))
    command("build_train_set", "--config", tmp_path / "run.json")
    saved = EncodedTable.load(spark, f"{tmp_path}/train_set")
    assert_same_rows(
        saved.listed(), run_sql_definition(messy_shop_dir, "demand_features")
    )


def test_cli_applies_overrides_and_saves_result(spark, command, shop_dir, tmp_path):
    save_args = ("--save", tmp_path / "prices", "--format", "json")
    command(
        "price_requests", "--inputs", shop_dir, "--set", "strategy=mean", *save_args
    )
    saved = load_table(spark, f"{tmp_path}/prices")
    assert_same_rows(saved, run_sql_definition(shop_dir, "prices_at_rival_mean"))


def test_cli_lists_and_describes_jobs(command, capsys):
    command()
    command("stream_repricing", "--describe")
    stdout = capsys.readouterr().out
    assert "plan_attainment" in stdout and "coefficient = 0.99" in stdout


@pytest.mark.parametrize(
    "arguments",
    [["no_such_job"], ["price_spells"], ["price_spells", "--inputs=x", "--set=sku=1"]],
)
def test_cli_exits_on_invalid_arguments(command, arguments):
    with pytest.raises(SystemExit):
        command(*arguments)


def test_resume_rebuilds_partial_output_and_reuses_completed_outputs(
    spark, messy_shop_dir, tmp_path
):
    original_publish = files.publish_json

    def crash_on_last_price(spark, path, document):
        if "/last_price/" in path:
            raise SimulatedCrash
        original_publish(spark, path, document)

    with patch.object(files, "publish_json", crash_on_last_price), pytest.raises(
        SimulatedCrash
    ):
        run_all(spark, messy_shop_dir, str(tmp_path))
    train_set_files = set((tmp_path / "train_set").iterdir())
    outputs = run_all(spark, messy_shop_dir, str(tmp_path))

    assert set((tmp_path / "train_set").iterdir()) == train_set_files
    reused = {row.output_name for row in outputs.where("reused").collect()}
    assert reused == {"prepared_catalog", "train_set", "rival_stats"}
    priced = load_table(spark, f"{tmp_path}/priced_requests")
    assert_same_rows(
        priced, run_sql_definition(messy_shop_dir, "prices_under_cheapest_rival")
    )
    train_set = EncodedTable.load(spark, f"{tmp_path}/train_set")
    assert_same_rows(
        train_set.listed(), run_sql_definition(messy_shop_dir, "demand_features")
    )
    with pytest.raises(ValueError, match="another strategy"):
        run_all(spark, messy_shop_dir, str(tmp_path), coefficient=0.9)


def test_invalid_input_fails_before_anything_is_written(spark, shop_dir, tmp_path):
    paths = input_paths(shop_dir)
    with pytest.raises(FileNotFoundError):
        run_all(spark, paths | {"price_requests": f"{shop_dir}/missing"}, str(tmp_path))
    with pytest.raises(SchemaError):
        run_all(spark, paths | {"price_requests": paths["sales_plan"]}, str(tmp_path))
    assert not list(tmp_path.iterdir())
