"""Tests for reading inputs by column name and writing job outputs."""

import csv
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError

from pricewright.operators.features import load_or_build_train_set
from pricewright.operators.one_hot import EncodedTable
from pricewright.plans.preparation.catalog import prepare_sku_catalog
from pricewright.plans.preparation.exports import (
    export_daily_demand_sorted,
    export_table,
)
from pricewright.plans.preparation.steps import one_hot_encode
from pricewright.plans.preparation.train_set import build_train_set, holdout_split
from pricewright.plans.pricing.requests import (
    fit_price_model,
    price_requests,
    price_with_saved_model,
)
from pricewright.plans.quality.audits import validate_purchases
from pricewright.plans.upkeep.landing import land_source_exports
from pricewright.session import MAX_INDICATORS, spark_settings
from pricewright.sources import files
from pricewright.sources.inputs import Inputs
from pricewright.sources.outputs import load_table, save_table
from pricewright.sources.schemas import (
    FEATURE_INPUTS,
    SCHEMAS,
    SOURCE_COLUMN_ALIASES,
    SchemaError,
)
from pricewright.streaming.demand import stream_last_price
from tests import shop
from tests.helpers import (
    assert_same_rows,
    run_sql_definition,
    input_paths,
    collect_rows,
)


def write_csv(path: Path, header: list[str], rows: list[tuple]) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def read_csv_folder(folder: Path) -> list[dict[str, str]]:
    """Read the records from a folder's CSV files in file name order, without Spark."""
    records = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


@pytest.fixture
def csv_shop_dir(tmp_path) -> str:
    """Write the dirty shop tables as CSV, with source column names and reversed column order."""
    source_names = {name: alias for alias, name in SOURCE_COLUMN_ALIASES.items()}
    for table in (*FEATURE_INPUTS, "price_requests"):
        header = [source_names.get(name, name) for name in SCHEMAS[table].declared]
        write_csv(
            tmp_path / f"{table}.csv",
            header[::-1],
            [row[::-1] for row in shop.DIRTY_TABLES[table]],
        )
    return str(tmp_path)


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (prepare_sku_catalog, "encoded_catalog"),
        (build_train_set, "demand_features"),
        (fit_price_model, "price_model_tables"),
    ],
)
def test_csv_inputs_give_same_result(
    spark, csv_shop_dir, messy_shop_dir, job, definition
):
    assert_same_rows(
        job(spark, csv_shop_dir), run_sql_definition(messy_shop_dir, definition)
    )


def test_csv_keeps_codes_as_strings_and_infers_extra_column_types(spark, tmp_path):
    header = [*SCHEMAS["sku_catalog"].declared, "weight.kg"]
    row = ("7.0", "01", "U", "a", "b", "V", "007", "2019-01-01", "NaN", "1.5")
    inputs = Inputs(
        spark, {"sku_catalog": write_csv(tmp_path / "c.csv", header, [row])}
    )
    expected = (7, "01", "U", "a", "b", "V", "007", shop.day("2019-01-01"), None, 1.5)
    assert collect_rows(inputs["sku_catalog"]) == [expected]


def test_csv_files_with_different_column_orders_are_rejected(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv", ["dates", "SKU", "user", "price"], [("2019-01-01", 1, 2, 3)]
    )
    write_csv(
        tmp_path / "b.csv", ["dates", "user", "SKU", "price"], [("2019-01-01", 2, 1, 3)]
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        Inputs(spark, {"purchases": str(tmp_path)})["purchases"].collect()


def test_missing_table_or_column_fails(spark, tmp_path):
    path = write_csv(
        tmp_path / "p.csv", ["dates", "SKU", "price"], [("2019-01-01", 1, 3)]
    )
    with pytest.raises(SchemaError, match="user_id"):
        Inputs(spark, {"purchases": path}).open("purchases")
    with pytest.raises(FileNotFoundError, match="promo_weeks"):
        Inputs(spark, tmp_path).open("promo_weeks")


@pytest.mark.parametrize(
    "name", ["plan_units", "Price", "promo_price", "price_lag3", "month_num"]
)
def test_extra_column_name_collision_fails(spark, shop_dir, name):
    promos = Inputs(spark, shop_dir)["promo_weeks"].selectExpr("*", f"1 AS {name}")
    with pytest.raises(SchemaError, match=name):
        build_train_set(spark, input_paths(shop_dir) | {"promo_weeks": promos})


def test_extra_columns_pass_through_and_load_timestamps_are_dropped(spark, shop_dir):
    promos = Inputs(spark, shop_dir)["promo_weeks"].selectExpr(
        "*", "'tv' AS `ad.channel`"
    )
    train_set = build_train_set(spark, input_paths(shop_dir) | {"promo_weeks": promos})
    assert "loaded_at" not in train_set.columns
    assert train_set.where("discount IS NOT NULL").first()["ad.channel"] == "tv"


def test_prepared_catalog_file_has_ordered_indicator_columns(
    spark, messy_shop_dir, tmp_path
):
    prepare_sku_catalog(spark, messy_shop_dir, str(tmp_path))
    records = read_csv_folder(tmp_path / "prepared_catalog")
    assert list(records[0]) == [
        *("sku", "creation_date", "expiration_date", "creation_expiration_days"),
        *("fincode_F0", "fincode_F1", "fincode_F9", "fincode_f0__2"),
        *("ui1_code_U0", "ui1_code_U0 ", "ui1_code_U9", "ui1_code_u0__2"),
        *(
            "vendor_ V0",
            "vendor_V0",
            'vendor_W, "X" & `Y`',
            "vendor_Ze\N{COMBINING ACUTE ACCENT}",
        ),
        *(
            "vendor_Z\xe9",
            "brand_code_007",
            "brand_code_7",
            "brand_code_B0",
            "brand_code_B0.5",
        ),
    ]
    sku_record = next(record for record in records if record["sku"] == "2")
    assert "".join(list(sku_record.values())[4:]) == "0100" + "1000" + "00000" + "0010"


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_saved_train_set_overwrites_previous_output_and_round_trips(
    spark, shop_dir, messy_shop_dir, tmp_path, file_format
):
    for source in (shop_dir, messy_shop_dir):
        build_train_set(spark, source, str(tmp_path), file_format=file_format)
    saved = EncodedTable.load(spark, f"{tmp_path}/train_set")
    assert_same_rows(
        saved.listed(), run_sql_definition(messy_shop_dir, "demand_features")
    )


def test_externally_prepared_catalog_is_accepted(spark, shop_dir, tmp_path):
    header = [
        "SKU",
        "creation_date",
        "expiration_date",
        "creation_expiration_days",
        "vendor_V0",
    ]
    path = write_csv(
        tmp_path / "c.csv", header, [(1, "2019-01-01", "2020-01-01", 365, 1)]
    )
    train_set = load_or_build_train_set(
        Inputs(spark, input_paths(shop_dir) | {"prepared_catalog": path})
    )
    for df in (train_set.wide(), train_set.listed()):
        assert_same_rows(df.select("sku", "vendor_V0").distinct(), [(1, 1), (2, None)])


def test_train_and_validation_splits_are_saved_with_same_schema(
    spark, shop_dir, tmp_path
):
    holdout_split(spark, shop_dir, str(tmp_path))
    train, validation = (
        load_table(spark, f"{tmp_path}/holdout/{split}")
        for split in ("train", "validation")
    )
    assert train.dtypes == validation.dtypes and "vendor_V0" in train.columns
    assert (train.count(), validation.count()) == (2, 3)


def test_export_is_globally_sorted_across_part_files(spark, small_sample_dir, tmp_path):
    multi_file_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.maxRecordsPerFile": 200,
    }
    with spark_settings(spark, multi_file_conf):
        exported = export_daily_demand_sorted(spark, small_sample_dir, str(tmp_path))
        assert_same_rows(
            exported, run_sql_definition(small_sample_dir, "numbered_daily_demand")
        )
    keys = [
        (row["dates"], int(row["sku"]))
        for row in read_csv_folder(tmp_path / "daily_demand")
    ]
    assert (
        keys == sorted(keys)
        and len(list((tmp_path / "daily_demand").glob("*.csv"))) > 8
    )


@pytest.mark.parametrize("table", shop.DIRTY_TABLES)
def test_csv_round_trip_is_lossless(spark, messy_shop_dir, tmp_path, table):
    expected = Inputs(spark, messy_shop_dir)[table].toArrow()
    assert_same_rows(
        export_table(spark, messy_shop_dir, str(tmp_path), table=table), expected
    )
    assert_same_rows(Inputs(spark, tmp_path / "exports")[table], expected)


def test_export_round_trips_source_column_names_date_format_and_microseconds(
    spark, tmp_path
):
    row = (
        shop.day("2019-03-04"),
        1,
        2,
        3.0,
        shop.utc_timestamp("2019-03-05 03:04:05.123456"),
    )
    source = shop.write(tmp_path / "in", {"purchases": [row]})
    exported = export_table(
        spark, source, str(tmp_path), source_spelling=True, date_format="dd.MM.yyyy"
    )
    (record,) = read_csv_folder(tmp_path / "exports/purchases")
    assert list(record.items())[:3] == [
        ("dates", "04.03.2019"),
        ("SKU", "1"),
        ("user", "2"),
    ]

    def read_export(date_format: str) -> list[tuple]:
        input_spec = {
            "path": f"{tmp_path}/exports/purchases",
            "date_format": date_format,
        }
        return collect_rows(Inputs(spark, {"purchases": input_spec})["purchases"])

    assert collect_rows(exported) == read_export("dd.MM.yyyy") == [row]
    with pytest.raises(Exception, match="unreadable date: 04.03.2019"):
        read_export("MM/dd/yyyy")


def test_train_set_with_source_column_names_round_trips(spark, shop_dir, tmp_path):
    build_train_set(spark, shop_dir, str(tmp_path), source_spelling=True)
    assert {"SKU", "year", "month", "day"} <= read_csv_folder(tmp_path / "train_set")[
        0
    ].keys()
    saved = EncodedTable.load(spark, f"{tmp_path}/train_set")
    assert_same_rows(saved.listed(), run_sql_definition(shop_dir, "demand_features"))


def test_csv_with_source_column_names_can_be_streamed(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv", ["price", "dates", "SKU", "user"], [(3, "2019-01-01", 1, 2)]
    )
    result = stream_last_price(spark, {"purchases": str(tmp_path)})
    assert collect_rows(result) == [(1, shop.day("2019-01-01"), 3.0, 1)]


def test_indicator_prefix_and_limit_are_configurable(spark, shop_dir):
    assert one_hot_encode(spark, shop_dir).columns[-2:] == ["fincode_F0", "fincode_F1"]
    assert one_hot_encode(spark, shop_dir, prefix="").columns[-2:] == ["_F0", "_F1"]
    limited_session = spark.newSession()
    limited_session.conf.set(MAX_INDICATORS, 1)
    with pytest.raises(ValueError, match=MAX_INDICATORS):
        one_hot_encode(limited_session, shop_dir)


@pytest.mark.parametrize("job", [build_train_set, holdout_split])
def test_purchases_are_read_once(spark, shop_dir, job):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    purchases = Inputs(spark, shop_dir)["purchases"]
    source = input_paths(shop_dir) | {
        "purchases": purchases.mapInArrow(count_reads, purchases.schema)
    }
    assert len(job(spark, source).collect()) == 5 and rows_read.value == len(
        shop.CLEAN_TABLES["purchases"]
    )


def test_edge_case_strings_round_trip_through_csv(spark, tmp_path):
    rows = [(1, ' a,"b"\\ '), (2, "two\nlines"), (3, None), (4, ""), (5, "a\r\nb\r")]
    saved = save_table(
        spark.createDataFrame(rows, "n int, text string"), f"{tmp_path}/t", "csv"
    )
    assert_same_rows(saved, rows)


def test_requests_are_either_priced_or_quarantined(spark, messy_shop_dir, tmp_path):
    price_requests(spark, messy_shop_dir, str(tmp_path))
    rejected = load_table(spark, f"{tmp_path}/rejected_requests")
    assert_same_rows(
        rejected, [row for row in shop.DIRTY_TABLES["price_requests"] if row[-1] == 3]
    )


def test_unknown_strategy_is_rejected_before_anything_is_written(
    spark, shop_dir, tmp_path
):
    with pytest.raises(ValueError, match="unknown strategy"):
        price_requests(spark, shop_dir, str(tmp_path), strategy="median")
    assert not list(tmp_path.iterdir())


def test_saved_price_model_does_not_require_training_inputs(spark, shop_dir, tmp_path):
    fit_price_model(spark, shop_dir, str(tmp_path), strategy="mean")
    fit_price_model(spark, shop_dir, str(tmp_path), strategy="max_related")
    requests_only = {"price_requests": input_paths(shop_dir)["price_requests"]}
    priced = price_with_saved_model(
        spark, requests_only, price_model_dir=f"{tmp_path}/price_model"
    )
    assert_same_rows(priced, run_sql_definition(shop_dir, "prices_under_dearest_rival"))


def test_validation_writes_every_purchase_once(spark, messy_shop_dir, tmp_path):
    flagged = validate_purchases(spark, messy_shop_dir, str(tmp_path))
    checked = load_table(spark, f"{tmp_path}/checked_purchases")
    assert_same_rows(
        checked.drop("problems", "status"), Inputs(spark, messy_shop_dir)["purchases"]
    )
    assert (
        0
        < flagged.count()
        == checked.where("status = 'quarantined'").count()
        < checked.count()
    )


def test_save_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            save_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_save_table_does_not_overwrite_its_input(spark, tmp_path):
    saved = save_table(spark.range(3), f"{tmp_path}/numbers")
    with pytest.raises(FileExistsError, match="an input"):
        save_table(saved.where("id > 0"), f"{tmp_path}/numbers")
    assert saved.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(cluster_session)


def test_scratch_folders_are_created_under_shared_folder(spark):
    first = files.create_scratch_folder(spark)
    second = files.create_scratch_folder(spark)
    assert first != second and second.startswith(files.get_shared_folder(spark))


def test_landed_exports_are_readable_by_downstream_jobs(
    spark, csv_shop_dir, messy_shop_dir, tmp_path
):
    totals = land_source_exports(spark, csv_shop_dir, f"{tmp_path}/out")
    sku_totals = totals.where("table_name = 'purchases' AND sku = 2").first()
    assert sku_totals.header == ["loaded_at", "price", "user", "SKU", "dates"]
    assert sku_totals[3:8] == (
        3,
        1,
        shop.day("2019-11-04"),
        shop.day("2019-12-30"),
        180.0,
    )
    result = fit_price_model(spark, f"{tmp_path}/out/landed")
    assert_same_rows(result, run_sql_definition(messy_shop_dir, "price_model_tables"))
