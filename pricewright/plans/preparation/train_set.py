"""Build and split the train set for the demand model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricewright.concurrency import side_by_side
from pricewright.functions.columns import quoted
from pricewright.functions.dates import Month
from pricewright.models.demand import HOLDOUT_MONTH, split_holdout
from pricewright.operators.features import (
    IDENTIFIERS,
    LABEL,
    Dimensions,
    build_features,
    load_or_build_train_set,
)
from pricewright.operators.one_hot import EncodedTable
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import save_table
from pricewright.sources.schemas import DAY_KEY


def build_train_set(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    file_format: str = "csv",
    source_spelling: bool = False,
) -> DataFrame:
    """Build daily demand features for every SKU from the six input tables.

    Each row has the day's demand and mean price; the matching catalog attributes, competitor
    prices, promotion, sales plan and cost; its price relative to competitors; and seven lags of
    price and demand. Overwrites `train_set`; CSV output has a 0/1 column per indicator.
    `source_spelling` uses the column names `SKU`, `year`, `month` and `day`.
    """
    inputs = Inputs(spark, source)
    path = f"{resolve_output_folder(spark, output_dir)}/train_set"
    train_set = build_features(inputs["purchases"], Dimensions.of(inputs))
    if file_format == "parquet":
        return train_set.save(path, file_format, source_spelling).listed()
    # Materializing the narrow rows is cheaper than reading the wide text output back.
    train_set = train_set.materialized()
    train_set.save(path, file_format, source_spelling)
    return train_set.listed()


def holdout_split(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    holdout: Month = HOLDOUT_MONTH,
) -> DataFrame:
    """Write labels and features to `holdout/train` and `holdout/validation` for use by any model.

    The holdout month is the validation split and the rest is the train split. Nulls are not
    imputed; the result reports each saved row's split and null feature count.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/holdout"
    splits = split_holdout(
        load_or_build_train_set(Inputs(spark, source)).materialized(), holdout
    )
    writes = (
        partial(_save_split, split, folder, name)
        for name, split in zip(("train", "validation"), splits)
    )
    train, validation = side_by_side(spark, writes)
    return train.unionByName(validation)


def select_label_and_features(train_set: EncodedTable) -> DataFrame:
    """Select the SKU-day key, label and features in that order, with a 0/1 column per indicator."""
    wide_df = train_set.wide()
    feature_cols = [
        quoted(name) for name in wide_df.columns if name not in (LABEL, *IDENTIFIERS)
    ]
    return wide_df.selectExpr(*DAY_KEY, LABEL, *feature_cols)


def _save_split(side: EncodedTable, folder: str, name: str) -> DataFrame:
    saved_df = save_table(select_label_and_features(side), f"{folder}/{name}")
    feature_cols = [
        column for column in saved_df.columns if column not in (*DAY_KEY, LABEL)
    ]
    # A row's indicators are either all null or all non-null, so only the first is read back.
    indicator_cols = [
        column for column in feature_cols if column not in side.rows.columns
    ]
    weights = {column: 1 for column in feature_cols if column not in indicator_cols}
    weights |= dict.fromkeys(indicator_cols[:1], len(indicator_cols))
    null_count_sql = " + ".join(
        f"IF({quoted(column)} IS NULL, {weights[column]}, 0)" for column in weights
    )
    return saved_df.selectExpr(
        *DAY_KEY,
        f"'{name}' AS split_name",
        f"{LABEL} AS label_value",
        f"{len(feature_cols)} AS feature_count",
        f"{null_count_sql} AS null_features",
    )
