"""SKU-day demand features, shared by training and scoring."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import quoted
from pricewright.functions.rivals import (
    competitor_price_diffs,
    competitor_price_ratios,
    competitor_price_stats,
)
from pricewright.operators.catalog import prepare_catalog
from pricewright.operators.daily import (
    daily_demand,
    lag_specs,
    with_calendar,
    with_lags,
)
from pricewright.operators.lookups import deduplicate_by_key
from pricewright.operators.one_hot import EncodedTable, Vocabulary
from pricewright.operators.scope import Scope
from pricewright.partitioning import repartition_by_sku, scan_partition_count
from pricewright.sources.inputs import Inputs
from pricewright.sources.outputs import is_saved
from pricewright.sources.schemas import (
    DAY_KEY,
    PERIOD_KEYS,
    SchemaError,
    payload_columns,
)

LABEL = "num_purchases"

# Identifier and date columns of the training set, excluded from the model's features.
IDENTIFIERS = ("dates", "sku", "creation_date", "expiration_date")

DIMENSION_KEYS = {"sku_catalog": ["sku"], **PERIOD_KEYS}

_JOIN_ORDER = (
    "sku_catalog",
    "competitor_prices",
    "promo_weeks",
    "wholesale_costs",
    "sales_plan",
)

_LEADING_COLUMNS = (*DAY_KEY, LABEL, "year_num", "month_num", "day_num", "week_num")


def promo_amount() -> dict[str, Column]:
    """Return price times discount, which is the discount amount, not the discounted price."""
    return {"promo_price": F.expr("price * discount")}


def age_days() -> dict[str, Column]:
    return {"date_creation_date": F.datediff("dates", "creation_date")}


def days_to_expiry() -> dict[str, Column]:
    return {"expiration_dates_date": F.datediff("expiration_date", "dates")}


def with_derived_features(df: DataFrame) -> DataFrame:
    """Add features derived from each row's price and dimension columns, without a shuffle."""
    price_stats = competitor_price_stats()
    derived = (
        competitor_price_diffs()
        | competitor_price_ratios()
        | promo_amount()
        | age_days()
        | days_to_expiry()
    )
    _validate_unique_columns([*df.columns, *price_stats, *derived])
    return df.withColumns(price_stats).withColumns(derived)


@dataclass(frozen=True)
class Dimensions:
    """Dimension tables keyed by name: the encoded catalog and the four period tables."""

    tables: Mapping[str, DataFrame]
    vocabulary: Vocabulary

    @classmethod
    def of(cls, inputs: Inputs, catalog: EncodedTable | None = None) -> "Dimensions":
        inputs.open(*PERIOD_KEYS)
        catalog = catalog or prepared_catalog(inputs)
        tables = {"sku_catalog": catalog.rows} | {
            name: inputs[name] for name in PERIOD_KEYS
        }
        return cls(tables, catalog.vocabulary)

    def payload(self, name: str) -> list[str]:
        return payload_columns(self.tables[name], DIMENSION_KEYS[name])

    def within(self, scope: Scope) -> "Dimensions":
        """Filter each dimension at scan time to the rows that can match the scope."""
        tables = {
            name: scope.narrow(self.tables[name], key)
            for name, key in DIMENSION_KEYS.items()
        }
        return Dimensions(tables, self.vocabulary)

    def one_row_per_key(self) -> "Dimensions":
        """Deduplicate each dimension by join key, as scoring requires one row per SKU-day.

        The greatest row per key is kept, which selects the highest cost and sales target.
        """
        tables = {
            name: deduplicate_by_key(self.tables[name].drop("loaded_at"), key)
            for name, key in DIMENSION_KEYS.items()
        }
        return Dimensions(tables, self.vocabulary)

    def attach_to(self, sku_days: DataFrame) -> DataFrame:
        """Add the calendar fields and join all five dimensions."""
        df = with_calendar(sku_days)
        for name in _JOIN_ORDER:
            df = join_dimension(df, self.tables[name], name)
        return df


def join_dimension(sku_days: DataFrame, dimension: DataFrame, name: str) -> DataFrame:
    """Left join a dimension's payload. Unmatched rows get nulls and duplicate keys fan out.

    The sort-merge join uses only SKU as its key and filters by period within each SKU's rows, whose
    count is bounded by the calendar. Input already partitioned and sorted by SKU, as it is after
    computing lags, needs no further shuffle or sort across any number of these joins, and no task
    holds an entire dimension in memory.
    """
    key = DIMENSION_KEYS[name]
    payload = payload_columns(dimension, key)
    _validate_unique_columns([*sku_days.columns, *payload])
    aliased = dimension.selectExpr(
        *(f"{col} AS _{col}" for col in key), *map(quoted, payload)
    )
    # Range predicates keep the period columns out of the shuffle key.
    period_filters = [
        f"{col} BETWEEN _{col} AND _{col}" for col in reversed(key) if col != "sku"
    ]
    condition = F.expr(" AND ".join(["sku = _sku", *period_filters]))
    joined = sku_days.join(aliased.hint("merge"), condition, "left")
    return joined.drop(*(f"_{col}" for col in key))


def prepared_catalog(
    inputs: Inputs, vocabulary: Vocabulary | None = None
) -> EncodedTable:
    """Load the `prepared_catalog` input if configured, otherwise prepare the raw catalog."""
    if inputs.names("prepared_catalog"):
        return read_encoded(inputs, "prepared_catalog")
    return prepare_catalog(inputs["sku_catalog"], vocabulary)


def read_encoded(inputs: Inputs, table_name: str) -> EncodedTable:
    """Read a one-hot encoded table. External files store the indicators as plain 0/1 columns."""
    path = inputs.path(table_name)
    if is_saved(inputs.spark, path):
        return EncodedTable.load(inputs.spark, path)
    return EncodedTable(inputs[table_name], Vocabulary({}))


def train_rows(lagged_days: DataFrame, dimensions: Dimensions) -> EncodedTable:
    """Build training rows from SKU-days that already have demand, price and lag columns."""
    lags = list(lag_specs())
    joined = dimensions.attach_to(lagged_days.select(*DAY_KEY, LABEL, "price", *lags))
    df = with_derived_features(joined)
    payload = [column for name in DIMENSION_KEYS for column in dimensions.payload(name)]
    derived = df.columns[len(joined.columns) :]
    ordered = df.select(
        *map(quoted, [*_LEADING_COLUMNS, *payload, "price", *derived, *lags])
    )
    return EncodedTable(ordered, dimensions.vocabulary)


def build_features(purchases: DataFrame, dimensions: Dimensions) -> EncodedTable:
    """Build the training set from raw purchases."""
    return build_daily_features(
        daily_demand(purchases), dimensions, scan_partition_count(purchases)
    )


def build_daily_features(
    daily: DataFrame, dimensions: Dimensions, min_partitions: int
) -> EncodedTable:
    """Build features, computing lags before the joins so duplicate keys cannot leak into them."""
    return train_rows(with_lags(repartition_by_sku(daily, min_partitions)), dimensions)


def load_or_build_train_set(inputs: Inputs) -> EncodedTable:
    """Load the `train_set` input if configured, otherwise build it from the six source tables."""
    if inputs.names("train_set"):
        return read_encoded(inputs, "train_set")
    return build_features(inputs["purchases"], Dimensions.of(inputs))


def _validate_unique_columns(names: list[str]) -> None:
    counts = Counter(name.casefold() for name in names)
    if duplicates := sorted({name for name in names if counts[name.casefold()] > 1}):
        raise SchemaError(
            f"the columns {duplicates} would appear more than once in the features"
        )
