"""Schemas and keys for the input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from pricewright.functions.columns import quoted
from pricewright.functions.rivals import COMPETITOR_PRICE_COLUMNS

DAY_KEY = ["dates", "sku"]
WEEK_KEY = ["sku", "year_num", "week_num"]
MONTH_KEY = ["sku", "year_num", "month_num"]
COST_KEY = ["sku", "year_num", "month_num", "week_num"]
BATCH_KEY = ["run_id", "batch_idx"]

# Maps the column names used in CSV exports and service replies to their canonical names.
SOURCE_COLUMN_ALIASES = {
    "SKU": "sku",
    "user": "user_id",
    "year": "year_num",
    "month": "month_num",
    "day": "day_num",
}


class SchemaError(ValueError):
    """Raised when a table is missing a required column or has duplicate column names."""


@dataclass(frozen=True)
class TableSchema:
    """Declared column names and SQL types. A table may also have undeclared columns.

    Free text may contain line breaks, so CSV files with it are read in non-splittable multiline
    mode. Other CSV files remain splittable.
    """

    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    has_free_text: bool = False

    @property
    def declared(self) -> dict[str, str]:
        return {**self.required, **self.optional}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.declared.items()
        )


_WEEK_KEY_TYPES = {"sku": "bigint", "year_num": "int", "week_num": "int"}
_MONTH_KEY_TYPES = {"sku": "bigint", "year_num": "int", "month_num": "int"}
_LIFETIME_TYPES = {"creation_date": "date", "expiration_date": "date"}
_CODE_COLUMNS = ("fincode", "ui1_code", "ui2_code", "ui3_code", "vendor", "brand_code")
_LOAD_TIME_TYPES = {"loaded_at": "timestamp"}
_REPLY_LOG_SCHEMA = TableSchema(
    {
        "run_id": "string",
        "batch_idx": "int",
        "received_at": "timestamp",
        "body": "string",
    },
    has_free_text=True,
)

SCHEMAS = {
    "purchases": TableSchema(
        {"dates": "date", "sku": "bigint", "user_id": "bigint", "price": "double"},
        _LOAD_TIME_TYPES,
    ),
    "purchase_files": TableSchema(
        {"file_name": "string", "received_at": "timestamp", "csv_text": "string"},
        has_free_text=True,
    ),
    "sku_catalog": TableSchema(
        {
            "sku_id": "bigint",
            **dict.fromkeys(_CODE_COLUMNS, "string"),
            **_LIFETIME_TYPES,
        },
        has_free_text=True,
    ),
    "prepared_catalog": TableSchema(
        {"sku": "bigint", **_LIFETIME_TYPES, "creation_expiration_days": "int"},
        has_free_text=True,
    ),
    "competitor_prices": TableSchema(
        {**_WEEK_KEY_TYPES, **dict.fromkeys(COMPETITOR_PRICE_COLUMNS, "double")},
        _LOAD_TIME_TYPES,
    ),
    "promo_weeks": TableSchema({**_WEEK_KEY_TYPES, "discount": "double"}),
    "sales_plan": TableSchema({**_MONTH_KEY_TYPES, "plan_units": "bigint"}),
    "wholesale_costs": TableSchema(
        {**_MONTH_KEY_TYPES, "week_num": "int", "wholesale_cost": "double"}
    ),
    "price_requests": TableSchema(
        {"dates": "string", "sku": "bigint", "user_id": "bigint"}, {"batch_idx": "int"}
    ),
    "train_set": TableSchema(
        {"dates": "date", "sku": "bigint", "num_purchases": "bigint"}
    ),
    "request_batches": _REPLY_LOG_SCHEMA,
    "feedback_batches": _REPLY_LOG_SCHEMA,
    "score_replies": _REPLY_LOG_SCHEMA,
}

# Dimension tables at SKU and period grain, with the keys used to join them to SKU-days.
PERIOD_KEYS = {
    "competitor_prices": WEEK_KEY,
    "promo_weeks": WEEK_KEY,
    "sales_plan": MONTH_KEY,
    "wholesale_costs": COST_KEY,
}
FEATURE_INPUTS = ("purchases", "sku_catalog", *PERIOD_KEYS)


def require_columns(
    columns: Iterable[str], required: Iterable[str], table: str
) -> None:
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise SchemaError(f"{table} lacks the required columns {missing}")


def canonical_name_mapping(columns: list[str]) -> dict[str, str]:
    """Map each column to its canonical name, leaving it unchanged if that name already exists."""
    return {
        name: (
            name
            if SOURCE_COLUMN_ALIASES.get(name) in columns
            else SOURCE_COLUMN_ALIASES.get(name, name)
        )
        for name in columns
    }


def to_source_names(columns: list[str]) -> list[str]:
    """Convert canonical column names to their source aliases, unless the alias already exists."""
    aliases = {
        name: alias
        for alias, name in SOURCE_COLUMN_ALIASES.items()
        if alias not in columns
    }
    return [aliases.get(name, name) for name in columns]


def payload_columns(df: DataFrame, key: Iterable[str]) -> list[str]:
    """Return a dimension's attribute columns: all except the key and the load timestamp."""
    return [name for name in df.columns if name not in (*key, *_LOAD_TIME_TYPES)]


def conform_to_schema(
    df: DataFrame, table: str, date_format: str | None = None
) -> DataFrame:
    """Resolve columns by name, cast them to their declared types and replace NaN with null.

    Declared columns come first; undeclared columns follow with their original order and types.
    Date strings are parsed as ISO unless a `date_format` such as `dd.MM.yyyy` is given.
    """
    schema = SCHEMAS[table]
    name_mapping = canonical_name_mapping(df.columns)
    source_cols = {
        name_mapping[name]: (quoted(name), dtype) for name, dtype in df.dtypes
    }
    require_columns(source_cols, schema.required, table)
    target_types = {
        name: dtype for name, dtype in schema.declared.items() if name in source_cols
    }
    target_types |= {
        name: dtype
        for name, (_, dtype) in source_cols.items()
        if name not in target_types
    }
    exprs = (
        build_cast_sql(*source_cols[name], target_types[name], date_format)
        for name in target_types
    )
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in zip(target_types, exprs))
    )


def build_cast_sql(
    expr: str, source_type: str, target_type: str, date_format: str | None = None
) -> str:
    """Build a SQL cast expression. Empty strings and NaN become null for numeric and date types."""
    if source_type != target_type:
        if source_type == "string":
            expr = f"IF({expr} IN ('', 'NaN'), NULL, {expr})"
        if source_type == "double":
            expr = f"nanvl({expr}, NULL)"
        if source_type == "string" and target_type in ("int", "bigint"):
            # Exports format integers as floats (e.g. 7.0) in columns with missing values.
            expr = f"regexp_replace({expr}, '[.]0+$', '')"
        if source_type == "string" and target_type == "date" and date_format:
            pattern = date_format.replace("'", "\\'")
            error_expr = (
                f"IF({expr} IS NULL, NULL, raise_error('unreadable date: ' || {expr}))"
            )
            expr = f"coalesce(try_to_date({expr}, '{pattern}'), {error_expr})"
        expr = f"CAST({expr} AS {target_type})"
    return f"nanvl({expr}, NULL)" if target_type in ("float", "double") else expr
