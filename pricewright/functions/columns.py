"""Small general-purpose column helpers."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Monetary amounts that differ by less than this are considered equal.
PRICE_TOLERANCE = 1e-6


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name that comes from data and may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, passing it to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def prevent_inlining(value: Column) -> Column:
    """Prevent Spark from inlining an expensive `withColumn` expression into downstream filters."""
    return F.explode(F.array(value))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once and reuse the result in `body`.

    Spark does not eliminate common subexpressions across conditional branches or lambdas.
    """
    return F.get(F.transform(F.array(value), body), 0)


def all_not_null(*names: str) -> Column:
    """Return true where all columns are non-null. Supports predicate pushdown, unlike `dropna`."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def positive(value: ColumnOrName) -> Column:
    """Return the value if it is greater than zero, otherwise null."""
    value = as_column(value)
    return F.when(value > 0, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the value, optionally over the rows that meet a condition. An empty sum is zero."""
    if where is not None:
        value = F.when(where, as_column(value))
    return F.coalesce(F.sum(value), F.lit(0))
