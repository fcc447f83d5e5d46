"""Forecast error metrics as aggregate expressions over label and prediction columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName, as_column

Formula = Callable[[Column, Column], Column]
Metric = str | Formula


def mae(label: Column, prediction: Column) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(label - prediction))


def rmse(label: Column, prediction: Column) -> Column:
    """Root mean squared error."""
    return F.sqrt(F.avg(F.pow(label - prediction, 2)))


def wape(label: Column, prediction: Column) -> Column:
    """Weighted absolute percentage error, as a fraction. Null if total demand is zero."""
    return F.try_divide(F.sum(F.abs(label - prediction)), F.sum(label))


NAMED_METRICS: dict[str, Formula] = {"mae": mae, "rmse": rmse, "wape": wape}


def measure(metric: Metric, label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Build the aggregate expression for a named metric or a custom metric function."""
    if isinstance(metric, str):
        if metric not in NAMED_METRICS:
            raise ValueError(
                f"unknown metric {metric!r}; use {list(NAMED_METRICS)} or a formula"
            )
        metric = NAMED_METRICS[metric]
    return metric(as_column(label), as_column(prediction)).cast("double")
