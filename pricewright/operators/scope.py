"""Prune large lookup tables to the rows a small set of SKU-days can match, before any shuffle."""

from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.dates import calendar_fields
from pricewright.sources.outputs import cached
from pricewright.sources.schemas import DAY_KEY

_PERIOD_COLUMNS = ("year_num", "month_num", "week_num")


def period_columns(key_cols: Collection[str]) -> list[str]:
    """Return the period columns in `key_cols`. Partition by them to enable pruning by scope."""
    return [name for name in _PERIOD_COLUMNS if name in key_cols]


@dataclass(frozen=True)
class Scope:
    """Low-cardinality year, month and week filters, plus an optional DataFrame of `sku` values."""

    periods: Mapping[str, Collection[int]]
    skus: DataFrame | None = None

    @classmethod
    def of_days(cls, days: Iterable[date]) -> "Scope":
        periods = {(day.year, day.month, day.isocalendar().week) for day in days}
        return cls(dict(zip(_PERIOD_COLUMNS, map(set, zip(*periods)))))

    @classmethod
    def of_rows(cls, df: DataFrame) -> "Scope":
        """Build a scope from the periods in the `dates` column, with no SKU filter."""
        fields = calendar_fields()
        period_values = df.agg(
            *(F.collect_set(fields[name]) for name in _PERIOD_COLUMNS)
        ).first()
        return cls(dict(zip(_PERIOD_COLUMNS, period_values)))

    def months(self) -> list[int]:
        """Return every combination of the scope's years and months as YYYYMM, e.g. 201911."""
        years, months = (
            self.periods.get(name, ()) for name in ("year_num", "month_num")
        )
        return [year * 100 + month for year in years for month in months]

    def narrow(self, df: DataFrame, key_cols: Collection[str]) -> DataFrame:
        for name in period_columns(self.periods.keys() & key_cols):
            df = df.where(F.col(name).isin(sorted(self.periods[name])))
        return df if self.skus is None else df.join(self.skus, "sku", "left_semi")


@contextmanager
def scope_of(requests: DataFrame) -> Iterator[Scope]:
    """Yield a scope covering the periods and SKUs of the requests.

    The SKUs are cached so that Spark knows their size and can broadcast them if small enough.
    """
    with cached(requests.select(DAY_KEY).distinct()) as sku_days:
        yield replace(Scope.of_rows(sku_days), skus=sku_days.select("sku"))
