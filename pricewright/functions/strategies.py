"""Pricing strategies based on competitor price statistics."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each strategy to the competitor statistic used as its reference price.
STRATEGY_REFERENCE_COLUMNS = {
    "min_related": "min_canc_price",
    "max_related": "max_canc_price",
    "mean": "mean_canc_price",
}

DEFAULT_STRATEGY = "min_related"
DEFAULT_COEFFICIENT = 0.99


@dataclass(frozen=True)
class Strategy:
    """Price at the min or max competitor price times a coefficient, or at the unscaled mean."""

    name: str = DEFAULT_STRATEGY
    coefficient: float = DEFAULT_COEFFICIENT

    def __post_init__(self) -> None:
        if self.name not in STRATEGY_REFERENCE_COLUMNS:
            raise ValueError(
                f"unknown strategy {self.name!r}; use {list(STRATEGY_REFERENCE_COLUMNS)}"
            )
        if not math.isfinite(self.coefficient):
            raise ValueError(
                f"the coefficient must be a finite number, not {self.coefficient}"
            )

    def price(self) -> Column:
        """Return the strategy price, or null if the reference competitor statistic is null."""
        reference_price = F.col(STRATEGY_REFERENCE_COLUMNS[self.name])
        return (
            reference_price
            if self.name == "mean"
            else reference_price * self.coefficient
        )

    def price_or_fallback(self) -> Column:
        """Return the strategy price, falling back to the unscaled `last_train_price` if null."""
        return F.coalesce(self.price(), "last_train_price")


def all_strategies(coefficient: float = DEFAULT_COEFFICIENT) -> list[Strategy]:
    return [Strategy(name, coefficient) for name in STRATEGY_REFERENCE_COLUMNS]
