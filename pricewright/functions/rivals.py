"""Competitor price statistics. In column names, `canc` means competitor."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price columns for competitor chains 1, 2 and 3, and the statistics derived from them.
COMPETITOR_PRICE_COLUMNS = ("ret_net_1_price", "ret_net_2_price", "ret_net_3_price")
COMPETITOR_STAT_COLUMNS = ("min_canc_price", "max_canc_price", "mean_canc_price")


def mean_competitor_price(
    price_columns: Sequence[str] = COMPETITOR_PRICE_COLUMNS,
) -> Column:
    """Return the mean competitor price, or null if any price is null."""
    return reduce(operator.add, map(F.col, price_columns)) / len(price_columns)


def min_competitor_price(
    price_columns: Sequence[str] = COMPETITOR_PRICE_COLUMNS,
) -> Column:
    """Return the lowest competitor price, ignoring nulls."""
    return F.least(*price_columns)


def max_competitor_price(
    price_columns: Sequence[str] = COMPETITOR_PRICE_COLUMNS,
) -> Column:
    """Return the highest competitor price, ignoring nulls."""
    return F.greatest(*price_columns)


def competitor_price_stats(
    price_columns: Sequence[str] = COMPETITOR_PRICE_COLUMNS,
) -> dict[str, Column]:
    return {
        "mean_canc_price": mean_competitor_price(price_columns),
        "min_canc_price": min_competitor_price(price_columns),
        "max_canc_price": max_competitor_price(price_columns),
    }


def competitor_price_diffs() -> dict[str, Column]:
    """Return `price` minus each competitor statistic."""
    return {
        f"price_minus_{name}": F.expr(f"price - {name}")
        for name in COMPETITOR_STAT_COLUMNS
    }


def competitor_price_ratios() -> dict[str, Column]:
    """Return `price` divided by each competitor statistic. Division by zero yields null."""
    return {
        f"price_div_{name}": F.try_divide("price", name)
        for name in COMPETITOR_STAT_COLUMNS
    }


def unpivot_competitor_prices(
    price_columns: Sequence[str] = COMPETITOR_PRICE_COLUMNS,
) -> Column:
    """Unpivot the price columns into rows of `rival` (numbered from 1) and `rival_price`."""
    competitor_structs = [
        F.named_struct(F.lit("rival"), F.lit(competitor_id), F.lit("rival_price"), name)
        for competitor_id, name in enumerate(price_columns, start=1)
    ]
    return F.inline(F.array(*competitor_structs))
