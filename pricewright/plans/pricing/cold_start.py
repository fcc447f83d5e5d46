"""Price products that have no sales or competitor quotes, based on similar products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import positive
from pricewright.operators.daily import daily_demand, last_prices
from pricewright.operators.joins import lookup_join
from pricewright.operators.lookups import group_by_non_null_key
from pricewright.operators.order_statistics import values_at_ranks
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import materialize

# Ordered from the most specific category to the whole catalog.
_CATEGORY_CODES = ("ui3_code", "ui2_code", "ui1_code")
_PEER_LEVELS = [*_CATEGORY_CODES, "all"]
_PEER_GROUP_KEY = ["basis", "code", "measure"]


def cold_start_prices(
    spark: SparkSession, source: Source, *, min_peers: int = 5
) -> DataFrame:
    """Derive every catalog product's price from the other products in its category.

    Peers are products with a known markup (last price divided by median cost). `basis` is the most
    specific category level with at least `min_peers` peers, falling back to `all`. The price is the
    product's cost times the median peer markup or, without a cost, the peers' median last price.
    The product's own sales are excluded, so `price` can be validated against `last_price`.
    """
    products = materialize(_load_products(Inputs(spark, source)))
    memberships = (
        products.withColumn("all", F.lit(""))
        .unpivot(
            ["sku", "last_price", "unit_cost", "markup"], _PEER_LEVELS, "basis", "code"
        )
        .where("code IS NOT NULL")
    )
    value_counts = (
        memberships.where("markup IS NOT NULL")
        .unpivot(["basis", "code"], ["markup", "last_price"], "measure", "value")
        .groupBy(*_PEER_GROUP_KEY, "value")
        .count()
    )
    mid_rank = F.expr("(total + 1) DIV 2")
    ranks = F.array(
        F.greatest(mid_rank - 1, F.lit(1)), mid_rank, F.least(mid_rank + 1, "total")
    )
    middle_values = values_at_ranks(value_counts, _PEER_GROUP_KEY, ranks)

    targets = memberships.withColumn(
        "measure", F.expr("nvl2(unit_cost, 'markup', 'last_price')")
    )
    price = F.when(
        F.col("peers") > 0,
        F.coalesce("unit_cost", F.lit(1.0)) * _leave_one_out_median(),
    )
    candidate = F.struct("basis", "peers", price.alias("price"))
    return (
        lookup_join(targets, middle_values, _PEER_GROUP_KEY)
        .withColumn("peers", F.expr("coalesce(total, 0) - nvl2(markup, 1, 0)"))
        .where((F.col("peers") >= min_peers) | (F.col("basis") == "all"))
        .groupBy("sku", "last_price", "unit_cost")
        .agg(
            F.min_by(
                candidate, F.array_position(F.lit(_PEER_LEVELS), F.col("basis"))
            ).alias("choice")
        )
        .select("sku", "last_price", "unit_cost", "choice.*")
    )


def _load_products(inputs: Inputs) -> DataFrame:
    catalog = group_by_non_null_key(
        inputs["sku_catalog"].withColumnRenamed("sku_id", "sku"), ["sku"]
    )
    prices = last_prices(daily_demand(inputs["purchases"]))
    costs = inputs["wholesale_costs"].where("wholesale_cost > 0").groupBy("sku")
    return (
        catalog.agg(*(F.min(code).alias(code) for code in _CATEGORY_CODES))
        .join(
            prices.select("sku", positive("last_train_price").alias("last_price")),
            "sku",
            "left",
        )
        .join(costs.agg(F.median("wholesale_cost").alias("unit_cost")), "sku", "left")
        .withColumn("markup", F.expr("last_price / unit_cost"))
    )


def _leave_one_out_median() -> Column:
    """Compute the group median excluding the product itself, from the three middle `values`."""
    lower, middle, upper = (F.col("values")[i] for i in range(3))
    own_markup = F.col("markup")
    even_median = F.when(own_markup <= middle, upper).when(own_markup > middle, middle)
    odd_pair_sum = (
        F.when(own_markup < middle, middle + upper)
        .when(own_markup > middle, lower + middle)
        .when(own_markup == middle, lower + upper)
    )
    return F.when(
        F.col("total") % 2 == 0, F.coalesce(even_median, (middle + upper) / 2)
    ).otherwise(F.coalesce(odd_pair_sum / 2, middle))
