"""Price requests using competitor quotes, falling back to the SKU's last sale price."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.concurrency import side_by_side
from pricewright.functions.columns import prevent_inlining
from pricewright.functions.dates import format_date, parse_date_prefix, to_utc_date
from pricewright.functions.rivals import competitor_price_stats
from pricewright.functions.strategies import Strategy
from pricewright.operators.daily import daily_demand, last_prices, with_calendar
from pricewright.operators.joins import as_of_join, lookup_join
from pricewright.operators.lookups import min_quotes_per_load
from pricewright.operators.scope import Scope, period_columns
from pricewright.sources.inputs import Inputs
from pricewright.sources.outputs import load_table, save_partitioned
from pricewright.sources.schemas import DAY_KEY, WEEK_KEY, require_columns
from pricewright.sources.versions import has_version, latest_version, new_version

SUBMISSION_COLUMNS = ("dates", "sku", "user_id", "price")
_MODEL_TABLES = ("rival_stats", "last_price")


def has_invalid_date() -> Column:
    """Check whether a request's `dates` is non-null but does not start with a valid date."""
    return F.isnotnull("dates") & F.isnull(parse_date_prefix("dates"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with invalid dates, unmodified."""
    return requests.where(has_invalid_date())


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Parse `dates` and drop invalid ones. Null dates are kept and can get the fallback price."""
    parsed = requests.withColumn("_day", prevent_inlining(parse_date_prefix("dates")))
    valid_requests = parsed.where("dates IS NULL OR _day IS NOT NULL")
    return valid_requests.withColumn("dates", F.col("_day")).drop("_day")


def filter_dated_requests(requests: DataFrame) -> DataFrame:
    """Parse `dates` and keep only the requests with a valid, non-null date."""
    return filter_valid_requests(requests).where("dates IS NOT NULL")


def select_submission_columns(
    priced: DataFrame, *leading: str, trailing: Sequence[str] = ()
) -> DataFrame:
    """Select the columns returned to the requester, with `dates` formatted as a string."""
    formatted = priced.withColumn("dates", format_date("dates"))
    return formatted.select(*leading, *SUBMISSION_COLUMNS, *trailing)


def with_price(df: DataFrame, strategy: Strategy) -> DataFrame:
    """Add `price` and `price_source` to rows that have competitor statistics and a last price."""
    price_source = (
        F.when(F.isnotnull(strategy.price()), "rivals")
        .when(F.isnotnull("last_train_price"), "history")
        .otherwise("none")
    )
    return df.withColumns(
        {"price": strategy.price_or_fallback(), "price_source": price_source}
    )


def rival_stats(competitor_prices: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum competitor price for each quote record."""
    statistics = competitor_price_stats()
    return competitor_prices.withColumns(statistics).select(*WEEK_KEY, *statistics)


@dataclass(frozen=True)
class PriceModel:
    """A pricing strategy and its two lookup tables."""

    strategy: Strategy
    rival_stats: DataFrame
    last_price: DataFrame

    @classmethod
    def fit(
        cls,
        competitor_prices: DataFrame,
        purchases: DataFrame,
        strategy: Strategy = Strategy(),
    ) -> "PriceModel":
        return cls.from_daily_demand(
            competitor_prices, daily_demand(purchases), strategy
        )

    @classmethod
    def from_daily_demand(
        cls,
        competitor_prices: DataFrame,
        demand: DataFrame,
        strategy: Strategy = Strategy(),
    ) -> "PriceModel":
        return cls(strategy, rival_stats(competitor_prices), last_prices(demand))

    @classmethod
    def of(cls, inputs: Inputs, strategy: Strategy = Strategy()) -> "PriceModel":
        return cls.fit(inputs["competitor_prices"], inputs["purchases"], strategy)

    def save(
        self, spark: SparkSession, path: str, by_week: bool = False
    ) -> "PriceModel":
        """Save the model and return a file-backed copy, so that pricing never refits it.

        `by_week` partitions the competitor statistics by week. This suits many small batches, each
        of which then reads only the partitions it needs.
        """
        partition_specs = (period_columns(WEEK_KEY) if by_week else (), ())
        with new_version(spark, path, asdict(self.strategy)) as version_dir:
            write_tasks = (
                partial(
                    save_partitioned,
                    getattr(self, name),
                    f"{version_dir}/{name}",
                    partition_cols,
                )
                for name, partition_cols in zip(_MODEL_TABLES, partition_specs)
            )
            return PriceModel(self.strategy, *side_by_side(spark, write_tasks))

    def saved_once(
        self, spark: SparkSession, path: str, by_week: bool = False
    ) -> "PriceModel":
        """Save the model, or reuse the one saved by a previous run. The strategies must match."""
        if not has_version(spark, path):
            return self.save(spark, path, by_week)
        saved_model = self.load(spark, path)
        if saved_model.strategy != self.strategy:
            raise ValueError(
                f"{path} was fitted with {saved_model.strategy}, not with {self.strategy}"
            )
        return saved_model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        version_dir, strategy_params = latest_version(spark, path)
        return cls(
            Strategy(**strategy_params),
            *(load_table(spark, f"{version_dir}/{name}") for name in _MODEL_TABLES),
        )

    def within(self, scope: Scope) -> "PriceModel":
        """Filter the model to the scope's weeks and SKUs to reduce scan and shuffle size."""
        scoped_stats = scope.narrow(self.rival_stats, WEEK_KEY)
        return PriceModel(
            self.strategy, scoped_stats, scope.narrow(self.last_price, ["sku"])
        )

    def with_rival_stats(self, requests: DataFrame) -> DataFrame:
        """Left join competitor statistics by SKU-week: one row per request and quote record."""
        return with_calendar(requests).join(self.rival_stats, WEEK_KEY, "left")

    def with_last_price(self, requests: DataFrame) -> DataFrame:
        return lookup_join(requests, self.last_price, ["sku"])

    def with_lookups(self, requests: DataFrame) -> DataFrame:
        """Enrich the requests with the lookup columns needed by any pricing strategy."""
        require_columns(requests.columns, DAY_KEY, "the table of requests")
        return self.with_rival_stats(self.with_last_price(requests))

    def price(self, requests: DataFrame) -> DataFrame:
        """Price valid requests. The price is null if there is no quote and no sales history."""
        return with_price(self.with_lookups(requests), self.strategy)


def with_quote_at_receipt(requests: DataFrame, quotes_per_load: DataFrame) -> DataFrame:
    """Add the SKU-week's latest `min_canc_price` from `min_quotes_per_load` as of `received_at`."""
    join_keys = [*WEEK_KEY, "received_at"]
    request_keys = requests.select(join_keys).distinct()
    matching_quotes = quotes_per_load.join(
        request_keys.select(WEEK_KEY).distinct(), WEEK_KEY, "left_semi"
    )
    history = matching_quotes.withColumnRenamed("loaded_at", "received_at")
    quotes = as_of_join(
        request_keys, history, WEEK_KEY, time="received_at", inclusive=True
    )
    return lookup_join(requests, quotes, join_keys)


def price_as_of(
    requests: DataFrame,
    competitor_prices: DataFrame,
    purchases: DataFrame,
    coefficient: float,
) -> DataFrame:
    """Undercut the cheapest competitor using only the data available as of each request's date.

    Quotes are effective from their load date, and sale prices from the day after the sale. Lookups
    run once per SKU-day rather than per request. `basis_date` is the date of the quote or sale used.
    """
    quotes = (
        min_quotes_per_load(competitor_prices)
        .groupBy(*WEEK_KEY, to_utc_date("loaded_at").alias("dates"))
        .agg(F.max_by("min_canc_price", "loaded_at").alias("min_canc_price"))
        .withColumn("quoted_on", F.col("dates"))
    )
    sale_prices = (
        daily_demand(purchases)
        .where("price IS NOT NULL")
        .selectExpr(*DAY_KEY, "price AS last_train_price", "dates AS sold_on")
    )
    sku_days = requests.select(DAY_KEY).distinct()
    sku_days = as_of_join(sku_days, sale_prices, ["sku"], inclusive=False)
    sku_days = as_of_join(with_calendar(sku_days), quotes, WEEK_KEY, inclusive=True)
    basis_date = F.nvl2("min_canc_price", "quoted_on", "sold_on").alias("basis_date")
    priced_days = with_price(sku_days, Strategy("min_related", coefficient))
    prices = priced_days.select(*DAY_KEY, "price", "price_source", basis_date)
    return lookup_join(requests, prices, DAY_KEY).fillna({"price_source": "none"})
