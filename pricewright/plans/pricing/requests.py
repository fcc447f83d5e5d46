"""Fit the price model and price requests with it."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.concurrency import side_by_side
from pricewright.functions.columns import PRICE_TOLERANCE
from pricewright.functions.dates import format_date
from pricewright.functions.rivals import COMPETITOR_PRICE_COLUMNS, min_competitor_price
from pricewright.functions.strategies import (
    DEFAULT_COEFFICIENT,
    DEFAULT_STRATEGY,
    Strategy,
)
from pricewright.operators.daily import daily_demand, last_prices, with_calendar
from pricewright.operators.joins import lookup_join
from pricewright.operators.lookups import group_by_non_null_key, quote_version
from pricewright.operators.pricing import (
    PriceModel,
    filter_valid_requests,
    select_submission_columns,
    filter_dated_requests,
    price_as_of,
    rejected_requests,
)
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import save_table
from pricewright.sources.schemas import WEEK_KEY


def fit_price_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strategy: str = DEFAULT_STRATEGY,
    coefficient: float = DEFAULT_COEFFICIENT,
) -> DataFrame:
    """Save weekly competitor statistics and each SKU's last price as `price_model`.

    The strategy is saved with them, so later batches can be priced without refitting. Returns the
    union of both tables, with `model_table` identifying each row's source.
    """
    fitted_model = PriceModel.of(Inputs(spark, source), Strategy(strategy, coefficient))
    model = fitted_model.save(
        spark, f"{resolve_output_folder(spark, output_dir)}/price_model"
    )
    competitor_stats = model.rival_stats.selectExpr("'rival_stats' AS model_table", "*")
    last_price = model.last_price.selectExpr("'last_price' AS model_table", "*")
    return competitor_stats.unionByName(last_price, allowMissingColumns=True)


def price_requests(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strategy: str = DEFAULT_STRATEGY,
    coefficient: float = DEFAULT_COEFFICIENT,
) -> DataFrame:
    """Price each request from its week's competitor quotes, falling back to the SKU's last price.

    Writes `priced_requests`, and `rejected_requests` for requests with an unparseable date.
    """
    inputs = Inputs(spark, source)
    model = PriceModel.of(inputs, Strategy(strategy, coefficient))
    return _price_and_save(
        model, inputs["price_requests"], resolve_output_folder(spark, output_dir)
    )


def price_requests_min_related(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    coefficient: float = DEFAULT_COEFFICIENT,
) -> DataFrame:
    """Price each request at the minimum competitor price times `coefficient`."""
    return price_requests(
        spark, source, output_dir, strategy="min_related", coefficient=coefficient
    )


def price_requests_max_related(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    coefficient: float = DEFAULT_COEFFICIENT,
) -> DataFrame:
    """Price each request at the maximum competitor price times `coefficient`."""
    return price_requests(
        spark, source, output_dir, strategy="max_related", coefficient=coefficient
    )


def price_requests_mean(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Price each request at the mean competitor price, which requires all three quotes."""
    return price_requests(spark, source, output_dir, strategy="mean")


def price_with_saved_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    price_model_dir: str | None = None,
) -> DataFrame:
    """Price the requests using the model and strategy saved by `fit_price_model`.

    If `price_model_dir` is omitted, a model with the default strategy is fitted and saved first.
    """
    inputs = Inputs(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    if price_model_dir is None:
        price_model_dir = f"{folder}/price_model"
        PriceModel.of(inputs).save(spark, price_model_dir)
    model = PriceModel.load(spark, price_model_dir)
    return _price_and_save(model, inputs["price_requests"], folder)


def price_requests_as_of(
    spark: SparkSession, source: Source, *, coefficient: float = DEFAULT_COEFFICIENT
) -> DataFrame:
    """Compute the point-in-time price of each request as of its request date.

    Uses only quotes loaded by that date and purchases from earlier dates to avoid look-ahead bias.
    `price_source` and `basis_date` identify where each price came from.
    """
    inputs = Inputs(spark, source)
    requests = filter_dated_requests(inputs["price_requests"]).select(
        "dates", "sku", "user_id"
    )
    return price_as_of(
        requests, inputs["competitor_prices"], inputs["purchases"], coefficient
    )


def reprice_after_corrections(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    coefficient: float = DEFAULT_COEFFICIENT,
) -> DataFrame:
    """Find requests whose price changes when corrected competitor quotes replace the originals.

    Writes them to `resubmissions`. Prices are compared per SKU and week, so only the few changed
    weeks are joined to the requests.
    """
    inputs = Inputs(spark, source)

    def compute_price(version: str) -> Column:
        min_price = min_competitor_price(
            [f"{version}.{name}" for name in COMPETITOR_PRICE_COLUMNS]
        )
        return F.coalesce(min_price * coefficient, "last_train_price")

    changed_weeks = (
        group_by_non_null_key(inputs["competitor_prices"], WEEK_KEY)
        .agg(
            F.min(quote_version()).alias("earliest"),
            F.max(quote_version()).alias("latest"),
        )
        .where("earliest <> latest")
        .join(last_prices(daily_demand(inputs["purchases"])), "sku", "left")
        .select(
            *WEEK_KEY,
            compute_price("earliest").alias("old_price"),
            compute_price("latest").alias("new_price"),
        )
        .where(
            f"abs(new_price - old_price) > {PRICE_TOLERANCE}"
            " OR isnull(old_price) <> isnull(new_price)"
        )
    )
    requests = with_calendar(filter_dated_requests(inputs["price_requests"]))
    changes = lookup_join(requests, changed_weeks, WEEK_KEY, "inner").select(
        "batch_idx",
        format_date("dates").alias("dates"),
        "sku",
        "user_id",
        "old_price",
        "new_price",
    )
    return save_table(
        changes, f"{resolve_output_folder(spark, output_dir)}/resubmissions"
    )


def _price_and_save(model: PriceModel, requests: DataFrame, folder: str) -> DataFrame:
    priced = select_submission_columns(model.price(filter_valid_requests(requests)))
    write_tasks = [
        partial(save_table, priced, f"{folder}/priced_requests"),
        partial(save_table, rejected_requests(requests), f"{folder}/rejected_requests"),
    ]
    return side_by_side(requests.sparkSession, write_tasks)[0]
