"""Price the request feed as it arrives."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.strategies import (
    DEFAULT_COEFFICIENT,
    DEFAULT_STRATEGY,
    Strategy,
)
from pricewright.operators.daily import daily_demand, last_prices, with_calendar
from pricewright.operators.joins import lookup_join, union_all
from pricewright.operators.lookups import min_quotes_per_load
from pricewright.operators.pricing import (
    PriceModel,
    filter_valid_requests,
    select_submission_columns,
    with_price,
    with_quote_at_receipt,
)
from pricewright.operators.scope import Scope, period_columns, scope_of
from pricewright.sources import replies
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import cached, load_or_save
from pricewright.sources.schemas import BATCH_KEY, WEEK_KEY
from pricewright.sources.store import Increment, Store, by_weeks, parts_of
from pricewright.sources.submissions import build_submission_bodies
from pricewright.streaming.feed import take_in_requests
from pricewright.streaming.runner import Pace, run_into


def stream_repricing(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strategy: str = DEFAULT_STRATEGY,
    coefficient: float = DEFAULT_COEFFICIENT,
    pace: Pace = Pace(),
) -> DataFrame:
    """Decode and price each request batch in the feed, and write its submission exactly once.

    The price model is fitted before the first run and persisted with its strategy, so pricing is
    consistent across restarts. The `repricing` store holds the priced rows in `prices`, and one
    JSON array of records per run and batch in `submissions`.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, f"{resolve_output_folder(spark, output_dir)}/repricing")
    fitted_model = PriceModel.of(inputs, Strategy(strategy, coefficient))
    model = fitted_model.saved_once(spark, f"{store.path}/price_model", by_week=True)

    def process_batch(increment: Increment, request_log: DataFrame) -> None:
        batches = take_in_requests(increment, request_log)
        requests = filter_valid_requests(replies.explode_records(batches))
        with scope_of(requests) as scope:
            priced = model.within(scope).price(requests)
            prices = increment.append(
                "prices", select_submission_columns(priced, *BATCH_KEY)
            )
        increment.append(
            "submissions",
            build_submission_bodies(replies.readable_batches(batches), prices),
            "json",
        )

    run_into(
        store,
        inputs.stream("request_batches", pace.files_per_trigger),
        process_batch,
        pace,
    )
    return store.read("prices")


def stream_repricing_live_quotes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    coefficient: float = DEFAULT_COEFFICIENT,
    pace: Pace = Pace(),
    inputs_complete: bool = False,
) -> DataFrame:
    """Price the request feed using competitor quotes as of the time each batch was received.

    A batch is buffered until the quote watermark passes its receipt time, so prices do not depend
    on the speed of either stream or on later corrections. Each batch is written exactly once to
    `prices` in the `live_repricing` store. The result also includes pending batches, provisionally
    priced from the quotes seen so far. Set `inputs_complete` when no older data can still arrive,
    to store those prices as final.
    """
    inputs = Inputs(spark, source)
    strategy = Strategy("min_related", coefficient)
    store = Store(spark, f"{resolve_output_folder(spark, output_dir)}/live_repricing")
    fallback_prices = last_prices(daily_demand(inputs["purchases"]))
    pricer = _StreamingPricer(
        strategy, load_or_save(fallback_prices, f"{store.path}/last_price")
    )
    tables = ("request_batches", "competitor_prices")
    events = union_all(inputs.stream(table, pace.files_per_trigger) for table in tables)
    run_into(store, events, pricer.take_in, pace)
    pending = store.read("waiting")
    if pending.isEmpty():
        return store.read("prices")
    if not inputs_complete:
        return store.read("prices").unionByName(pricer.price(store, pending))
    with store.increment() as increment:
        pricer.settle(increment, pending, F.lit(True))
    return store.read("prices")


@dataclass(frozen=True)
class _StreamingPricer:
    """Maintains the `quotes` history and buffers batches in `waiting` until it catches up.

    Quotes are append-only. The store's metadata records the first increment containing each week,
    so pricing can skip earlier increments.
    """

    strategy: Strategy
    last_price: DataFrame

    def take_in(self, increment: Increment, events: DataFrame) -> None:
        """Process a micro-batch containing both request replies and quotes."""
        with cached(events):
            max_load_micros = events.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
            quotes = min_quotes_per_load(events).sortWithinPartitions(
                period_columns(WEEK_KEY)
            )
            for week in parts_of(increment.append("quotes", quotes), by_weeks(1)):
                increment.notes.setdefault("first_quoted", {}).setdefault(
                    week, increment.number
                )
            batches = take_in_requests(increment, events.where("run_id IS NOT NULL"))
        if "waiting" in increment:
            batches = batches.unionByName(increment.read("waiting"))
        quote_watermark = max(
            max_load_micros or 0, increment.notes.get("quoted_until", 0)
        )
        increment.notes["quoted_until"] = quote_watermark
        self.settle(increment, batches, F.unix_micros("received_at") < quote_watermark)

    def settle(
        self, increment: Increment, batches: DataFrame, is_ready: Column
    ) -> None:
        """Price the batches that are ready and buffer the rest."""
        increment.append("prices", self.price(increment, batches.where(is_ready)))
        increment.replace("waiting", batches.where(~is_ready))

    def price(self, store: Store | Increment, batches: DataFrame) -> DataFrame:
        requests = with_calendar(
            filter_valid_requests(replies.explode_records(batches, "received_at"))
        )
        first_increment_by_week = store.notes.get("first_quoted", {})
        weeks = parts_of(requests, by_weeks(1)) & first_increment_by_week.keys()
        start_increment = min(
            map(first_increment_by_week.get, weeks), default=store.number + 1
        )
        quotes = Scope.of_rows(requests).narrow(
            store.read("quotes", since=start_increment), WEEK_KEY
        )
        enriched = lookup_join(
            with_quote_at_receipt(requests, quotes), self.last_price, ["sku"]
        )
        return select_submission_columns(
            with_price(enriched, self.strategy), *BATCH_KEY, trailing=["price_source"]
        )
