"""Alert when a new competitor quote significantly undercuts our price."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import PRICE_TOLERANCE, all_not_null
from pricewright.functions.dates import month_start, to_utc_date
from pricewright.functions.rivals import unpivot_competitor_prices
from pricewright.operators.daily import daily_demand, sku_date_window
from pricewright.operators.joins import as_of_join, lookup_join
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import cached, load_or_save
from pricewright.sources.schemas import DAY_KEY, WEEK_KEY
from pricewright.sources.store import Increment, Store
from pricewright.streaming.runner import Pace, not_yet_in, run_into

_ALERT_DEDUP_KEY = [*WEEK_KEY, "loaded_on", "rival", "rival_price"]


def stream_undercut_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    undercut: float = 0.1,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit an alert when a competitor quote is more than `undercut` (default 10%) below our price.

    Our price comes from the SKU's last priced day before the quote was loaded. Deduplicated alerts
    are appended to `alerts` in the `undercut_alerts` store. Corrections can add alerts but never
    retract them.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, f"{resolve_output_folder(spark, output_dir)}/undercut_alerts")
    own_prices = load_or_save(
        _price_history(inputs["purchases"]),
        f"{store.path}/own_prices",
        by=["last_month"],
    )

    def emit_alerts(increment: Increment, quotes: DataFrame) -> None:
        min_date, max_date = (
            F.lit(day) for day in quotes.agg(F.min("dates"), F.max("dates")).first()
        )
        load_days = quotes.select(DAY_KEY).distinct()
        history = (
            own_prices.where(F.col("last_month") >= month_start(min_date))
            .where((F.col("holds_until") >= min_date) & (F.col("dates") < max_date))
            .select(*DAY_KEY, "own_price")
            .join(load_days.select("sku").distinct(), "sku", "left_semi")
        )
        prices_at_load = as_of_join(load_days, history, ["sku"], inclusive=False)
        alerts = (
            lookup_join(quotes, prices_at_load, DAY_KEY, "inner")
            .select(
                *WEEK_KEY,
                F.col("dates").alias("loaded_on"),
                unpivot_competitor_prices(),
                "own_price",
            )
            .where("rival_price > 0")
            .where(
                F.col("own_price") * (1 - undercut) - F.col("rival_price")
                > PRICE_TOLERANCE
            )
            .distinct()
        )
        with cached(alerts):
            new_alerts = not_yet_in(
                increment, "alerts", alerts, _ALERT_DEDUP_KEY, F.col("loaded_on")
            )
            increment.append("alerts", new_alerts)

    quotes = inputs.stream("competitor_prices", pace.files_per_trigger).where(
        all_not_null(*WEEK_KEY)
    )
    run_into(
        store, quotes.withColumn("dates", to_utc_date("loaded_at")), emit_alerts, pace
    )
    return store.read("alerts")


def _price_history(purchases: DataFrame) -> DataFrame:
    """Return each priced SKU-day with the last date and month it is the latest known price."""
    valid_until = F.coalesce(F.lead("dates").over(sku_date_window()), F.lit(date.max))
    return (
        daily_demand(purchases)
        .where(all_not_null("price"))
        .select(
            *DAY_KEY,
            F.col("price").alias("own_price"),
            valid_until.alias("holds_until"),
        )
        .withColumn("last_month", month_start("holds_until"))
    )
