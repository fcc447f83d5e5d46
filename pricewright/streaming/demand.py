"""Incrementally update daily demand, last prices and lag features from the purchase stream.

Whether a purchase is counted must not depend on arrival order, which rules out a watermark.
Instead, each micro-batch is aggregated to SKU-day totals and merged into the stored table. That
table is the only state, and it holds one row per SKU and day regardless of sales volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import all_not_null
from pricewright.functions.dates import to_utc_date
from pricewright.operators.daily import (
    LAG_DEPTH,
    add_totals,
    daily_totals,
    demand_from_totals,
    mean_price,
    aggregate_daily_totals,
)
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.schemas import DAY_KEY
from pricewright.sources.store import Fold, Increment, Store, by_day
from pricewright.streaming.runner import Pace, run_into


def stream_daily_demand(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    max_days_late: int = 7,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily demand and mean price, quarantining rows that arrive too late.

    Lateness is based on each row's own load date. The `live_daily_demand` store holds the totals in
    `daily_totals`. Late rows and rows with a null key go to `set_aside` with a rejection reason.
    """
    store = Store(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_daily_demand"
    )
    is_late = F.datediff(to_utc_date("loaded_at"), "dates") > max_days_late
    rejection_reason = F.when(~all_not_null(*DAY_KEY), "null_key").when(is_late, "late")

    def process_batch(increment: Increment, purchases: DataFrame) -> None:
        increment.append("set_aside", purchases.where("reason IS NOT NULL"))
        totals = daily_totals(purchases.where("reason IS NULL"))
        increment.merge("daily_totals", totals, add_totals, by_day())

    purchases = Inputs(spark, source).stream("purchases", pace.files_per_trigger)
    run_into(
        store, purchases.withColumn("reason", rejection_reason), process_batch, pace
    )
    return demand_from_totals(store.read("daily_totals"))


def stream_last_price(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each SKU's fallback price: the mean price on its latest priced day.

    There is no lateness cutoff. Late rows for that day update the mean; older rows have no effect.
    """

    def get_latest_priced_day(day_totals: DataFrame) -> DataFrame:
        totals = F.struct("dates", "num_purchases", "price_sum", "priced_rows")
        latest = F.max_by(totals, F.expr("(priced_rows > 0, dates)")).alias("latest")
        return (
            aggregate_daily_totals(day_totals)
            .groupBy("sku")
            .agg(latest)
            .select("sku", "latest.*")
        )

    state = _maintain_sku_state(
        Inputs(spark, source),
        output_dir,
        "live_last_price",
        get_latest_priced_day,
        pace,
    )
    last_day = F.expr("IF(priced_rows > 0, dates, NULL) AS last_day")
    return state.select(
        "sku", last_day, mean_price().alias("last_train_price"), "priced_rows"
    )


def stream_demand_lags(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each SKU's seven most recent days with sales as lag features for the next day.

    There is no lateness cutoff. A late row updates its day, or adds a day and shifts older lags.
    """
    lag_no = F.row_number().over(Window.partitionBy("sku").orderBy(F.desc("dates")))

    def get_latest_days(day_totals: DataFrame) -> DataFrame:
        ranked = aggregate_daily_totals(day_totals).withColumn("lag_no", lag_no)
        return ranked.where(F.col("lag_no") <= LAG_DEPTH).drop("lag_no")

    state = _maintain_sku_state(
        Inputs(spark, source), output_dir, "live_demand_lags", get_latest_days, pace
    )
    lags = demand_from_totals(state).withColumn("lag_no", lag_no)
    return lags.select("sku", "lag_no", "dates", "num_purchases", "price")


def _maintain_sku_state(
    inputs: Inputs, output_dir: str | None, store_name: str, merge_fn: Fold, pace: Pace
) -> DataFrame:
    """Maintain the most recent daily totals for each SKU. An evicted day never re-enters the state.

    Each micro-batch writes only the SKUs it contains and reads no state for other SKUs.
    """
    store = Store(
        inputs.spark, f"{resolve_output_folder(inputs.spark, output_dir)}/{store_name}"
    )

    def upsert(increment: Increment, purchases: DataFrame) -> None:
        increment.append_changes("latest_days", daily_totals(purchases), merge_fn)

    run_into(store, inputs.stream("purchases", pace.files_per_trigger), upsert, pace)
    return merge_fn(store.read("latest_days"))
