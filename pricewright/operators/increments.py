"""Incrementally load new data into stored tables. All loads are idempotent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import all_not_null
from pricewright.operators.daily import (
    LAG_DEPTH,
    add_totals,
    daily_totals,
    demand_from_totals,
    lag_specs,
    sku_date_window,
    with_lags,
)
from pricewright.operators.features import Dimensions, build_daily_features, train_rows
from pricewright.operators.lookups import current_quotes
from pricewright.operators.one_hot import EncodedTable, Vocabulary
from pricewright.partitioning import (
    repartition_by_sku,
    repartition_for_parsing,
    scan_partition_count,
)
from pricewright.sources.outputs import materialize
from pricewright.sources.schemas import DAY_KEY, SCHEMAS, WEEK_KEY
from pricewright.sources.store import Increment, Store, by_month, by_weeks, replacing
from pricewright.sources.till_files import (
    filter_invalid_lines,
    filter_valid_lines,
    parse_till_files,
)


def split_by_time(
    df: DataFrame, timestamp_col: str, num_increments: int
) -> list[DataFrame]:
    """Split a backlog into equal-length time intervals, to be applied in order."""
    if num_increments < 1:
        raise ValueError("a backlog needs at least one increment")
    micros = F.unix_micros(timestamp_col)
    min_ts, max_ts = (
        bound or 0 for bound in df.agg(F.min(micros), F.max(micros)).first()
    )
    boundary_micros = (
        min_ts + (max_ts + 1 - min_ts) * i // num_increments
        for i in range(num_increments + 1)
    )
    boundaries = [_timestamp_literal(boundary) for boundary in boundary_micros]
    ts = F.col(timestamp_col)
    return [
        df.where((ts >= start) & (ts < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def ingest_pos_files(increment: Increment, files: DataFrame) -> DataFrame:
    """Ingest point-of-sale files that have not been loaded yet and return their valid lines.

    Appends valid lines to `file_purchases`, invalid lines to `quarantined_lines` and file names to
    `loaded_files`.
    """
    new_files = files.select("file_name", "csv_text").dropDuplicates(["file_name"])
    if "loaded_files" in increment:
        new_files = new_files.join(
            increment.read("loaded_files"), "file_name", "left_anti"
        )
    lines = materialize(parse_till_files(repartition_for_parsing(new_files, files)))
    written = increment.append_each(
        file_purchases=filter_valid_lines(lines),
        quarantined_lines=filter_invalid_lines(lines),
        loaded_files=new_files.select("file_name"),
    )
    return written["file_purchases"]


def upsert_daily_totals(increment: Increment, totals: DataFrame) -> None:
    """Insert new SKU-days into `daily_totals` and add to the counters of existing ones."""
    increment.merge("daily_totals", totals, add_totals, by_month())


def upsert_quotes(increment: Increment, competitor_prices: DataFrame) -> None:
    """Upsert the latest row per SKU-week into `current_quotes`; quarantine rows with null keys."""
    increment.merge(
        "current_quotes",
        current_quotes(competitor_prices),
        lambda existing, arriving: current_quotes(existing.unionByName(arriving)),
        by_weeks(),
    )
    null_key_quotes = competitor_prices.where(~all_not_null(*WEEK_KEY))
    if "quarantined_quotes" in increment:
        null_key_quotes = null_key_quotes.exceptAll(
            increment.read("quarantined_quotes")
        )
    increment.append("quarantined_quotes", null_key_quotes)


def load_stored_vocabulary(store: Store) -> Vocabulary | None:
    """Load the stored training set's vocabulary, if any. All later rows must be encoded with it."""
    return (
        Vocabulary(store.notes["vocabulary"]) if "vocabulary" in store.notes else None
    )


def load_stored_train_set(store: Store) -> EncodedTable:
    return EncodedTable(store.read("train_set"), load_stored_vocabulary(store))


def refresh_features(
    store: Store, purchases: DataFrame, dimensions: Dimensions
) -> None:
    """Update `train_set` with the purchases loaded since the last refresh.

    History comes from `daily_totals`, so earlier purchases are not reprocessed. Loads must arrive
    in order but may be partial, so `latest_load` records the processed rows of the latest load to
    exclude them next time. The first call is a full refresh; later calls record the rebuilt
    SKU-days in `refreshed_days`.
    """
    arriving = purchases = purchases.select(*SCHEMAS["purchases"].declared)
    if "loaded_until" in store.notes:
        recent = purchases.where(
            F.col("loaded_at") >= _timestamp_literal(store.notes["loaded_until"])
        )
        arriving = materialize(recent.exceptAll(store.read("latest_load")))
    high_watermark = arriving.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    if high_watermark is None and "train_set" in store:
        return

    with store.increment() as increment:
        refresh_fn = _incremental_refresh if "train_set" in store else _full_refresh
        refreshed = refresh_fn(increment, arriving, dimensions)
        increment.merge(
            "train_set", refreshed.rows, replacing(DAY_KEY), by_month(), rebalance=False
        )
        increment.notes["vocabulary"] = dict(dimensions.vocabulary.values)
        if high_watermark is not None:
            increment.notes["loaded_until"] = high_watermark
            is_latest = F.col("loaded_at") == _timestamp_literal(high_watermark)
            increment.replace("latest_load", purchases.where(is_latest))


def _timestamp_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _full_refresh(
    increment: Increment, purchases: DataFrame, dimensions: Dimensions
) -> EncodedTable:
    upsert_daily_totals(increment, daily_totals(purchases))
    totals = increment.read("daily_totals")
    increment.replace(
        "refreshed_days", _compute_affected_days(totals, arriving=totals.limit(0))
    )
    return build_daily_features(
        demand_from_totals(totals), dimensions, scan_partition_count(purchases)
    )


def _incremental_refresh(
    increment: Increment, purchases: DataFrame, dimensions: Dimensions
) -> EncodedTable:
    arriving = materialize(daily_totals(purchases))
    affected_days = _compute_affected_days(increment.read("daily_totals"), arriving)
    upsert_daily_totals(increment, arriving)
    return train_rows(
        repartition_by_sku(increment.replace("refreshed_days", affected_days)),
        dimensions,
    )


def _compute_affected_days(existing: DataFrame, arriving: DataFrame) -> DataFrame:
    """Recompute the SKU-days whose values or lag features depend on the arriving totals."""

    def with_source_flags(totals: DataFrame, was_stored: int) -> DataFrame:
        return totals.selectExpr(
            "*", f"{was_stored} AS was_stored", f"{1 - was_stored} AS arrived"
        )

    affected = existing.join(arriving.select("sku").distinct(), "sku", "left_semi")
    demand = demand_from_totals(
        add_totals(with_source_flags(affected, 1), with_source_flags(arriving, 0))
    )
    needs_refresh = F.max("arrived").over(sku_date_window().rowsBetween(-LAG_DEPTH, 0))
    merge_action = F.expr("IF(was_stored > 0, 'updated', 'inserted') AS merge_action")
    return (
        with_lags(demand)
        .withColumn("in_reach", needs_refresh)
        .where("in_reach > 0")
        .select(*DAY_KEY, merge_action, "num_purchases", "price", *lag_specs())
    )
