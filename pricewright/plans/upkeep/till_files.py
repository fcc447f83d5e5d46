"""Ingest point-of-sale (POS) exports into stored tables, processing each file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.daily import daily_totals, mean_price
from pricewright.operators.increments import (
    upsert_daily_totals,
    ingest_pos_files,
    split_by_time,
)
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.schemas import DAY_KEY
from pricewright.sources.store import Store
from pricewright.sources.till_files import OK


def ingest_purchase_files(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse purchase CSV files against the declared schema and quarantine invalid lines.

    Writes typed `file_purchases` and raw `quarantined_lines` to the `ingested_files` store,
    skipping files already ingested. Returns every stored line with its validation result.
    """
    store = Store(spark, f"{resolve_output_folder(spark, output_dir)}/ingested_files")
    with store.increment() as increment:
        ingest_pos_files(increment, Inputs(spark, source)["purchase_files"])
    valid_df = store.read("file_purchases").withColumn("verdict", F.lit(OK))
    quarantined_df = store.read("quarantined_lines").drop("raw_line")
    return quarantined_df.unionByName(valid_df, allowMissingColumns=True)


def merge_purchase_files(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    increments: int = 2,
) -> DataFrame:
    """Merge purchase files, including late-arriving records, into the stored daily demand.

    The `merged_demand` store is initialized from the purchases table. Files are then merged
    incrementally in arrival order, so an interruption loses little work and no file is merged
    twice. `merge_action` indicates whether each SKU-day was inserted, updated or unchanged.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, f"{resolve_output_folder(spark, output_dir)}/merged_demand")
    if "daily_totals" not in store:
        with store.increment() as increment:
            totals = daily_totals(inputs["purchases"])
            upsert_daily_totals(
                increment, totals.selectExpr("*", "1L AS in_table", "0L AS in_files")
            )
    for files in split_by_time(inputs["purchase_files"], "received_at", increments):
        with store.increment() as increment:
            totals = daily_totals(ingest_pos_files(increment, files))
            upsert_daily_totals(
                increment, totals.selectExpr("*", "0L AS in_table", "1L AS in_files")
            )

    action = F.expr(
        "IF(in_files = 0, 'unchanged', IF(in_table = 0, 'inserted', 'updated'))"
    )
    return store.read("daily_totals").select(
        *DAY_KEY,
        "num_purchases",
        mean_price().alias("price"),
        action.alias("merge_action"),
    )
