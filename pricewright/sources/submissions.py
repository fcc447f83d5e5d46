"""Encode priced batches as the JSON bodies that the pricing service expects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.sources.schemas import BATCH_KEY

PRICE_DECIMALS = 10


def build_submission_bodies(batches: DataFrame, prices: DataFrame) -> DataFrame:
    """Build one JSON array of records per batch, with control totals for validation.

    `batches` lists the batches to submit; a batch with no rows in `prices` gets `[]`. Each body
    corresponds to a single reply, so its size depends on that reply and not on the whole log.
    """
    record = F.struct("dates", F.col("sku").alias("SKU"), "user_id", "price")
    records = F.sort_array(F.collect_list(record))
    bodies = (
        prices.withColumn("price", F.round("price", PRICE_DECIMALS))
        .groupBy(BATCH_KEY)
        .agg(
            F.to_json(records, {"ignoreNullFields": "false"}).alias("body"),
            F.count("*").alias("record_count"),
            F.count("price").alias("priced_count"),
            F.sum("price").alias("price_sum"),
        )
    )
    submissions = batches.join(bodies, BATCH_KEY, "left")
    return submissions.fillna({"body": "[]", "record_count": 0, "priced_count": 0})
