"""Static product features: each product's lifespan and its one-hot encoded codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.operators.one_hot import EncodedTable, Vocabulary

# Catalog codes to one-hot encode, and finer-grained category codes to drop.
ENCODED_CODES = ("fincode", "ui1_code", "vendor", "brand_code")
UNUSED_CODES = ("ui2_code", "ui3_code")


def with_sku_key(catalog: DataFrame) -> DataFrame:
    """Rename `sku_id` to `sku`, the join key used by all other tables."""
    return catalog.withColumnRenamed("sku_id", "sku")


def without_unused_codes(catalog: DataFrame) -> DataFrame:
    return catalog.drop(*UNUSED_CODES)


def lifespan_days() -> dict[str, Column]:
    """Return the days from creation to expiration, negative if the dates are reversed."""
    return {"creation_expiration_days": F.datediff("expiration_date", "creation_date")}


def prepare_catalog(
    catalog: DataFrame, vocabulary: Vocabulary | None = None
) -> EncodedTable:
    """Encode every catalog row, fitting a vocabulary on the catalog if none is provided."""
    vocabulary = vocabulary or Vocabulary.fit(catalog, ENCODED_CODES)
    products = without_unused_codes(with_sku_key(catalog))
    return vocabulary.encode(products.withColumns(lifespan_days()))
