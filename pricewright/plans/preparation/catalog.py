"""Encode the product catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.catalog import ENCODED_CODES, prepare_catalog
from pricewright.operators.one_hot import EncodedTable, Vocabulary
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source


def prepare_sku_catalog(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Add each product's lifespan and one-hot encode its codes.

    Writes `prepared_catalog` as CSV with a 0/1 column per indicator. The result lists each row's
    active indicators instead, so that its schema does not depend on the data.
    """
    prepared = prepare_catalog(Inputs(spark, source)["sku_catalog"])
    prepared.save(f"{resolve_output_folder(spark, output_dir)}/prepared_catalog", "csv")
    return _with_indicator_count(prepared)


def encode_with_stored_vocabulary(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    vocabulary_dir: str | None = None,
    created_before: date = date(2019, 11, 1),
) -> DataFrame:
    """Encode the catalog with a saved vocabulary to keep training and scoring consistent.

    Without a `vocabulary_dir`, first fits one on the products created before `created_before` and
    saves it as `vocabulary`. Out-of-vocabulary values set no indicator; `unseen_columns` lists the
    columns that contain them.
    """
    catalog = Inputs(spark, source)["sku_catalog"]
    if vocabulary_dir is None:
        vocabulary_dir = f"{resolve_output_folder(spark, output_dir)}/vocabulary"
        known_products = catalog.where(F.col("creation_date") < created_before)
        Vocabulary.fit(known_products, ENCODED_CODES).save(spark, vocabulary_dir)
    vocabulary = Vocabulary.load(spark, vocabulary_dir)
    flagged = catalog.withColumn("unseen_columns", vocabulary.unseen_columns())
    encoded = _with_indicator_count(prepare_catalog(flagged, vocabulary))
    return encoded.select("sku", "hot_indicators", "unseen_columns", "indicator_count")


def _with_indicator_count(table: EncodedTable) -> DataFrame:
    return table.listed().withColumn(
        "indicator_count", F.lit(len(table.vocabulary.indicators))
    )
