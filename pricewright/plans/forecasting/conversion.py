"""Train a conversion model on offer feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.models.conversion import ConversionModel
from pricewright.operators.runs import quoted_offers
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import materialize
from pricewright.sources.schemas import BATCH_KEY


def purchase_probability_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    training_batches: int = 24,
) -> DataFrame:
    """Model purchase probability from an offer's price relative to the lowest competitor price.

    Trains on the first `training_batches` of every run and writes `conversion_model`. Returns
    predictions for the later batches, with `base_rate`, the conversion rate of the training offers.
    """
    inputs = Inputs(spark, source)
    offers_with_quotes = quoted_offers(
        inputs["feedback_batches"], inputs["competitor_prices"]
    )
    offers = materialize(
        offers_with_quotes.selectExpr(
            *BATCH_KEY,
            "sku",
            "user_id",
            "price",
            "price / quote AS price_ratio",
            "bought",
        )
    )
    is_training = F.col("batch_idx") < training_batches
    model = ConversionModel.fit(offers.where(is_training))
    model.save(spark, f"{resolve_output_folder(spark, output_dir)}/conversion_model")
    return model.predict(
        offers.where(~is_training).withColumn("base_rate", F.lit(model.base_rate))
    )
