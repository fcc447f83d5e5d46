"""Predict an offer's conversion probability from its price and the lowest competitor price."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import clamp
from pricewright.sources.versions import latest_version, new_version

# Clip probabilities: no outcome is certain, and exactly 0 or 1 can give an infinite log loss.
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class ConversionModel:
    """A logistic regression model and the base conversion rate of its training data."""

    regression: LogisticRegressionModel
    base_rate: float

    @classmethod
    def fit(cls, offers: DataFrame) -> "ConversionModel":
        """Fit a model of `bought` from a positive `price` and a nullable `price_ratio`."""
        base_rate = offers.agg(F.avg("bought")).first()[0]
        if base_rate is None:
            raise ValueError(
                "there are no answered offers to fit a conversion model on"
            )
        estimator = LogisticRegression(labelCol="bought", regParam=1e-3, tol=1e-4)
        return cls(
            estimator.fit(offers.select("bought", _log_ratio_features())), base_rate
        )

    def predict(self, offers: DataFrame) -> DataFrame:
        """Add each offer's conversion `probability`."""
        scored = self.regression.transform(offers.select("*", _log_ratio_features()))
        prob = clamp(
            vector_to_array("probability")[1], _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
        )
        return scored.select(*offers.columns, prob.alias("probability"))

    def save(self, spark: SparkSession, path: str) -> None:
        with new_version(spark, path, {"base_rate": self.base_rate}) as version_dir:
            self.regression.save(version_dir)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ConversionModel":
        version_dir, metadata = latest_version(spark, path)
        return cls(LogisticRegressionModel.load(version_dir), metadata["base_rate"])


def _log_ratio_features() -> Column:
    """Build the features, clipping the ratio to [0.5, 2] so mistyped quotes cannot skew the fit."""
    log_ratio = F.coalesce(F.log(clamp(F.col("price_ratio"), 0.5, 2.0)), F.lit(0.0))
    ratio_missing = F.isnull("price_ratio").cast("double")
    return array_to_vector(F.array(log_ratio, ratio_missing, F.log1p("price"))).alias(
        "features"
    )
