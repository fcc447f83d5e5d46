"""Standalone model evaluation steps. None of them trains a model or writes output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import quoted
from pricewright.functions.dates import Month
from pricewright.functions.metrics import Metric, wape
from pricewright.models.demand import HOLDOUT_MONTH
from pricewright.models.layout import FeatureLayout
from pricewright.operators.features import LABEL, load_or_build_train_set
from pricewright.plans.forecasting.evaluation import forecast_metrics
from pricewright.plans.preparation.steps import daily_purchases
from pricewright.sources.inputs import Inputs, Source


def month_holdout_split(
    spark: SparkSession, source: Source, *, holdout: Month = HOLDOUT_MONTH
) -> DataFrame:
    """Assign each SKU-day to the train or validation split."""
    split_name = F.when(holdout.contains(), "validation").otherwise("train")
    return daily_purchases(spark, source).withColumn("split_name", split_name)


def feature_label_split(spark: SparkSession, source: Source) -> DataFrame:
    """Select the label followed by the model features from the train set."""
    train_set = load_or_build_train_set(Inputs(spark, source))
    numeric_cols = map(quoted, FeatureLayout.of(train_set).numeric)
    return train_set.listed().select(LABEL, *numeric_cols, "hot_indicators")


def metric_mae(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean absolute error of each lag-based forecast."""
    return forecast_metrics(spark, source).select("forecast", "mae")


def metric_rmse(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the root mean squared error of each lag-based forecast."""
    return forecast_metrics(spark, source).select("forecast", "rmse")


def custom_eval_metric(
    spark: SparkSession, source: Source, *, metric: Metric = wape
) -> DataFrame:
    """Evaluate each lag-based forecast with a custom metric."""
    return forecast_metrics(spark, source, metric=metric).select(
        "forecast", "custom_metric"
    )
