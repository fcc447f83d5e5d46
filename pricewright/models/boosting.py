"""MLlib gradient-boosted regression trees with early stopping and best-round selection."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.concurrency import Result, side_by_side
from pricewright.functions.metrics import Metric, measure
from pricewright.partitioning import full_waves
from pricewright.sources.files import create_scratch_folder
from pricewright.sources.outputs import materialize

_DEFAULT_DEPTH, _DEFAULT_LEAVES = 8, 128
_FEWEST_ROUNDS_TO_TRY = 50
_TREES_PER_PASS = 25
_FEWEST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 250_000
# MLlib caches about 500 bytes per training row for the duration of a fit.
_ROWS_HELD_PER_CORE = 1_000_000


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters, with defaults for a full training run.

    MLlib grows trees level-wise, so depth d allows 2^d leaves. An explicit `max_depth` is used as
    is, and rejected if it could exceed an explicit `max_leaves`. Otherwise the depth is the largest
    that `max_leaves` (default 128) allows, capped at 8.

    With `size_damping` p, each row has sample weight 1 / (the SKU's recent peak demand)^p, both in
    training and in the holdout RMSE and MAE. At 0, best sellers dominate the splits. At 2, each SKU
    contributes its relative error, which lets the model learn the price effect.
    """

    rounds: int = 1000
    patience: int = 1000
    learning_rate: float = 0.005
    max_depth: int | None = None
    max_leaves: int | None = None
    max_bins: int = 512
    row_share: float = 0.7
    feature_share: float = 0.9
    min_leaf_rows: int = 20
    size_damping: float = 0.0
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.rounds, self.patience, self.depth) < 1:
            raise ValueError(
                f"rounds, patience, depth and leaves leave no tree to grow: {self}"
            )
        if self.max_leaves is not None and 2**self.depth > self.max_leaves:
            raise ValueError(
                f"depth {self.depth} cannot be held to {self.max_leaves} leaves"
            )

    @property
    def depth(self) -> int:
        if self.max_depth is not None:
            return self.max_depth
        return min(
            _DEFAULT_DEPTH, (self.max_leaves or _DEFAULT_LEAVES).bit_length() - 1
        )

    def as_used(self) -> "BoostingSettings":
        """Return a copy with `max_depth` and `max_leaves` set to their effective values."""
        return replace(self, max_depth=self.depth, max_leaves=2**self.depth)

    def regressor(self, rounds: int) -> GBTRegressor:
        """Build the MLlib estimator, which reads the `label`, `features` and `weight` columns.

        The learning rate is halved because MLlib fits the first tree at full weight and later
        trees to twice the residual.
        """
        return GBTRegressor(
            lossType="squared",
            weightCol="weight",
            maxIter=rounds,
            stepSize=self.learning_rate / 2,
            maxDepth=self.depth,
            maxBins=self.max_bins,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


def training_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks to partition the training rows across.

    MLlib caches each partition as one block, which must fit in memory entirely, and every tree
    level waits for the slowest task. Partitions are therefore small and spread evenly over cores.
    """
    num_tasks = full_waves(spark, num_rows / _MOST_ROWS_PER_TASK)
    return min(num_tasks, math.ceil(num_rows / _FEWEST_ROWS_PER_TASK))


def schedule_fits(
    spark: SparkSession, fits: Iterable[tuple[int, Callable[[], Result]]]
) -> list[Result]:
    """Run fits given as (row count, callable) pairs and return their results in order.

    Small fits run concurrently. Large fits already saturate all cores, and running them together
    would evict each other's cached rows, forcing disk reads at every level of every tree.
    """
    max_batch_rows = _ROWS_HELD_PER_CORE * spark.sparkContext.defaultParallelism
    results, batch, batch_rows = [], [], 0
    for num_rows, fit in fits:
        if batch_rows + num_rows > max_batch_rows:
            results += side_by_side(spark, batch)
            batch, batch_rows = [], 0
        batch.append(fit)
        batch_rows += num_rows
    return results + side_by_side(spark, batch)


def best_round(errors: Sequence[float]) -> int:
    """Return the 1-based round with the lowest error, taking the earliest on ties."""
    return errors.index(min(errors)) + 1


def truncate_at_early_stop(errors: Sequence[float], patience: int) -> Sequence[float]:
    """Truncate the error history once `patience` rounds pass without improvement."""
    best_index = 0
    for index, error in enumerate(errors):
        if error < errors[best_index]:
            best_index = index
        if index - best_index >= patience:
            return errors[: index + 1]
    return errors


def fit_with_early_stopping(
    train: DataFrame, holdout: DataFrame, settings: BoostingSettings, metric: Metric
) -> tuple[GBTRegressionModel, Sequence[float]]:
    """Train until the holdout error stops improving; return the model and its per-round errors.

    MLlib supports neither patience nor warm starts, so the model is refitted with twice the rounds
    until early stopping triggers. This keeps the cost proportional to the rounds actually needed.
    """
    rounds = min(settings.rounds, max(2 * settings.patience, _FEWEST_ROUNDS_TO_TRY))
    while True:
        model = settings.regressor(rounds).fit(train)
        errors = truncate_at_early_stop(
            errors_by_round(model, holdout, metric), settings.patience
        )
        if (
            rounds == settings.rounds
            or len(errors) - best_round(errors) >= settings.patience
        ):
            return model, errors
        rounds = min(settings.rounds, 2 * rounds)


def errors_by_round(
    model: GBTRegressionModel, examples: DataFrame, metric: Metric
) -> list[float]:
    """Return the ensemble's error after each boosting round."""
    if metric == "rmse":
        return [
            math.sqrt(error)
            for error in model.evaluateEachIteration(examples, "squared")
        ]
    if metric == "mae":
        return list(model.evaluateEachIteration(examples, "absolute"))

    weighted_trees = list(zip(model.trees, model.treeWeights))
    df = examples.withColumn("sum_0", F.lit(0.0))
    sum_col = "sum_0"
    errors = []
    for start in range(0, len(weighted_trees), _TREES_PER_PASS):
        if start:
            df = materialize(df.select("label", "features", sum_col))
        metric_exprs = []
        for tree, weight in weighted_trees[start : start + _TREES_PER_PASS]:
            prev_sum_col = sum_col
            sum_col = f"sum_{start + len(metric_exprs) + 1}"
            running_sum = F.col(prev_sum_col) + F.col("prediction") * weight
            df = tree.transform(df).withColumn(sum_col, running_sum).drop("prediction")
            metric_exprs.append(measure(metric, "label", sum_col))
        errors += df.agg(*metric_exprs).first()
    if None in errors:
        raise ValueError("the deciding metric has no value on this holdout")
    return errors


def truncate_ensemble(
    spark: SparkSession, model: GBTRegressionModel, num_trees: int
) -> GBTRegressionModel:
    """Keep the first `num_trees` trees. Only the JVM class exposes the required constructor."""
    if num_trees == model.getNumTrees:
        return model
    java_model = model._java_obj
    model_class = spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel
    tree_args = java_model.trees()[:num_trees], java_model.treeWeights()[:num_trees]
    return GBTRegressionModel(
        model_class(java_model.uid(), *tree_args, java_model.numFeatures())
    )


def split_gains(
    spark: SparkSession, model: GBTRegressionModel
) -> list[tuple[int, bool, float]]:
    """Sum the squared error reduction by vector slot and by whether the threshold is negative.

    MLlib's feature importances are aggregated per slot. Only the saved model exposes each split.
    """
    model_path = f"{create_scratch_folder(spark)}/trees"
    model.save(model_path)
    splits = (
        spark.read.parquet(f"{model_path}/data")
        .select("nodeData.*")
        .where("leftChild >= 0")
    )
    grouped = splits.groupBy(
        "split.featureIndex", F.expr("split.leftCategoriesOrThreshold[0] < 0")
    )
    return grouped.agg(F.expr("sum(gain * impurityStats[0])")).collect()
