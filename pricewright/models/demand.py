"""Demand model that predicts a SKU's daily purchases from that day's features."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.dates import Month
from pricewright.functions.metrics import Metric, measure
from pricewright.models.boosting import (
    BoostingSettings,
    best_round,
    fit_with_early_stopping,
    errors_by_round,
    truncate_ensemble,
    schedule_fits,
    training_task_count,
    split_gains,
)
from pricewright.models.layout import FeatureLayout
from pricewright.operators.daily import lag_specs
from pricewright.operators.features import LABEL
from pricewright.operators.one_hot import EncodedTable
from pricewright.partitioning import reuse_shuffles
from pricewright.sources import files
from pricewright.sources.versions import latest_version, new_version

HOLDOUT_MONTH = Month(2019, 11)

# Training sets up to this size use little memory, so they skip repartitioning and slot packing.
_SMALL_FIT_ROWS = 250_000
# Adjacent rows are similar, so keeping them together improves compression and training speed.
_ROWS_PER_RUN = 128


def split_holdout(
    train_set: EncodedTable, month: Month
) -> tuple[EncodedTable, EncodedTable]:
    """Return (train, holdout), holding out `month` and training on all others, even later ones."""
    in_month = month.contains()
    return train_set.where(~in_month), train_set.where(in_month)


def error_metrics(prediction: Column | str = "prediction") -> list[Column]:
    """Return `mae` and `rmse` aggregate expressions comparing the prediction with the label."""
    return [measure(name, LABEL, prediction).alias(name) for name in ("mae", "rmse")]


@dataclass(frozen=True)
class DemandModel:
    """A fitted GBT model and its feature layout. `history` holds the per-round holdout errors."""

    layout: FeatureLayout
    settings: BoostingSettings
    trees: GBTRegressionModel
    history: Mapping[Metric, Sequence[float]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        train: EncodedTable,
        holdout: EncodedTable | None = None,
        settings: BoostingSettings = BoostingSettings(),
        metric: Metric = "rmse",
        also_track: Sequence[Metric] = (),
    ) -> "DemandModel":
        """Fit with squared error loss and truncate at the round with the lowest holdout `metric`.

        All rounds are kept if the holdout is missing or empty.
        """
        spark = train.rows.sparkSession
        settings = settings.as_used()
        layout, examples = _prepare_training_examples(
            train, train.rows.count(), settings
        )
        if holdout is None or holdout.rows.isEmpty():
            return cls(
                layout, settings, settings.regressor(settings.rounds).fit(examples)
            )
        holdout_examples = _build_examples(holdout, layout, settings)
        model, errors = fit_with_early_stopping(
            examples, holdout_examples, settings, metric
        )
        history = {metric: errors}
        for name in set(also_track) - {metric}:
            history[name] = errors_by_round(model, holdout_examples, name)[
                : len(errors)
            ]
        return cls(
            layout,
            settings,
            truncate_ensemble(spark, model, best_round(errors)),
            history,
        )

    @classmethod
    def fit_each(
        cls, train: EncodedTable, candidates: Sequence[BoostingSettings]
    ) -> list["DemandModel"]:
        """Fit one model per candidate without early stopping, concurrently for small datasets."""
        candidates = [settings.as_used() for settings in candidates]
        if len({settings.size_damping for settings in candidates}) != 1:
            raise ValueError(
                "candidates that share their vectors need one size damping"
            )
        num_rows = train.rows.count()
        layout, examples = _prepare_training_examples(train, num_rows, candidates[0])
        fits = (partial(c.regressor(c.rounds).fit, examples) for c in candidates)
        models = schedule_fits(
            train.rows.sparkSession, ((num_rows, fit) for fit in fits)
        )
        return [
            cls(layout, settings, model) for settings, model in zip(candidates, models)
        ]

    @property
    def rounds_kept(self) -> int:
        return self.trees.getNumTrees

    def predict(self, table: EncodedTable) -> DataFrame:
        """Add a `prediction` column of purchase counts, without rounding or clipping."""
        return self.trees.transform(self.layout.with_vectors(table)).drop("features")

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain (squared error reduction)."""
        gains = dict.fromkeys(self.layout.names, 0.0)
        for slot, below_zero, gain in split_gains(SparkSession.active(), self.trees):
            gains[self.layout.split_feature(slot, below_zero)] += gain
        total = sum(gains.values()) or 1.0
        return {name: gain / total for name, gain in gains.items()}

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under `path`, creating the directory if needed."""
        metadata = {"layout": asdict(self.layout), "settings": asdict(self.settings)}
        with new_version(spark, path, metadata) as version_dir:
            self.trees.save(version_dir)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DemandModel":
        version_dir, metadata = latest_version(spark, path)
        return cls(
            FeatureLayout(**metadata["layout"]),
            BoostingSettings(**metadata["settings"]),
            GBTRegressionModel.load(version_dir),
        )


def _prepare_training_examples(
    train: EncodedTable, num_rows: int, settings: BoostingSettings
) -> tuple[FeatureLayout, DataFrame]:
    if not num_rows:
        raise ValueError("there are no rows to fit a demand model on")
    layout = FeatureLayout.of(train)
    if num_rows <= _SMALL_FIT_ROWS:
        layout = replace(layout, places=None)
        return layout, _build_examples(train, layout, settings)
    return layout, _repartition_examples(
        _build_examples(train, layout, settings), num_rows
    )


def _repartition_examples(examples: DataFrame, num_rows: int) -> DataFrame:
    """Repartition the examples evenly, in a deterministic order so seeded fits are reproducible.

    MLlib scans its input three times, so the shuffle files store the already assembled vectors.
    """
    num_partitions = training_task_count(examples.sparkSession, num_rows)
    indexed = examples.withColumn("_row", F.monotonically_increasing_id())
    repartitioned = indexed.repartition(
        num_partitions, F.expr(f"_row DIV {_ROWS_PER_RUN}")
    )
    return reuse_shuffles(repartitioned.sortWithinPartitions("_row").drop("_row"))


def _build_examples(
    table: EncodedTable, layout: FeatureLayout, settings: BoostingSettings
) -> DataFrame:
    """Build a DataFrame of labels, sample weights and feature vectors.

    The result is not cached: MLlib only reads it for binning and needs the memory for the bins.
    """
    label = F.col(LABEL).cast("double").alias("label")
    weight = F.lit(1.0)
    if settings.size_damping:
        # A SKU's first day has no lagged demand, so fall back to the label.
        peak_demand = F.coalesce(F.greatest(*lag_specs([LABEL])), LABEL)
        weight = F.pow(F.greatest(peak_demand, weight), -settings.size_damping)
    # MLlib only truncates the lineage of long fits if a checkpoint directory is set.
    files.get_shared_folder(table.rows.sparkSession)
    return layout.with_vectors(table).select(label, weight.alias("weight"), "features")
