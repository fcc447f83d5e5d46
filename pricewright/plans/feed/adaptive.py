"""Reprice the logged runs with a strategy that adapts from batch to batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.models.adaptive import (
    CANDIDATES,
    choose_strategies,
    aggregate_feedback,
)
from pricewright.operators.lookups import current_quotes
from pricewright.operators.pricing import (
    PriceModel,
    filter_valid_requests,
    select_submission_columns,
)
from pricewright.operators.runs import get_labeled_offers, batch_scores
from pricewright.sources import replies
from pricewright.sources.files import resolve_output_folder, create_scratch_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.literals import create_small_dataframe
from pricewright.sources.outputs import materialize, save_table
from pricewright.sources.schemas import BATCH_KEY


def adaptive_repricing(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    exploration: float = 0.3,
) -> DataFrame:
    """Choose each batch's strategy and coefficient from the run's earlier feedback and scores.

    A run starts 1% below the lowest competitor price and switches to the candidate with the highest
    revenue per offer in its own feedback. After a score drop, it favours the least explored
    candidates, weighted by `exploration`. Only replies received before a batch are used.

    Writes the priced requests to `adaptive_prices`. Returns one row per readable batch with the
    chosen strategy, its supporting statistics and totals for the priced requests. `expected_yield`
    is the revenue per offer as a multiple of the lowest competitor price.
    """
    inputs = Inputs(spark, source)
    fitted = PriceModel.fit(
        current_quotes(inputs["competitor_prices"]), inputs["purchases"]
    )
    model = fitted.save(spark, create_scratch_folder(spark))
    parsed = replies.materialize_parsed_log(
        inputs["request_batches"], replies.REQUEST_SCHEMA
    )
    batches = parsed.where("records IS NOT NULL")
    offers = model.with_rival_stats(
        get_labeled_offers(inputs["feedback_batches"], "received_at")
    )
    feedback = aggregate_feedback(offers, CANDIDATES)
    scores = batch_scores(inputs["score_replies"])
    choices = materialize(
        choose_strategies(batches, feedback, scores, CANDIDATES, exploration)
    )

    requests = replies.explode_records(batches.join(choices, BATCH_KEY), "candidate")
    price = F.get(
        F.array([strategy.price_or_fallback() for strategy in CANDIDATES]), "candidate"
    )
    priced = model.with_lookups(filter_valid_requests(requests)).withColumn(
        "price", price
    )
    path = f"{resolve_output_folder(spark, output_dir)}/adaptive_prices"
    return _build_report(
        choices, save_table(select_submission_columns(priced, *BATCH_KEY), path)
    )


def _build_report(choices: DataFrame, priced_requests: DataFrame) -> DataFrame:
    totals = priced_requests.groupBy(BATCH_KEY).agg(
        F.count("*").alias("requests"), F.sum("price").alias("offered_value")
    )
    candidates = create_small_dataframe(
        choices.sparkSession,
        [
            (index, strategy.name, strategy.coefficient)
            for index, strategy in enumerate(CANDIDATES)
        ],
        "candidate int, strategy string, coefficient double",
    )
    diagnostic_cols = ["offers_seen", "expected_yield", "last_score", "exploring"]
    return (
        choices.join(candidates, "candidate")
        .select(*BATCH_KEY, "strategy", "coefficient", *diagnostic_cols)
        .join(totals, BATCH_KEY, "left")
        .fillna(0, ["requests", "offered_value"])
    )
