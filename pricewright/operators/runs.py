"""Extract the scores and offer outcomes of pricing runs from the response logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import sum_or_zero
from pricewright.operators.daily import with_calendar
from pricewright.operators.joins import lookup_join
from pricewright.operators.lookups import cheapest_quotes
from pricewright.operators.pricing import filter_dated_requests
from pricewright.partitioning import repartition_for_parsing
from pricewright.sources.replies import FEEDBACK_SCHEMA, decode_log, parse_score
from pricewright.sources.schemas import BATCH_KEY, WEEK_KEY

# A complete run fetches one batch a day for this many days.
EXPECTED_BATCHES_PER_RUN = 30


def parse_scores(score_log: DataFrame) -> DataFrame:
    """Parse each logged response body into a `score`, or null if it contains none."""
    return repartition_for_parsing(score_log, score_log).select(
        *BATCH_KEY, "received_at", parse_score().alias("score")
    )


def batch_scores(score_log: DataFrame) -> DataFrame:
    """Return the scores deduplicated by run and batch."""
    return parse_scores(score_log).dropDuplicates(BATCH_KEY)


def with_score_change(scores: DataFrame) -> DataFrame:
    """Add `score_diff`: the change from the run's previous non-null score, or from 0 if none."""
    run_window = Window.partitionBy("run_id").orderBy("batch_idx")
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_score = F.coalesce(
        F.last("score", ignorenulls=True).over(preceding_window), F.lit(0.0)
    )
    return scores.withColumn("score_diff", F.col("score") - previous_score)


def sales_aggregates() -> list[Column]:
    """Return the `sold` and `revenue` aggregate expressions for feedback records."""
    is_sold = F.col("bought") == 1
    return [
        F.count_if(is_sold).alias("sold"),
        sum_or_zero("price", is_sold).alias("revenue"),
    ]


def get_labeled_offers(
    feedback_batches: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return the feedback records with a valid date, a positive price and a 0/1 `bought` label."""
    records = decode_log(feedback_batches, FEEDBACK_SCHEMA, *passthrough_cols)
    return with_calendar(
        filter_dated_requests(records.where("price > 0 AND bought IN (0, 1)"))
    )


def quoted_offers(
    feedback_batches: DataFrame, competitor_prices: DataFrame
) -> DataFrame:
    """Return labeled offers with their SKU-week's lowest competitor `quote`, or null if none."""
    offers = get_labeled_offers(feedback_batches)
    return lookup_join(offers, cheapest_quotes(competitor_prices), WEEK_KEY)
