"""Reports on pricing runs: scores, feed completeness and offer conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import clamp, sum_or_zero
from pricewright.operators.ordering import with_descending_rank
from pricewright.operators.runs import (
    EXPECTED_BATCHES_PER_RUN,
    batch_scores,
    quoted_offers,
    sales_aggregates,
    with_score_change,
    parse_scores,
)
from pricewright.partitioning import repartition_for_parsing
from pricewright.sources import replies
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import materialize
from pricewright.sources.schemas import BATCH_KEY

# Offers are bucketed in steps of 5% of the lowest competitor price, from 70% to 130%.
_BUCKETS_PER_QUOTE = 20
_LOWEST_BUCKET, _HIGHEST_BUCKET = 14, 26


def extract_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's score after each batch, or null if the reply has no score."""
    return batch_scores(Inputs(spark, source)["score_replies"]).drop("received_at")


def score_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Report every run's score after each batch, with its change from the previous score."""
    return with_score_change(extract_scores(spark, source))


def feed_run_audit(
    spark: SparkSession,
    source: Source,
    *,
    batches_per_run: int = EXPECTED_BATCHES_PER_RUN
) -> DataFrame:
    """Report whether each run's feed is complete and which batches must be refetched."""
    log = Inputs(spark, source)["request_batches"]
    deduplicated = log.groupBy(BATCH_KEY).agg(
        F.count("*").alias("copies"), F.any_value("body").alias("body")
    )
    kind, batch = F.col("kind"), F.col("batch_idx")
    is_readable = kind == replies.READABLE
    expected = F.sequence(F.lit(0), F.lit(batches_per_run - 1))
    fetched = F.collect_set(
        F.when(is_readable & batch.between(0, batches_per_run - 1), batch)
    )
    return (
        replies.parse_replies(
            repartition_for_parsing(deduplicated, log), replies.REQUEST_SCHEMA
        )
        .groupBy("run_id")
        .agg(
            F.expr("sum(copies - 1) AS repeated_rows"),
            F.count_if(is_readable).alias("readable_batches"),
            F.count_if(kind == replies.UNREADABLE).alias("unreadable_batches"),
            sum_or_zero(F.array_size("records")).alias("requests"),
            F.bool_or(kind == replies.END_OF_FEED).alias("finished"),
            F.array_except(expected, fetched).alias("refetch"),
        )
    )


def run_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all runs by final score, including sales totals from their feedback."""
    inputs = Inputs(spark, source)
    scored_batch = F.when(F.isnotnull("score"), F.col("batch_idx"))
    final_scores = (
        parse_scores(inputs["score_replies"])
        .groupBy("run_id")
        .agg(
            F.max_by("score", scored_batch).alias("final_score"),
            F.max(scored_batch).alias("last_batch_idx"),
        )
    )
    records = F.posexplode_outer(replies.parse_records("body", replies.FEEDBACK_SCHEMA))
    sales = (
        replies.deduplicate_replies(inputs["feedback_batches"])
        .select("run_id", records.alias("position", "record"))
        .select("run_id", "position", "record.*")
        .groupBy("run_id")
        .agg(F.count("position").alias("offers"), *sales_aggregates())
    )
    sales_cols = ["offers", "sold", "revenue"]
    runs = materialize(final_scores.join(sales, "run_id", "full").fillna(0, sales_cols))
    ranked = with_descending_rank(runs, "final_score", "score_rank")
    return ranked.select(
        "run_id", "final_score", "last_batch_idx", "score_rank", *sales_cols
    )


def conversion_by_price_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the conversion rate by offer price relative to the lowest competitor price.

    Bucket 20 starts at that price, 19 is up to 5% cheaper, and so on. The first and last buckets
    are open-ended. Offers without a quote fall in the null bucket.
    """
    inputs = Inputs(spark, source)
    scaled_ratio = F.col("price") * _BUCKETS_PER_QUOTE / F.col("quote")
    bucket = F.floor(clamp(scaled_ratio, _LOWEST_BUCKET, _HIGHEST_BUCKET)).cast("int")
    return (
        quoted_offers(inputs["feedback_batches"], inputs["competitor_prices"])
        .groupBy(bucket.alias("gap_bucket"))
        .agg(F.count("*").alias("offers"), *sales_aggregates())
        .selectExpr(
            "gap_bucket", "offers", "sold", "sold / offers AS conversion", "revenue"
        )
    )
