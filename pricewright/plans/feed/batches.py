"""Decode request and feedback batches, and encode submissions."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.strategies import (
    DEFAULT_COEFFICIENT,
    DEFAULT_STRATEGY,
    Strategy,
)
from pricewright.operators.pricing import (
    PriceModel,
    filter_valid_requests,
    select_submission_columns,
)
from pricewright.sources import replies
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import save_table
from pricewright.sources.schemas import BATCH_KEY
from pricewright.sources.submissions import build_submission_bodies


def decode_request_batches(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse the logged request replies into one row per request, keeping the raw date value.

    End-of-feed replies are skipped. Unreadable ones are written to `unreadable_request_batches`.
    """
    return _decode_batches(
        Inputs(spark, source), "request_batches", replies.REQUEST_SCHEMA, output_dir
    )


def decode_feedback_batches(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    record_schema: str = replies.FEEDBACK_SCHEMA,
) -> DataFrame:
    """Parse the logged feedback replies into rows using `record_schema`.

    Type mismatches become null. Unreadable replies are written to `unreadable_feedback_batches`.
    """
    return _decode_batches(
        Inputs(spark, source), "feedback_batches", record_schema, output_dir
    )


def drop_end_of_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Filter end-of-feed replies out of the request log."""
    return Inputs(spark, source)["request_batches"].where(~replies.is_end_of_feed())


def encode_submissions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strategy: str = DEFAULT_STRATEGY,
    coefficient: float = DEFAULT_COEFFICIENT,
) -> DataFrame:
    """Price every readable request batch and serialize it as a JSON array of records.

    Writes `submissions`, one row per run and batch, sorted by that key within each file.
    """
    inputs = Inputs(spark, source)
    parsed = replies.materialize_parsed_log(
        inputs["request_batches"], replies.REQUEST_SCHEMA
    )
    model = PriceModel.of(inputs, Strategy(strategy, coefficient))
    priced = select_submission_columns(
        model.price(filter_valid_requests(replies.explode_records(parsed))), *BATCH_KEY
    )
    bodies = build_submission_bodies(replies.readable_batches(parsed), priced)
    return save_table(
        bodies.sortWithinPartitions(BATCH_KEY),
        f"{resolve_output_folder(spark, output_dir)}/submissions",
    )


def _decode_batches(
    inputs: Inputs, log_table: str, record_schema: str, output_dir: str | None
) -> DataFrame:
    parsed = replies.materialize_parsed_log(inputs[log_table], record_schema)
    quarantine_path = (
        f"{resolve_output_folder(inputs.spark, output_dir)}/unreadable_{log_table}"
    )
    save_table(replies.filter_unreadable_replies(parsed), quarantine_path)
    return replies.explode_records(parsed)
