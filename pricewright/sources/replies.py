"""Decode the pricing service's logged replies: request batches, feedback and scores.

Each batch is double-encoded JSON in either a records layout,
`[{"SKU": 1}, {"SKU": 2}]`, or a columns layout, `{"SKU": {"0": 1, "1": 2}}`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.functions.columns import bind_once, quoted
from pricewright.functions.json_values import (
    json_starts_with,
    parse_json_strict,
    cast_variant,
)
from pricewright.partitioning import repartition_for_parsing
from pricewright.sources.outputs import materialize
from pricewright.sources.schemas import BATCH_KEY, canonical_name_mapping

# Record schemas for the two batch types, using the service's field names.
REQUEST_SCHEMA = "dates string, SKU bigint, user_id bigint"
FEEDBACK_SCHEMA = f"{REQUEST_SCHEMA}, price double, bought int"

# The status the service returns at the end of a run. The trailing space is part of the value.
END_OF_FEED_STATUS = "batch processing finished "

READABLE = "readable"
END_OF_FEED = "end_of_feed"
UNREADABLE = "unreadable"


def deduplicate_replies(log_df: DataFrame) -> DataFrame:
    """Keep one reply per run and batch. Logging is at-least-once, and duplicates are identical."""
    replies = log_df.select(*BATCH_KEY, "received_at", "body").dropDuplicates(BATCH_KEY)
    return repartition_for_parsing(replies, log_df)


def is_end_of_feed(body: str = "body") -> Column:
    """Return whether the body is the end-of-feed reply; never null."""
    status = F.when(
        json_starts_with(body, "{"),
        parse_json_strict(body, "struct<status: string>").status,
    )
    return status.eqNullSafe(END_OF_FEED_STATUS)


def parse_score(body: str = "body") -> Column:
    """Extract the number in the body's top-level `result` field, or null if there is none."""
    return cast_variant(
        parse_json_strict(body, "struct<result: variant>").result, "double"
    )


def parse_records(body: str, record_schema: str) -> Column:
    """Parse a batch in either layout into typed records, or null if the body is not a valid one."""
    schema = StructType.fromDDL(record_schema)
    names = canonical_name_mapping(schema.names)

    def parse_payload(payload: Column) -> Column:
        from_records = F.when(
            json_starts_with(payload, "["), _parse_records_layout(payload, schema.names)
        )
        return from_records.otherwise(_parse_columns_layout(payload, schema.names))

    def cast_record(record: Column) -> Column:
        values = (
            cast_variant(record[field.name], field.dataType.simpleString()).alias(
                names[field.name]
            )
            for field in schema
        )
        return F.struct(*values)

    payload = F.when(json_starts_with(body, '"'), parse_json_strict(body, "string"))
    return F.transform(bind_once(payload, parse_payload), cast_record)


def _parse_records_layout(payload: Column, fields: list[str]) -> Column:
    record_type = ", ".join(f"{quoted(name)}: variant" for name in fields)
    parsed = parse_json_strict(payload, f"array<struct<{record_type}>>")
    return bind_once(
        parsed, lambda records: F.when(F.forall(records, F.isnotnull), records)
    )


def _parse_columns_layout(payload: Column, fields: list[str]) -> Column:
    def transpose(columns: Column) -> Column:
        all_columns = F.map_values(columns)
        labels = F.array_distinct(F.flatten(F.transform(all_columns, F.map_keys)))
        return bind_once(
            labels,
            lambda keys: _align_columns(columns, F.map_from_arrays(keys, keys), fields),
        )

    return bind_once(
        parse_json_strict(payload, "map<string, map<string, variant>>"), transpose
    )


def _align_columns(columns: Column, labels: Column, fields: list[str]) -> Column:
    """Build one record per row label from the column maps.

    Map key lookup is a linear search, which would be quadratic over a batch. `map_zip_with`
    instead aligns a whole column with the labels in a single hash-based pass.
    """
    empty_map = F.create_map().cast("map<string, variant>")

    def align_values(field: str) -> Column:
        column = F.coalesce(F.try_element_at(columns, F.lit(field)), empty_map)
        return F.map_values(
            F.map_zip_with(labels, column, lambda _key, _label, value: value)
        )

    return F.arrays_zip(*(align_values(field).alias(field) for field in fields))


def parse_replies(replies: DataFrame, record_schema: str) -> DataFrame:
    """Add `kind` and `records` columns, setting `body` to null unless the reply is unreadable.

    Materialize the result before filtering it, or Spark will reparse the body for each predicate.
    """
    kind = (
        F.when(F.isnotnull("records"), READABLE)
        .when(is_end_of_feed(), END_OF_FEED)
        .otherwise(UNREADABLE)
    )
    return (
        replies.withColumn("records", parse_records("body", record_schema))
        .withColumn("kind", kind)
        .withColumn("body", F.when(F.col("kind") == UNREADABLE, F.col("body")))
    )


def materialize_parsed_log(log_df: DataFrame, record_schema: str) -> DataFrame:
    """Deduplicate, parse and materialize a reply log so that it can be reused without reparsing."""
    return materialize(parse_replies(deduplicate_replies(log_df), record_schema))


def filter_unreadable_replies(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("kind") == UNREADABLE).select(
        *BATCH_KEY, "received_at", "body"
    )


def readable_batches(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("kind") == READABLE).select(*BATCH_KEY)


def explode_records(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode replies into one row per record, keeping the batch key and `extra_cols`."""
    # An inner explode would make Spark infer a filter on `records` and parse each body twice more.
    exploded = F.posexplode_outer("records").alias("position", "record")
    return (
        parsed_df.select(*BATCH_KEY, *extra_cols, exploded)
        .where("position IS NOT NULL")
        .select(*BATCH_KEY, *extra_cols, "record.*")
    )


def decode_bodies(
    replies: DataFrame, body: str, record_schema: str, *extra_cols: str
) -> DataFrame:
    """Parse a body column into one row per record, silently dropping unreadable bodies."""
    return explode_records(
        replies.withColumn("records", parse_records(body, record_schema)), *extra_cols
    )


def decode_log(log_df: DataFrame, record_schema: str, *extra_cols: str) -> DataFrame:
    """Deduplicate a reply log and return the records from all readable batches."""
    return decode_bodies(
        deduplicate_replies(log_df), "body", record_schema, *extra_cols
    )
