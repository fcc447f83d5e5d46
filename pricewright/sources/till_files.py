"""Parse till (point-of-sale) exports: complete CSV files of purchases, each with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.csv_fields import (
    is_blank,
    parse_amount,
    parse_integer,
    split_fields,
)
from pricewright.functions.dates import parse_day

OK = "ok"

# Maps each purchase column to its CSV header name and parser.
_COLUMN_PARSERS = {
    "dates": ("dates", parse_day),
    "sku": ("SKU", parse_integer),
    "user_id": ("user", parse_integer),
    "price": ("price", parse_amount),
}


def parse_till_files(files: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a row, with its validation status in `verdict`.

    Valid rows contain the typed purchase columns. Invalid rows contain the `raw_line` and the first
    error that applies: `missing_column`, `field_count`, `bad_date` or `bad_number`.
    """
    parsed = (
        _numbered_lines(files)
        .withColumn("fields", split_fields(F.col("line")))
        .withColumns(
            {
                f"{name}_text": F.get("fields", f"{name}_index")
                for name in _COLUMN_PARSERS
            }
        )
        .withColumns(
            {
                name: parse(F.col(f"{name}_text"))
                for name, (_, parse) in _COLUMN_PARSERS.items()
            }
        )
    )
    is_valid = F.col("verdict") == OK
    return parsed.withColumn("verdict", _validation_status()).select(
        "file_name",
        "line_no",
        "verdict",
        *(F.when(is_valid, F.col(name)).alias(name) for name in _COLUMN_PARSERS),
        F.when(~is_valid, F.col("line")).alias("raw_line"),
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("verdict") == OK).select(
        "file_name", "line_no", *_COLUMN_PARSERS
    )


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("verdict") != OK).select(
        "file_name", "line_no", "raw_line", "verdict"
    )


def _numbered_lines(files: DataFrame) -> DataFrame:
    """Explode files into numbered data lines with the header's field count and column indices."""
    text_without_bom = F.regexp_replace("csv_text", r"\A\x{FEFF}", "")
    column_indices = (
        (F.array_position("header", header_name) - 1).cast("int").alias(f"{name}_index")
        for name, (header_name, _) in _COLUMN_PARSERS.items()
    )
    return (
        files.withColumn("lines", F.split(text_without_bom, r"\r?\n"))
        .withColumn("header", split_fields(F.get("lines", 0)))
        .select(
            "file_name", "lines", F.array_size("header").alias("width"), *column_indices
        )
        .select("*", F.posexplode_outer("lines").alias("position", "line"))
        .where("position > 0 AND line <> ''")
        .withColumn("line_no", F.col("position") + 1)
    )


def _validation_status() -> Column:
    def is_malformed(name: str) -> Column:
        return F.isnull(name) & ~is_blank(F.col(f"{name}_text"))

    min_column_index = F.least(*(f"{name}_index" for name in _COLUMN_PARSERS))
    return (
        F.when(F.isnull("width") | (min_column_index < 0), "missing_column")
        .when(~F.equal_null(F.array_size("fields"), "width"), "field_count")
        .when(is_malformed("dates"), "bad_date")
        .when(
            is_malformed("sku") | is_malformed("user_id") | is_malformed("price"),
            "bad_number",
        )
        .otherwise(OK)
    )
