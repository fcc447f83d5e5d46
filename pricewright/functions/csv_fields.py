"""Strict parsing of individual CSV lines.

`from_csv` requires the same column order for all rows and silently repairs malformed quoting. Each
point-of-sale export has its own header, and malformed lines must be reported.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    simple_split = F.when(~line.contains('"'), F.split(line, ","))
    return simple_split.when(has_valid_quoting, F.transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    content = F.regexp_replace(field, r'\A"|"\z', "")
    return F.replace(content, F.lit('""'), F.lit('"'))


def is_blank(field: Column) -> Column:
    """Check whether the field represents a missing value (an empty string or `NaN`)."""
    return field.isin("", "NaN")


def parse_integer(field: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer. Return null if invalid."""
    return F.when(field.rlike(r"\A-?\d++\z"), field.try_cast("bigint"))


def parse_amount(field: Column) -> Column:
    """Parse digits with an optional minus sign and fraction as a double. Return null if invalid."""
    return F.when(field.rlike(r"\A-?\d++(?:\.\d++)?\z"), field.try_cast("double"))
