"""Strict JSON parsing that returns null for malformed input and type mismatches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName, as_column, bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxStringLen": str(2**31 - 1),
}

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FRACTIONAL_TYPES = ("float", "double", "decimal")


def json_starts_with(text: ColumnOrName, character: str) -> Column:
    """Check whether JSON text starts with the given quote, bracket or brace to detect its type."""
    return as_column(text).rlike(rf"\A\s*+\{character}")


def parse_json_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse JSON text, returning null unless it is entirely well formed and matches `data_type`.

    `from_json` alone cannot parse a top-level string, ignores trailing garbage and returns partial
    results for malformed input. The text is therefore wrapped as the first field of an object that
    must have exactly two. The second is a checksum of the text, which the input cannot forge to
    close the object early. Declare leaf fields as `variant` to accept any value, then convert them
    with `cast_variant`.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"value":'), text, F.lit(',"seal":'), checksum.cast("string"), F.lit("}")
    )
    parsed = F.from_json(
        wrapped, f"value {data_type}, seal bigint, corrupt string", _STRICT_JSON_OPTIONS
    )
    has_two_keys = F.array_size(F.json_object_keys(wrapped)) == 2
    return bind_once(
        parsed,
        lambda record: F.when(
            (record.seal == checksum) & F.isnull(record.corrupt) & has_two_keys,
            record.value,
        ),
    )


def cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant. Numeric types accept only JSON numbers, integer types only JSON integers."""
    converted = value.try_cast(data_type)
    if data_type in _INTEGER_TYPES:
        return F.when(F.schema_of_variant(value) == "BIGINT", converted)
    if data_type.startswith(_FRACTIONAL_TYPES):
        return F.when(
            F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), converted
        )
    return converted
