"""Reader and writer options for each file format."""

# CSV with a header row, quotes escaped by doubling, and whitespace preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS},
}

# Spark maps CSV fields by position. Validating headers makes a file with a different column order
# fail instead of misaligning columns. An unquoted empty field is always null; setting `nullValue`
# to a sentinel that never occurs in the data preserves quoted empty fields as empty strings.
READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "nullValue": "\0null\0",
    },
    "json": {"mode": "FAILFAST"},
}
