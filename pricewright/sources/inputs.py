"""Locate a job's input tables and read them with their declared schemas."""

import os
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricewright.concurrency import side_by_side
from pricewright.functions.columns import quoted
from pricewright.sources import files
from pricewright.sources.formats import READ_OPTIONS
from pricewright.sources.schemas import (
    SCHEMAS,
    conform_to_schema,
    build_cast_sql,
    canonical_name_mapping,
)

# A folder with one file or subfolder per table, or a mapping from table name to a DataFrame, a path
# or `{"path": ..., "date_format": ...}`.
Source = str | os.PathLike | Mapping[str, str | DataFrame | Mapping[str, str]]

_FORMAT_BY_SUFFIX = {
    ".parquet": "parquet",
    ".csv": "csv",
    ".csv.gz": "csv",
    ".json": "json",
}


class Inputs:
    """Reader for source tables: `inputs["purchases"]` for batch, `inputs.stream` for streaming.

    `date_format` is the default for tables that do not specify their own.
    """

    def __init__(
        self, spark: SparkSession, source: Source, date_format: str | None = None
    ) -> None:
        self.spark = spark
        self._source = source
        self._date_formats = dict.fromkeys(SCHEMAS, date_format)
        self._tables: dict[str, DataFrame] = {}
        if isinstance(source, Mapping):
            table_specs = {
                name: spec for name, spec in source.items() if isinstance(spec, Mapping)
            }
            self._source = {
                **source,
                **{name: spec["path"] for name, spec in table_specs.items()},
            }
            for name, spec in table_specs.items():
                self._date_formats[name] = spec.get("date_format", date_format)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = conform_to_schema(
                self.as_given(table), table, self._date_formats[table]
            )
        return self._tables[table]

    def as_given(self, table: str) -> DataFrame:
        """Return the raw table with its original column names and order."""
        entry = self._source.get(table) if isinstance(self._source, Mapping) else None
        return entry if isinstance(entry, DataFrame) else self._read(table)

    def open(self, *tables: str) -> None:
        """Open tables concurrently, failing if any is missing or lacks a required column."""
        side_by_side(self.spark, (partial(self.__getitem__, table) for table in tables))

    def names(self, table: str) -> bool:
        """Return whether the source is a mapping that contains the table."""
        return isinstance(self._source, Mapping) and table in self._source

    def path(self, table: str) -> str:
        if isinstance(self._source, Mapping):
            candidates = (
                [os.fspath(self._source[table])] if table in self._source else []
            )
        else:
            candidates = [
                f"{self._source}/{table}{suffix}" for suffix in (*_FORMAT_BY_SUFFIX, "")
            ]
        for candidate in candidates:
            if files.exists(self.spark, candidate):
                return candidate
        raise FileNotFoundError(f"no input found for {table}; looked at {candidates}")

    def format(self, table: str) -> str:
        return self._format_of(self.path(table))

    def stream(self, table: str, files_per_trigger: int | None = None) -> DataFrame:
        """Stream the table's existing and new files, conformed to its declared schema.

        The CSV read schema comes from the header of the files present at startup.
        """
        path = self.path(table)
        schema = SCHEMAS[table].ddl
        file_format = self._format_of(path)
        # By default, file streams skip files modified more than a week before the newest one.
        options = READ_OPTIONS[file_format] | {"maxFileAge": "36500d"}
        if files_per_trigger:
            options["maxFilesPerTrigger"] = files_per_trigger
        if file_format == "csv":
            options |= _csv_options(table)
            if not files.is_empty_folder(self.spark, path):
                schema = self.spark.read.csv(path, **_csv_options(table)).schema
        if files.is_file(self.spark, path):
            # File streams only accept folders and globs, so convert a single file path to a glob.
            folder, name = os.path.split(path)
            path = os.path.join(folder, f"{{{name}}}")
        stream_df = self.spark.readStream.load(path, file_format, schema, **options)
        return conform_to_schema(stream_df, table, self._date_formats[table])

    def _read(self, table: str) -> DataFrame:
        path = self.path(table)
        file_format = self._format_of(path)
        if file_format == "csv":
            return self._read_csv(path, table)
        return self.spark.read.load(path, file_format, **READ_OPTIONS[file_format])

    def _read_csv(self, path: str, table: str) -> DataFrame:
        """Read declared columns as strings, preserving codes like 007 until the schema is applied.

        Schema inference needs an extra pass over the files and is only used for undeclared columns.
        """
        options = _csv_options(table)
        raw_df = self.spark.read.csv(path, **options)
        name_mapping = canonical_name_mapping(raw_df.columns)
        declared = {
            name
            for name in name_mapping
            if name_mapping[name] in SCHEMAS[table].declared
        }
        if len(declared) == len(name_mapping):
            return raw_df
        types = dict(self.spark.read.csv(path, inferSchema=True, **options).dtypes)
        types |= dict.fromkeys(declared, "string")
        cast_exprs = (
            build_cast_sql(quoted(name), "string", types[name]) for name in name_mapping
        )
        return raw_df.selectExpr(*cast_exprs).toDF(*name_mapping)

    def _format_of(self, path: str) -> str:
        """Detect the format from the path's suffix, falling back to the files in the folder."""
        for suffix, file_format in _FORMAT_BY_SUFFIX.items():
            if path.rstrip("/").endswith(suffix):
                return file_format
        for suffix, file_format in _FORMAT_BY_SUFFIX.items():
            if files.exists(self.spark, f"{path}/[^_]*{suffix}"):
                return file_format
        return "parquet"


def _csv_options(table: str) -> dict[str, str | bool]:
    return READ_OPTIONS["csv"] | {"multiLine": SCHEMAS[table].has_free_text}
