"""Output tables that are fully overwritten on each write.

A saved table is a folder of Parquet, CSV or JSON files plus a small metadata file. The metadata
stores the schema, so text formats are read back with their original types. It is written last, so
it also serves as a success marker that distinguishes complete from partial writes.
"""

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from pricewright.sources import files
from pricewright.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from pricewright.sources.schemas import to_source_names

_METADATA_FILE = "_table.json"


def save_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    partition_by: Sequence[str] = (),
    notes: dict[str, Any] | None = None,
    source_spelling: bool = False,
    date_format: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a table, overwriting any previous version, and return it read back from storage.

    Only folders created by this function are overwritten, so a mistyped path cannot destroy other
    data. For external tools, files can use the source column names and a custom `date_format`.
    """
    spark = rows.sparkSession
    _mark_output_path(rows, path)
    output_df = rows.toDF(*to_source_names(rows.columns)) if source_spelling else rows
    options = {"dateFormat": date_format} if date_format else {}
    codec = {"compression": compression} if compression else {}
    write_files(output_df, path, file_format, partition_by, **options, **codec)
    metadata = {
        "format": file_format,
        "options": options,
        "schema": output_df.schema.jsonValue(),
        "renamed": {
            old: new for old, new in zip(output_df.columns, rows.columns) if old != new
        },
        "notes": notes or {},
    }
    files.publish_json(spark, f"{path}/{_METADATA_FILE}", metadata)
    return _read_with_metadata(spark, path, metadata)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether the table was completely written."""
    return files.is_file(spark, f"{path}/{_METADATA_FILE}")


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return _read_with_metadata(spark, path, _read_metadata(spark, path))


def load_table_properties(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the properties saved in the table's metadata."""
    return _read_metadata(spark, path)["notes"]


def save_partitioned(
    rows: DataFrame, path: str, by: Sequence[str], notes: dict[str, Any] | None = None
) -> DataFrame:
    """Save as Parquet partitioned by the given columns to enable partition pruning."""
    rebalanced_df = rows.hint("rebalance", *by) if by else rows
    return save_table(rebalanced_df, path, partition_by=by, notes=notes)


def load_or_save(
    rows: DataFrame,
    path: str,
    notes: dict[str, Any] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Load the table if a previous run finished writing it; otherwise compute and save it."""
    if is_saved(rows.sparkSession, path):
        return load_table(rows.sparkSession, path)
    return save_partitioned(rows, path, by, notes)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder so that it survives executor loss."""
    path = f"{files.create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return read_files(rows.sparkSession, [path], "parquet", rows.schema)


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    options |= WRITE_OPTIONS[file_format]
    rows.write.save(
        path, file_format, "overwrite", list(partition_by) or None, **options
    )


def read_files(
    spark: SparkSession,
    paths: list[str],
    file_format: str,
    schema: StructType,
    **options: str,
) -> DataFrame:
    options |= READ_OPTIONS[file_format]
    if file_format == "csv":
        # Only string columns can contain line breaks; files without such columns stay splittable.
        options["multiLine"] = any(
            isinstance(field.dataType, StringType) for field in schema
        )
    return spark.read.load(paths, file_format, schema, **options)


def _read_with_metadata(
    spark: SparkSession, path: str, metadata: dict[str, Any]
) -> DataFrame:
    schema = StructType.fromJson(metadata["schema"])
    rows = read_files(
        spark, [path], metadata["format"], schema, **metadata.get("options", {})
    )
    return (
        rows.withColumnsRenamed(metadata["renamed"])
        if metadata.get("renamed")
        else rows
    )


def _mark_output_path(rows: DataFrame, path: str) -> None:
    """Mark an unused path as an output, using a sibling file that survives interrupted writes."""
    spark = rows.sparkSession
    folder, name = posixpath.split(path.rstrip("/"))
    marker_path = posixpath.join(folder, f".{name}.output")
    if not files.is_file(spark, marker_path):
        if files.is_file(spark, path) or files.exists(spark, f"{path}/*"):
            raise FileExistsError(f"{path} holds files that are not an earlier output")
        files.publish_json(spark, marker_path, {})
    elif is_saved(spark, path) and {*rows.inputFiles()} & {
        *load_table(spark, path).inputFiles()
    }:
        raise FileExistsError(f"{path} is an input of the table that would replace it")


def _read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    if not is_saved(spark, path):
        raise FileNotFoundError(f"{path} holds no finished table")
    return files.read_json(spark, f"{path}/{_METADATA_FILE}")
