"""Write web archives, make whole-file gzip archives seekable, and read records by offset.

A single-stream gzip archive is compact, but can only be read sequentially.
`normalise_archives` decompresses it once and rewrites each record as a separate gzip member, with a
sidecar index of offsets. This gives any number of tasks random access to the records.

Folders must be on storage that all executors can access through PyArrow: a shared mount, HDFS or an
object store. A file only gets its final name once fully written, so tasks are safe to retry.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.batches import SLICE_BYTES, chunk_by_size, split_batches
from pricewright.llm.joins import broadcast_if_small
from pricewright.llm.warc_records import (
    PAGE_ID_FIELD,
    CorruptArchiveError,
    Record,
    build_page_record,
    parse_records,
)
from pricewright.sources import files
from pricewright.sources.outputs import materialize

_INDEX_SUFFIX = ".index.jsonl"
_INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string"
)

# Maps the output columns of `read_records` to WARC header fields.
_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "page_id": PAGE_ID_FIELD,
}
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    compression: int = 4,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to single-stream gzip archives.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` is written as
    the response and the rest as revisits. An archive rolls over once it reaches `archive_bytes`
    uncompressed. Returns each archive's `path` and `n_records`. Use only the returned paths, since
    a failed task may leave orphaned files.

    Null html becomes an empty payload, and a null or empty url becomes `about:blank`. Duplicate rows
    produce duplicate records. A row with a null id is always a response. Payloads are never
    truncated. Other columns are ignored, and empty input produces no archives.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    page_id = F.col("page_id").cast("long")
    hashed_pages = pages.select(
        page_id,
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    originals = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where(F.col("original") < F.col("last"))
        .drop("last")
    )
    original_id = F.when(page_id != F.col("original"), F.col("original"))
    folder = files.qualify_path(pages.sparkSession, folder)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(
        hashed_pages.join(broadcast_if_small(originals), "digest", "left")
        .withColumn("original", original_id)
        .mapInArrow(
            partial(_write_batches, folder, date, archive_bytes, compression),
            "path string, n_records long",
        )
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` of each file in a folder or matching a glob, without reading its contents."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def normalise_archives(
    archives: DataFrame, folder: str, compression: int = 6
) -> DataFrame:
    """Rewrite each gzipped archive in `path` into `folder`, one member per record, with an index.

    Each archive is streamed record by record in a single task, preserving the record bytes.
    Returns `source`, the new `path`, `n_records` and `error` per archive. For a corrupt archive,
    records before the failure are kept and `error` describes it. Null and duplicate paths are skipped.
    """
    folder = files.qualify_path(archives.sparkSession, folder)
    paths = archives.select("path").dropna().distinct()
    return materialize(
        paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
            partial(_normalise_batches, folder, compression),
            "source string, path string, n_records long, error string",
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's indexes as `path`, `offset`, `length`, `record_type` and `url`."""
    if files.exists(spark, folder):
        entries = spark.read.json(
            folder, _INDEX_SCHEMA, pathGlobFilter=f"*{_INDEX_SUFFIX}"
        )
    else:
        entries = spark.createDataFrame([], _INDEX_SCHEMA)
    path = F.concat(F.lit(posixpath.join(folder, "")), "archive")
    return entries.select(path.alias("path"), *entries.columns[1:])


def read_records(index: DataFrame) -> DataFrame:
    """Fetch and decompress only the records referenced by the given index rows.

    Returns `record_id`, `record_type`, `url`, `date`, `refers_to`, `page_id` and the `payload`,
    which is empty for a revisit.
    """
    schema = ", ".join([*(f"{name} string" for name in _FIELDS), "payload binary"])
    records = index.select("path", "offset", "length").mapInArrow(
        _fetch_records, schema
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith(("/", "file:")):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri)


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, and rename it on success."""
    file_system, path = _resolve_uri(uri)
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.draft")
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, None, buffer_size=SLICE_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _write_batches(
    folder: str,
    date: str,
    archive_bytes: int,
    compression: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in split_batches(batches, "payload") for row in batch.to_pylist()
    )
    records = (build_page_record(date, **row) for row in rows)
    for first_record in records:
        path = posixpath.join(folder, f"pages-{uuid.uuid4().hex}.warc.gz")
        n_records = 0
        with (
            _atomic_write(path) as stream,
            gzip.GzipFile("", "wb", compression, stream) as archive,
        ):
            n_bytes = 0
            for record in chain([first_record], records):
                n_bytes, n_records = n_bytes + archive.write(record), n_records + 1
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch({"path": [path], "n_records": [n_records]})


def _normalise_batches(
    folder: str, compression: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reports = [
            _normalise_archive(path, folder, compression)
            for path in batch["path"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)


def _normalise_archive(source: str, folder: str, compression: int) -> dict:
    # Hash the source path, as file names may collide across folders. Retries are idempotent.
    stem = (
        posixpath.basename(source)
        .removesuffix(".gz")
        .removesuffix(".warc")
        .lstrip("._")
    )
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    report = {
        "source": source,
        "path": posixpath.join(folder, name),
        "n_records": 0,
        "error": None,
    }
    file_system, path = _resolve_uri(source)
    with (
        file_system.open_input_stream(path, None) as compressed,
        _atomic_write(report["path"] + _INDEX_SUFFIX) as index,
        _atomic_write(report["path"]) as archive,
    ):
        try:
            for record in parse_records(gzip.GzipFile(fileobj=compressed, mode="rb")):
                member = gzip.compress(record.to_bytes(), compression, mtime=0)
                entry = {
                    "archive": name,
                    "offset": archive.tell(),
                    "length": len(member),
                    "record_type": record.get("WARC-Type"),
                    "url": record.get("WARC-Target-URI"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                report["n_records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            report["error"] = str(exc)
    return report


def _fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(batch["length"].to_numpy(), SLICE_BYTES):
            records = list(_read_gzip_members(batch[chunk].to_pylist()))
            columns = {
                name: pa.array([record.get(field) for record in records], pa.string())
                for name, field in _FIELDS.items()
            }
            payloads = pa.array([record.payload() for record in records], pa.binary())
            yield pa.record_batch(columns | {"payload": payloads})


def _read_gzip_members(entries: list[dict]) -> Iterator[Record]:
    for uri, archive_entries in groupby(entries, lambda entry: entry["path"]):
        file_system, path = _resolve_uri(uri)
        with file_system.open_input_file(path) as archive:
            for entry in archive_entries:
                member = archive.read_at(entry["length"], entry["offset"])
                yield next(parse_records(io.BytesIO(gzip.decompress(member))))
