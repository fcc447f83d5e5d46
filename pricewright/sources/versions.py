"""Versioned storage for saved models.

Saves are append-only, so jobs that are loading or using the previous version are unaffected, and
an incomplete save is never visible to readers.
"""

import uuid
from bisect import bisect
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from pricewright.sources import files


def latest_commit(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the latest commit record for a folder, or None if it has no commits.

    Commit numbers are contiguous, so an exponential search finds it without listing the files.
    """
    upper_bound = 1
    while is_committed(spark, path, upper_bound):
        upper_bound *= 2
    latest = bisect(
        range(1, upper_bound), False, key=lambda n: not is_committed(spark, path, n)
    )
    return files.read_json(spark, _commit_path(path, latest)) if latest else None


def commit(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Publish a commit record under its `number`; fail if another writer has used that number."""
    files.publish_json(spark, _commit_path(path, record["number"]), record)


def is_committed(spark: SparkSession, path: str, number: int) -> bool:
    return files.is_file(spark, _commit_path(path, number))


def _commit_path(path: str, number: int) -> str:
    return f"{path}/_commits/{number:010}.json"


def has_version(spark: SparkSession, path: str) -> bool:
    return latest_commit(spark, path) is not None


@contextmanager
def new_version(spark: SparkSession, path: str, notes: dict[str, Any]) -> Iterator[str]:
    """Yield a new folder path and commit it as the latest version if the block succeeds."""
    version = (latest_commit(spark, path) or {"number": 0})["number"] + 1
    folder_name = f"version-{version}-{uuid.uuid4().hex[:8]}"
    yield f"{path}/{folder_name}"
    commit(spark, path, {"number": version, "folder": folder_name, "notes": notes})


def latest_version(spark: SparkSession, path: str) -> tuple[str, dict[str, Any]]:
    """Return the path of the latest version and the metadata (`notes`) saved with it."""
    latest = latest_commit(spark, path)
    if latest is None:
        raise FileNotFoundError(f"{path} holds no saved model")
    return f"{path}/{latest['folder']}", latest["notes"]
