"""Test helpers for comparing results, feeding streams and simulating job crashes."""

import math
import os
import random
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pricewright.definitions import render_sql_definition
from pricewright.models.boosting import BoostingSettings
from pricewright.sources.schemas import SCHEMAS

FAST_BOOSTING_SETTINGS = BoostingSettings(
    rounds=5, learning_rate=0.3, max_depth=5, max_bins=128
)


def input_paths(folder: str) -> dict[str, str]:
    """Map each input table in a folder to its Parquet file path."""
    return {
        path.stem: str(path)
        for path in Path(folder).glob("*.parquet")
        if path.stem in SCHEMAS
    }


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that the data has no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for table, path in input_paths(folder).items():
            connection.read_parquet(path).create_view(table)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(folder: str, name: str) -> pa.Table:
    """Run the named SQL definition and return its result."""
    return run_sql(folder, render_sql_definition(name))


def collect_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    """Assert equal rows in any order. For a DataFrame and an Arrow table, also compare schemas."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        actual = actual.toArrow()
        assert _schema_signature(actual) == _schema_signature(expected)
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


class IncrementalSource:
    """A source in which some tables start out empty and are then delivered file by file."""

    def __init__(self, folder: str, tmp_dir: Path, *streamed_tables: str) -> None:
        self.source = input_paths(folder)
        self._tables = {
            table: pq.read_table(self.source[table]) for table in streamed_tables
        }
        self._clock = count(int(datetime.now().timestamp()) - 1000)
        for table in streamed_tables:
            (tmp_dir / table).mkdir()
            self.source[table] = str(tmp_dir / table)

    def shuffled(self, table: str, pieces: int, copies: int = 1) -> list[pa.Table]:
        indices = list(range(self._tables[table].num_rows)) * copies
        random.Random(1).shuffle(indices)
        return [
            self._tables[table].take(indices[start::pieces]) for start in range(pieces)
        ]

    def cut_at(self, table: str, cutoff: datetime) -> tuple[pa.Table, pa.Table]:
        rows = self._tables[table]
        timestamp = pc.field(
            "loaded_at" if "loaded_at" in rows.column_names else "received_at"
        )
        return rows.filter(timestamp < cutoff), rows.filter(timestamp >= cutoff)

    def deliver(self, table: str, *pieces: pa.Table) -> None:
        """Write files with increasing modification times, so a file stream reads them in order."""
        for piece, mtime in zip(pieces, self._clock):
            path = f"{self.source[table]}/{mtime}.parquet"
            pq.write_table(piece, path)
            os.utime(path, (mtime, mtime))


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{data_type.value_type}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [round(value, 7) for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
