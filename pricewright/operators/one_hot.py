"""One-hot encoding with a vocabulary that can be saved and reused.

During joins and shuffles, each encoded column is a single integer, its *level*: the value's
1-based index in the vocabulary, or 0 if it sets no indicator. Levels are expanded into 0/1 columns
only when needed for file output or model input. If an outer join leaves a level null, all of its
indicators are null.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import literal_array, quoted
from pricewright.partitioning import estimate_source_bytes
from pricewright.session import MAX_INDICATORS, PLAIN_CSV_BYTES, get_job_limit
from pricewright.sources.literals import create_small_dataframe
from pricewright.sources.outputs import (
    load_table_properties,
    load_table,
    materialize,
    save_table,
)


class Indicator(NamedTuple):
    """A 0/1 indicator column, named `column_value`."""

    name: str
    column: str
    level: int

    @property
    def sql(self) -> str:
        return f"CAST({quoted(self.column)} = {self.level} AS int)"


@dataclass(frozen=True)
class Vocabulary:
    """The distinct values of each encoded column, sorted by code point."""

    values: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_indicators: int | None = None
    ) -> "Vocabulary":
        """Collect the distinct non-empty values. Raise if they exceed the indicator limit."""
        limit = max_indicators or get_job_limit(df.sparkSession, MAX_INDICATORS)
        string_df = df.select(*(F.col(quoted(name)).cast("string") for name in columns))
        entries_df = (
            string_df.unpivot([], None, "column", "value")
            .where("value <> ''")
            .distinct()
        )
        entries = entries_df.take(limit + 1)
        if len(entries) > limit:
            raise ValueError(
                f"{list(columns)} have over {limit} values; see {MAX_INDICATORS}"
            )
        return cls._from_entries(columns, entries)

    @classmethod
    def _from_entries(
        cls, columns: Sequence[str], entries: list[tuple[str, str]]
    ) -> "Vocabulary":
        values: dict[str, list[str]] = {column: [] for column in columns}
        for column, value in sorted(entries):
            values[column].append(value)
        return cls(values)

    def save(self, spark: SparkSession, path: str) -> None:
        entries = [
            (column, value) for column in self.values for value in self.values[column]
        ]
        entries_df = create_small_dataframe(
            spark, entries, "column_name string, value string"
        ).coalesce(1)
        save_table(entries_df, path, notes={"columns": list(self.values)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        columns = load_table_properties(spark, path)["columns"]
        return cls._from_entries(columns, load_table(spark, path).collect())

    @property
    def indicators(self) -> list[Indicator]:
        return [
            indicator
            for column in self.values
            for indicator in self.indicators_of(column)
        ]

    def indicators_of(self, column: str) -> list[Indicator]:
        return [
            Indicator(f"{column}_{value}", column, level)
            for level, value in enumerate(self.values[column], start=1)
        ]

    def encode(self, df: DataFrame) -> "EncodedTable":
        """Replace the categorical columns with their levels and move them to the end."""
        passthrough_cols = [
            quoted(name) for name in df.columns if name not in self.values
        ]
        level_cols = [self._level(column).alias(column) for column in self.values]
        return EncodedTable(df.select(*passthrough_cols, *level_cols), self)

    def unseen_columns(self) -> Column:
        """Return the names of the columns with out-of-vocabulary values in an unencoded row."""

        def name_if_unseen(column: str) -> Column:
            has_value = F.length(quoted(column)) > 0
            return F.when(has_value & (self._level(column) == 0), column).otherwise("")

        return _non_empty_strings(map(name_if_unseen, self.values))

    @cached_property
    def hot_indicators(self) -> Column:
        """The names of the indicators set to 1 in an encoded row."""

        def get_indicator_name(column: str) -> Column:
            names = ["", *(indicator.name for indicator in self.indicators_of(column))]
            return F.get(literal_array(names, "string"), quoted(column))

        has_levels = F.isnotnull(F.coalesce(*map(quoted, self.values), F.lit(None)))
        return F.when(
            has_levels, _non_empty_strings(map(get_indicator_name, self.values))
        )

    def _level(self, column: str) -> Column:
        values = literal_array(self.values[column], "string")
        position = F.array_position(values, F.col(quoted(column)).cast("string"))
        return F.coalesce(position, F.lit(0)).cast("int")


@dataclass(frozen=True)
class EncodedTable:
    """A DataFrame whose encoded columns hold levels, with the vocabulary to decode them."""

    rows: DataFrame
    vocabulary: Vocabulary

    def with_rows(self, df: DataFrame) -> "EncodedTable":
        return replace(self, rows=df)

    def where(self, condition: Column | str) -> "EncodedTable":
        return self.with_rows(self.rows.where(condition))

    def listed(self) -> DataFrame:
        """Return the rows with a single `hot_indicators` array in place of the encoded columns."""
        first_encoded = next(iter(self.vocabulary.values), None)
        hot_indicators = self.vocabulary.hot_indicators.alias("hot_indicators")
        return self.rows.select(
            *(
                hot_indicators if name == first_encoded else quoted(name)
                for name in self.rows.columns
                if name == first_encoded or name not in self.vocabulary.values
            )
        )

    def wide(self, prefixes: Mapping[str, str] | None = None) -> DataFrame:
        """Expand the encoded columns into one 0/1 column per indicator.

        Indicators are named `prefix_value`. The prefix is the column name unless overridden in
        `prefixes`.
        """
        indicator_names = _indicator_column_names(
            self.vocabulary, self.rows.columns, prefixes or {}
        )
        select_exprs = []
        for name in self.rows.columns:
            if name in self.vocabulary.values:
                indicators = self.vocabulary.indicators_of(name)
                select_exprs += [
                    f"{indicator.sql} AS {quoted(indicator_names[indicator])}"
                    for indicator in indicators
                ]
            else:
                select_exprs.append(quoted(name))
        return self.rows.selectExpr(*select_exprs)

    def save(
        self, path: str, file_format: str = "parquet", source_spelling: bool = False
    ) -> "EncodedTable":
        """Write the table and return the saved copy. CSV stores 0/1 columns; Parquet stores levels.

        CSV output is mostly zeros and many times larger than its sources, so it is compressed with
        gzip if the sources exceed `spark.pricewright.plainCsvBytes`.
        """
        properties = {
            "vocabulary": dict(self.vocabulary.values),
            "columns": self.rows.columns,
        }
        df, codec = self.rows, None
        if file_format == "csv":
            is_large = estimate_source_bytes(df) > get_job_limit(
                df.sparkSession, PLAIN_CSV_BYTES
            )
            df = self.wide()
            codec = "gzip" if is_large else None
        stored_df = save_table(
            df,
            path,
            file_format,
            notes=properties,
            source_spelling=source_spelling,
            compression=codec,
        )
        return self._from_stored(stored_df, properties)

    def materialized(self) -> "EncodedTable":
        """Materialize the level-encoded rows so they can be reused without recomputation."""
        return self.with_rows(materialize(self.rows))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EncodedTable":
        return cls._from_stored(
            load_table(spark, path), load_table_properties(spark, path)
        )

    @classmethod
    def _from_stored(cls, stored_df: DataFrame, properties: dict) -> "EncodedTable":
        vocabulary = Vocabulary(properties["vocabulary"])
        columns = properties["columns"]
        indicator_names = _indicator_column_names(vocabulary, columns, {})

        def build_restore_expr(name: str) -> str:
            if name in stored_df.columns:
                return quoted(name)
            when_clauses = "".join(
                f" WHEN {quoted(indicator_names[indicator])} = 1 THEN {indicator.level}"
                for indicator in vocabulary.indicators_of(name)
            )
            any_indicator = next(map(quoted, indicator_names.values()), "0")
            return f"CASE{when_clauses} WHEN {any_indicator} IS NOT NULL THEN 0 END AS {quoted(name)}"

        return cls(stored_df.selectExpr(*map(build_restore_expr, columns)), vocabulary)


def _indicator_column_names(
    vocabulary: Vocabulary, other_columns: Iterable[str], prefixes: Mapping[str, str]
) -> dict[Indicator, str]:
    """Map each indicator to a unique column name.

    Line breaks become spaces because a CSV header must be a single line. Spark column names are
    case-insensitive, so names that collide ignoring case get a numeric suffix: `vendor_a__2`.
    """
    used_names = {name.casefold() for name in other_columns}
    indicator_names = {}
    for indicator in vocabulary.indicators:
        name, column, _ = indicator
        prefixed = prefixes.get(column, column) + name.removeprefix(column)
        candidate = base_name = re.sub(r"[\r\n]", " ", prefixed)
        suffix = 1
        while candidate.casefold() in used_names:
            suffix += 1
            candidate = f"{base_name}__{suffix}"
        used_names.add(candidate.casefold())
        indicator_names[indicator] = candidate
    return indicator_names


def _non_empty_strings(string_cols: Iterable[Column]) -> Column:
    return F.array_remove(F.array(*string_cols).cast("array<string>"), "")
