"""Prefix-filtered set similarity join using Spark joins, for benchmarks too large to broadcast.

Windows, shingle counts and prefixes are all DataFrames. A size-bounded Bloom filter drops most
document shingles before the shuffles; its false positives are then eliminated by the joins.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.batches import (
    ASCII_NON_ALPHANUMERIC,
    ngram_hashes,
    counts_to_offsets,
    concat_ranges,
    split_batches,
    split_words,
)
from pricewright.llm.benchmark_windows import MatchConfig, build_windows
from pricewright.operators.joins import lookup_join, union_all
from pricewright.sources.outputs import materialize

# The Bloom filter is an array of 64-bit cells, capped at 32 MB. Three 6-bit fields of a shingle's
# hash select the bits to set, and the rest of the hash selects the cell.
_MAX_FILTER_CELLS = 1 << 22
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12), 18

_DOCUMENT_COLUMNS = ("doc_id", "version", "n_words")
_WINDOW_SCHEMA = "window long, size int, length int, min_overlap int, shingles array<long>, item_id string"
_PROBE_SCHEMA = "doc_id long, version long, n_words long, word int, shingle long, around array<long>"


def join_on_prefixes(
    docs: DataFrame, items: DataFrame, rules: MatchConfig
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words` and `item_ids` per row. See `find_contamination`."""
    item_windows = materialize(
        items.mapInArrow(partial(_emit_windows, rules), _WINDOW_SCHEMA)
    )
    window_sets, set_items = _build_item_sets(item_windows)
    windows = materialize(
        item_windows.drop("item_id").distinct().join(window_sets, "window")
    )
    prefixes = materialize(_build_prefix_index(docs, windows))
    probes = materialize(
        docs.withColumn("version", F.xxhash64("text")).mapInArrow(
            partial(
                _emit_probes, _ShingleFilter.of(prefixes), _max_shingle_distance(rules)
            ),
            _PROBE_SCHEMA,
        )
    )
    matches = materialize(_verify_candidates(probes.join(prefixes, "shingle"), rules))

    doc_rows = probes.where(F.isnull("word")).select(
        *_DOCUMENT_COLUMNS, F.lit(1).alias("copies")
    )
    hits = matches.select(*_DOCUMENT_COLUMNS, F.sequence("first", "last").alias("hit"))
    matched_items = matches.select(*_DOCUMENT_COLUMNS, "owner_set").distinct()
    matched_items = (
        lookup_join(matched_items, set_items, ["owner_set"])
        .drop("owner_set")
        .distinct()
    )
    return (
        union_all([doc_rows, hits, matched_items])
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("hit")))).alias(
                "hit_words"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sum("copies").alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "n_words", "hit_words", "item_ids")
    )


class _ShingleFilter(NamedTuple):
    """A broadcast Bloom filter of shingles, with the distinct shingle sizes in words."""

    cells: Broadcast
    sizes: list[int]

    @staticmethod
    def of(shingles: DataFrame) -> "_ShingleFilter":
        n_rows, sizes = shingles.agg(F.count("*"), F.collect_set("size")).first()
        cells = np.zeros(min(n_rows // 4 + 1, _MAX_FILTER_CELLS), np.int64)
        cell = F.shiftrightunsigned("shingle", _CELL_SHIFT) % len(cells)
        bits = (
            f"shiftleft(1L, int((shingle >> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
        mask = F.bit_or(F.expr(" | ".join(bits))).alias("mask")
        cell_masks = shingles.groupBy(cell.alias("cell")).agg(mask).toArrow()
        cells[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
        return _ShingleFilter(
            shingles.sparkSession.sparkContext.broadcast(cells), sizes
        )

    def passing(
        self, word_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size, yield all shingle hashes and the positions that pass the filter."""
        cells = self.cells.value.view(np.uint64)
        for size in self.sizes:
            shingles = ngram_hashes(word_hashes, size)
            cell_masks = cells[(shingles >> _CELL_SHIFT) % len(cells)]
            bits = (cell_masks >> (shingles >> shift & 63) for shift in _BIT_SHIFTS)
            yield shingles.view(np.int64), np.flatnonzero(
                reduce(np.bitwise_and, bits) & 1
            )


def _max_shingle_distance(rules: MatchConfig) -> int:
    """Return the maximum distance, in words, between two shingles of one window."""
    return max(rules.window_words - rules.shingle_words, 0)


def _build_item_sets(item_windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Map each `window` to an `owner_set` (a hash of its items), and each set to its `item_id`s.

    All windows of a passage share a set, so a document joins to its items once, not per window.
    """
    pairs = item_windows.select("window", "item_id").distinct()
    owner_set = F.bit_xor(F.xxhash64("item_id")).alias("owner_set")
    window_sets = materialize(pairs.groupBy("window").agg(owner_set))
    representatives = window_sets.groupBy("owner_set").agg(
        F.min("window").alias("window")
    )
    return window_sets, lookup_join(pairs, representatives, ["window"], "inner").drop(
        "window"
    )


def _build_prefix_index(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per window and prefix `shingle`, with the shingle's position as `place`."""
    window_shingles = windows.select(
        "*", F.posexplode("shingles").alias("place", "shingle")
    )
    bloom_filter = _ShingleFilter.of(window_shingles)
    frequencies = (
        docs.select("text")
        .mapInArrow(partial(_count_shingles, bloom_filter), "shingle long, count long")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "place"
    )
    return (
        lookup_join(window_shingles, frequencies, ["shingle"])
        .withColumn("rank", F.row_number().over(rarest_first))
        .where(F.col("rank") <= F.array_size("shingles") - F.col("min_overlap") + 1)
        .drop("rank", "count")
    )


def _verify_candidates(candidates: DataFrame, rules: MatchConfig) -> DataFrame:
    """Return the `first` and `last` word of each in-bounds window that meets `min_overlap`."""
    first = F.col("word") - F.col("place")
    last = first + F.col("length") - 1
    aligned = F.slice(
        "around",
        _max_shingle_distance(rules) - F.col("place") + 1,
        F.array_size("shingles"),
    )
    overlap = F.array_remove(
        F.zip_with(aligned, "shingles", lambda x, y: x == y), False
    )
    return (
        candidates.where((first >= 0) & (last < F.col("n_words")))
        .where(F.array_size(overlap) >= F.col("min_overlap"))
        .select(
            *_DOCUMENT_COLUMNS, "owner_set", first.alias("first"), last.alias("last")
        )
    )


def _emit_windows(
    rules: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for windows in build_windows(batch, rules):
            shingles = windows.shingles[
                concat_ranges(windows.starts, windows.set_sizes)
            ].view(np.int64)
            distinct = pa.record_batch(
                {
                    "window": windows.ids.view(np.int64),
                    "size": np.full(len(windows.ids), windows.size, np.int32),
                    "length": windows.lengths.astype(np.int32),
                    "min_overlap": windows.min_overlaps.astype(np.int32),
                    "shingles": pa.ListArray.from_arrays(
                        counts_to_offsets(windows.set_sizes), shingles
                    ),
                }
            )
            per_item = distinct.take(
                np.repeat(np.arange(len(distinct)), windows.item_counts)
            )
            yield per_item.append_column(
                "item_id", batch["item_id"].take(windows.items)
            )


def _count_shingles(
    known: _ShingleFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"], ASCII_NON_ALPHANUMERIC)
        for shingles, positions in known.passing(words.hashes()):
            unique_shingles, counts = np.unique(shingles[positions], return_counts=True)
            yield pa.record_batch({"shingle": unique_shingles, "count": counts})


def _emit_probes(
    known: _ShingleFilter, reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate prefix shingles with context (`around`), plus a placeholder per document."""
    for batch in split_batches(batches):
        words = split_words(batch["text"], ASCII_NON_ALPHANUMERIC)
        docs = batch.select(["doc_id", "version"]).append_column(
            "n_words", words.counts()
        )
        column_names = [*_DOCUMENT_COLUMNS, "word", "shingle", "around"]
        dtypes = pa.int32(), pa.int64(), pa.list_(pa.int64())
        null_columns = [pa.nulls(len(batch), dtype) for dtype in dtypes]
        yield pa.record_batch(docs.columns + null_columns, column_names)
        for shingles, positions in known.passing(words.hashes()):
            row_indices = np.searchsorted(words.offsets, positions, side="right") - 1
            widths = np.full(len(positions), 2 * reach + 1)
            context = shingles.take(
                concat_ranges(positions - reach, widths), mode="clip"
            )
            probe_columns = [
                pa.array(positions - words.offsets[row_indices], pa.int32()),
                pa.array(shingles[positions]),
                pa.ListArray.from_arrays(counts_to_offsets(widths), context),
            ]
            yield pa.record_batch(
                docs.take(row_indices).columns + probe_columns, column_names
            )
