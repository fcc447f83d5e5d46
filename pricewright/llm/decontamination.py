"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles with their positions in the window. A
document span that contains at least `o` of a window's `n` shingles must contain one of any
`n - o + 1` of them, so only the `n - o + 1` rarest in the corpus (the prefix) are indexed. A prefix
match determines the window's candidate position. Candidates that extend beyond the document are
dropped, and the rest are verified against all shingles.

A benchmark within the size threshold is broadcast, which avoids shuffling the documents. A larger
one uses a distributed join. Both strategies scan the documents twice.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import (
    ASCII_NON_ALPHANUMERIC,
    build_list_array,
    ngram_hashes,
    concat_ranges,
    split_batches,
    split_words,
)
from pricewright.llm.benchmark_windows import PrefixIndex, MatchConfig, build_windows
from pricewright.llm.prefix_join import join_on_prefixes


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment_percent: int = 100,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Find windows of benchmark items (`item_id`, `text`) in documents (`doc_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are
    compared by 64-bit hash. An item shorter than `window_words` is treated as a single window. At
    100 percent containment a window must match exactly; lower thresholds allow word substitutions.

    Returns one row per input row, including duplicates and null ids: `doc_id`, `n_words`,
    `hit_words` (zero-based positions of the words inside a match) and `item_ids` (distinct, sorted
    strings). Null and empty texts have no words; long texts are not truncated. An item with a null
    id contributes to `hit_words` but not `item_ids`. Other columns are ignored. An empty benchmark
    produces no matches.

    A benchmark of up to `broadcast_bytes` is broadcast. This does not affect the result.
    """
    if min(window_words, shingle_words) < 1 or not 0 < min_containment_percent <= 100:
        raise ValueError(
            "sizes must be positive and the containment within 1 to 100 percent"
        )
    rules = MatchConfig(window_words, shingle_words, min_containment_percent)
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    items = benchmark.select(F.col("item_id").cast("string"), text).distinct()
    size_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    if (size_bytes or 0) > broadcast_bytes:
        return join_on_prefixes(texts, items, rules)
    matches = _search_contamination(texts, items.toArrow(), rules)
    return matches.withColumn("item_ids", F.sort_array(F.array_distinct("item_ids")))


def _search_contamination(
    texts: DataFrame, items: pa.Table, rules: MatchConfig
) -> DataFrame:
    """Count benchmark shingles in the corpus, then search using each window's rarest shingles."""
    sc = texts.sparkSession.sparkContext
    benchmark = sc.broadcast(items)
    frequencies = (
        texts.select("text")
        .mapInArrow(
            partial(_count_shingles, benchmark, rules), "shingle long, count long"
        )
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    return texts.mapInArrow(
        partial(
            _probe_prefix_index, benchmark, sc.broadcast(frequencies.toArrow()), rules
        ),
        "doc_id long, n_words long, hit_words array<int>, item_ids array<string>",
    )


def _count_shingles(
    benchmark: Broadcast, rules: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    window_groups = build_windows(benchmark.value, rules)
    indexes = {
        windows.size: pd.Index(windows.shingles).unique() for windows in window_groups
    }
    totals = {
        size: np.zeros(len(shingles), np.int64) for size, shingles in indexes.items()
    }
    for batch in split_batches(batches):
        hashes = split_words(batch["text"], ASCII_NON_ALPHANUMERIC).hashes()
        for size, shingles in indexes.items():
            positions = shingles.get_indexer(ngram_hashes(hashes, size))
            np.add.at(totals[size], positions[positions >= 0], 1)
    for size, counts in totals.items():
        matched = indexes[size].to_numpy()[counts > 0]
        yield pa.record_batch(
            {"shingle": matched.view(np.int64), "count": counts[counts > 0]}
        )


def _probe_prefix_index(
    benchmark: Broadcast,
    counted: Broadcast,
    rules: MatchConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    frequencies = counted.value.to_pandas().set_index("shingle")["count"]
    indexes = [
        PrefixIndex(group, frequencies)
        for group in build_windows(benchmark.value, rules)
    ]
    item_ids = benchmark.value["item_id"].combine_chunks().cast(pa.string())
    item_count = max(len(item_ids), 1)
    has_id = item_ids.is_valid().to_numpy(zero_copy_only=False)
    for batch in split_batches(batches):
        words = split_words(batch["text"], ASCII_NON_ALPHANUMERIC)
        hashes = words.hashes()
        is_hit = np.zeros(len(hashes), bool)
        match_keys = np.zeros(0, np.int64)
        for index in indexes:
            windows = index.windows
            for row, start, window in index.occurrences(hashes, words.offsets):
                is_hit[concat_ranges(start, windows.lengths[window])] = True
                row, window = np.unique([row, window], axis=1)
                counts = windows.item_counts[window]
                items = windows.items[
                    concat_ranges(windows.item_starts[window], counts)
                ]
                row_item_keys = np.repeat(row, counts) * item_count + items
                match_keys = np.union1d(match_keys, row_item_keys[has_id[items]])

        hits, (match_rows, match_items) = np.flatnonzero(is_hit), np.divmod(
            match_keys, item_count
        )
        hit_rows = np.searchsorted(words.offsets, hits, side="right") - 1
        hit_positions = (hits - words.offsets[hit_rows]).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts(),
                "hit_words": build_list_array(hit_positions, hit_rows, len(batch)),
                "item_ids": build_list_array(
                    item_ids.take(match_items), match_rows, len(batch)
                ),
            }
        )
