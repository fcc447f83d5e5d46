"""Sliding windows over benchmark items as shingle sets, with a task-local prefix index."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from pricewright.llm.batches import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    chunk_by_size,
    ngram_hashes,
    counts_to_offsets,
    concat_ranges,
    split_words,
)

_CANDIDATE_BATCH_SIZE = 1 << 17


class MatchConfig(NamedTuple):
    """Window size, shingle size and the minimum shingle containment required for a match."""

    window_words: int
    shingle_words: int
    min_containment_percent: int


class BenchmarkWindows:
    """Deduplicated windows with `size`-word shingles, mapped to the items that contain them."""

    def __init__(
        self, words: Words, item_indices: np.ndarray, size: int, config: MatchConfig
    ):
        word_hashes = words.hashes()
        word_counts = words.counts()[item_indices]
        windows_per_item = np.maximum(word_counts - config.window_words + 1, 1)
        starts = concat_ranges(words.offsets[item_indices], windows_per_item)
        lengths = np.repeat(
            np.minimum(word_counts, config.window_words), windows_per_item
        )
        window_hashes = np.zeros(len(starts), np.uint64)
        for length in np.unique(lengths):
            window_hashes[lengths == length] = ngram_hashes(word_hashes, length)[
                starts[lengths == length]
            ]
        self.ids, first_indices, self.item_counts = np.unique(
            window_hashes, return_index=True, return_counts=True
        )

        self.size = size
        self.items = np.repeat(item_indices, windows_per_item)[
            np.argsort(window_hashes, kind="stable")
        ]
        self.item_starts = counts_to_offsets(self.item_counts)
        self.starts = starts[first_indices]
        self.lengths = lengths[first_indices]
        self.set_sizes = self.lengths - size + 1
        self.min_overlaps = (
            self.set_sizes * config.min_containment_percent + 99
        ) // 100
        self.shingles = ngram_hashes(word_hashes, size)


def build_windows(
    items: pa.Table | pa.RecordBatch, config: MatchConfig
) -> list[BenchmarkWindows]:
    """Build windows grouped by shingle size. Items shorter than a shingle use their own length."""
    words = split_words(items["text"], ASCII_NON_ALPHANUMERIC)
    shingle_sizes = np.minimum(
        words.counts(), min(config.shingle_words, config.window_words)
    )
    return [
        BenchmarkWindows(words, np.flatnonzero(shingle_sizes == size), size, config)
        for size in np.unique(shingle_sizes[shingle_sizes > 0]).tolist()
    ]


class PrefixIndex:
    """Inverted index from each prefix shingle to its (window, position) postings."""

    def __init__(self, windows: BenchmarkWindows, frequencies: pd.Series):
        shingle_frequencies = frequencies.reindex(
            windows.shingles.view(np.int64), fill_value=0
        ).to_numpy()
        shingle_indices = concat_ranges(windows.starts, windows.set_sizes)
        window_indices = np.repeat(
            np.arange(len(windows.starts), dtype=np.int32), windows.set_sizes
        )
        prefix_indices = concat_ranges(
            counts_to_offsets(windows.set_sizes)[:-1],
            windows.set_sizes - windows.min_overlaps + 1,
        )
        postings = np.lexsort((shingle_frequencies[shingle_indices], window_indices))[
            prefix_indices
        ]
        postings = postings[np.argsort(windows.shingles[shingle_indices[postings]])]
        shingles, self._counts = np.unique(
            windows.shingles[shingle_indices[postings]], return_counts=True
        )

        self.windows = windows
        self._shingles, self._starts = pd.Index(shingles), counts_to_offsets(
            self._counts
        )
        self._owners = window_indices[postings]
        self._places = shingle_indices[postings] - windows.starts[self._owners]

    def occurrences(
        self, word_hashes: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (row, start word, window) index arrays for the window matches in the texts."""
        windows = self.windows
        shingles = ngram_hashes(word_hashes, windows.size)
        entries = self._shingles.get_indexer(shingles)
        matches = np.flatnonzero(entries >= 0)
        for chunk in chunk_by_size(
            self._counts[entries[matches]], _CANDIDATE_BATCH_SIZE
        ):
            entry = entries[matches[chunk]]
            postings = concat_ranges(self._starts[entry], self._counts[entry])
            position = np.repeat(matches[chunk], self._counts[entry])
            window = self._owners[postings]
            row = np.searchsorted(text_offsets, position, side="right") - 1
            start = position - self._places[postings]
            in_bounds = (start >= text_offsets[row]) & (
                start + windows.lengths[window] <= text_offsets[row + 1]
            )
            row = row[in_bounds]
            start = start[in_bounds]
            window = window[in_bounds]

            sizes = windows.set_sizes[window]
            expected = windows.shingles[concat_ranges(windows.starts[window], sizes)]
            cumulative_overlap = counts_to_offsets(
                shingles[concat_ranges(start, sizes)] == expected
            )
            is_match = (
                np.diff(cumulative_overlap[counts_to_offsets(sizes)])
                >= windows.min_overlaps[window]
            )
            yield row[is_match], start[is_match], window[is_match]
