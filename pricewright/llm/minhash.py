"""Shingle sets, b-bit MinHash signatures and similarity checks within a single task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pricewright.llm.batches import (
    ASCII_WHITE_SPACE,
    mix64,
    ngram_hashes,
    counts_to_offsets,
    concat_ranges,
    split_words,
)

SYMBOL = np.dtype("<u2")


class ShingleSets(NamedTuple):
    """Sets of sorted, distinct 64-bit hashes. Set `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def between(self, start: int, stop: int) -> "ShingleSets":
        offsets = self.offsets[start : stop + 1]
        return ShingleSets(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])


@dataclass(frozen=True)
class MinHash:
    """Jaccard similarity threshold and signature scheme for near-duplicate detection.

    A signature has `chunks * chunk_symbols` symbols, each a 16-bit MinHash value. By the pigeonhole
    principle, two signatures that differ in at most `max_distance` symbols have a chunk with at
    most `chunk_errors` mismatches. The default `max_distance` is 39 of 100 symbols. Texts that are
    exactly 80% similar differ in 20 symbols on average, and exceed 39 with probability 4e-6.
    """

    shingle_words: int = 5
    min_similarity_percent: int = 80
    chunks: int = 20
    chunk_symbols: int = 5
    chunk_errors: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.chunks) < 1
            or not 0 < self.min_similarity_percent <= 100
        ):
            raise ValueError(
                "sizes must be positive and the similarity within 1 to 100 percent"
            )
        if not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError("a chunk must have more symbols than allowed errors")

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def key_positions(self) -> list[tuple[int, ...]]:
        """Return the positions that must match for each chunk and combination of allowed errors."""
        chunk_size = self.chunk_symbols
        return [
            positions
            for start in range(0, self.symbols, chunk_size)
            for positions in combinations(
                range(start, start + chunk_size), chunk_size - self.chunk_errors
            )
        ]

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Compute the distinct shingle hashes of each text.

        A text shorter than `shingle_words` has a single shingle. A text with no words has none.
        """
        words = split_words(texts, ASCII_WHITE_SPACE)
        word_hashes = words.hashes()
        shingle_size = self.shingle_words
        shingles = ngram_hashes(word_hashes, shingle_size)
        sets = []
        for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if stop - start >= shingle_size:
                hashes = np.sort(shingles[start : stop - shingle_size + 1])
                sets.append(hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])])
            else:
                sets.append(ngram_hashes(word_hashes[start:stop], max(stop - start, 1)))
        return ShingleSets(
            np.concatenate(sets), counts_to_offsets([len(hashes) for hashes in sets])
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Compute one signature row per shingle set. Empty sets get an all-zero signature."""
        multipliers = mix64(
            np.arange(1, self.symbols + 1, dtype=np.uint64) + np.uint64(self.seed << 32)
        )
        hashes = mix64(sets.values).astype(np.uint32)
        non_empty = np.flatnonzero(sets.sizes())
        starts = sets.offsets[non_empty]
        permuted = np.empty_like(hashes)
        min_hashes = np.zeros((len(sets.offsets) - 1, self.symbols), np.uint64)
        for symbol, multiplier in enumerate(
            multipliers.astype(np.uint32) | np.uint32(1)
        ):
            np.multiply(hashes, multiplier, out=permuted)
            min_hashes[non_empty, symbol] = np.minimum.reduceat(permuted, starts)
        return mix64(min_hashes).astype(SYMBOL)

    def sizes_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether sets of these sizes can reach the Jaccard similarity threshold."""
        smaller = np.minimum(left, right)
        larger = np.maximum(left, right)
        return 100 * smaller >= self.min_similarity_percent * larger

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether signatures are within the index's guaranteed Hamming radius."""
        return (left != right).sum(axis=-1, dtype=np.int32) <= self.max_distance

    def linked_groups(
        self, sets: ShingleSets, signatures: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the row indices of each connected component of near duplicates in a bounded batch.

        Pairs with close signatures are verified by exact Jaccard similarity, unless they are
        already in the same component.
        """
        sizes = sets.sizes()
        unique_hashes, codes = np.unique(sets.values, return_inverse=True)
        in_current_set = np.zeros(len(unique_hashes), bool)
        labels = np.arange(len(sizes))
        for i in range(len(sizes) - 1):
            remaining = slice(i + 1, None)
            is_candidate = (labels[remaining] != labels[i]) & self.sizes_fit(
                sizes[remaining], sizes[i]
            )
            candidates = np.flatnonzero(is_candidate) + i + 1
            candidates = candidates[
                self.are_close(signatures[candidates], signatures[i])
            ]
            if not len(candidates):
                continue
            current_codes = codes[sets.offsets[i] : sets.offsets[i + 1]]
            in_current_set[current_codes] = True
            is_shared = in_current_set[
                codes[concat_ranges(sets.offsets[candidates], sizes[candidates])]
            ]
            in_current_set[current_codes] = False
            intersection = np.add.reduceat(
                is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[candidates] + sizes[i] - intersection
            matches = candidates[
                100 * intersection >= self.min_similarity_percent * union
            ]
            labels[np.isin(labels, labels[matches])] = labels[i]
        for label in np.flatnonzero(np.bincount(labels) > 1):
            yield np.flatnonzero(labels == label)
