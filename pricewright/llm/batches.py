"""Executor-side helpers for Arrow text batches: chunking, word splitting and n-gram hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 20

ASCII_WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices with total size up to `limit`. Oversized items get a slice each."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        max_offset = cumulative_sizes[start] - sizes[start] + limit
        stop = max(
            start + 1, int(np.searchsorted(cumulative_sizes, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries to about `limit` bytes of `column`, bounding task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in chunk_by_size(sizes, limit):
            yield batch[row_slice]
    # Spark reuses Python workers across tasks, so they would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, with the total as the last element."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def build_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. The values must already be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` consecutive words."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[offset : offset + count]
    return hashes


class Words(NamedTuple):
    """The words in a batch of texts, stored as ranges into a shared UTF-8 buffer.

    Text `i` contains the words at indices `[offsets[i], offsets[i + 1])`.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most eight) of each word as an integer."""
        return self._load(self.starts, np.minimum(self.lengths, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word. Vectorized for all but very long words."""
        hashes = mix64(self.prefixes(8)) + self.lengths.astype(np.uint64)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            block = self._load(
                self.starts[pending] + offset, np.minimum(remaining_bytes, 8)
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for word_index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[word_index] = xxh3_64_intdigest(self.data[start : start + length])
        return hashes

    def strings(self) -> pa.Array:
        packed = np.frombuffer(self.data, np.uint8)
        packed = packed[packed != packed[0]]
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.lengths)),
            pa.py_buffer(packed),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(self.starts), buffers)

    def _load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[starts] & _BYTE_MASKS[sizes]


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> Words:
    """Split texts on ASCII `separators`, lowercasing A-Z by default. Null texts yield no words."""
    text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    delimiter = separators[:1]
    table = bytes.maketrans(separators, delimiter * len(separators))
    data = delimiter.join([b"", *text_bytes, delimiter * 8]).translate(
        table.lower() if lower else table
    )
    in_word = np.frombuffer(data, np.uint8) != delimiter[0]
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    text_starts = counts_to_offsets(np.fromiter(map(len, text_bytes), np.int64) + 1)
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_starts)
    )
