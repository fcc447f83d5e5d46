"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs."""

from collections.abc import Callable
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd

from pricewright.llm.batches import chunk_by_size, counts_to_offsets, concat_ranges

# A scalar for a single word, or an array with one integer per word for vectorised operations.
Each = TypeVar("Each", int, np.ndarray)

_EMPTY = -1
_SLOTS_PER_BATCH = 1 << 17
# Below this many words, NumPy overhead makes plain Python faster.
_MIN_VECTORISED_WORDS = 24


def _pack_pair(left: Each, right: Each) -> Each:
    return (left << 32) + right


class MergeRules:
    """BPE merge rules. The rule of rank `r` merges tokens `rules[r, :2]` into `rules[r, 2]`."""

    def __init__(self, rules: np.ndarray):
        left, right, self.merged = rules.astype(np.int64).reshape(-1, 3).T
        self.no_merge = len(self.merged)
        self._pairs = pd.Index(_pack_pair(left, right))
        self._rank_of_pair = dict(zip(self._pairs.tolist(), range(self.no_merge)))

    def rank(self, left: int, right: int) -> int:
        return self._rank_of_pair.get(_pack_pair(left, right), self.no_merge)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer(_pack_pair(left, right))
        return np.where(indices < 0, self.no_merge, indices)

    def apply(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge tokens within each word until no rule applies; return the new tokens and lengths.

        A word of n tokens takes O(n log n) steps. Words of similar length are batched together.
        """
        tokens = tokens.astype(np.int64)
        offsets = counts_to_offsets(lengths)
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            same_width_words = np.flatnonzero(widths == width)
            for chunk in chunk_by_size(widths[same_width_words], _SLOTS_PER_BATCH):
                words = same_width_words[chunk]
                token_indices = concat_ranges(offsets[words], lengths[words])
                slot_indices = concat_ranges(
                    np.arange(len(words)) * width, lengths[words]
                )
                slots = np.full(len(words) * width, _EMPTY)
                slots[slot_indices] = tokens[token_indices]
                _merge_all(slots, width, self)
                tokens[token_indices] = slots[slot_indices]
        non_empty = tokens != _EMPTY
        return tokens[non_empty], np.diff(counts_to_offsets(non_empty)[offsets])


class _SegmentForest(NamedTuple):
    """One segment tree per word. Words are padded to `width` slots, with the last always empty.

    Leaf `i` stores `rank * width + i` for the pair starting at slot `i`, and each internal node
    stores the minimum of its children. The root therefore encodes the leftmost lowest-rank pair.
    """

    width: int
    slots: np.ndarray | memoryview
    following: np.ndarray | memoryview
    preceding: np.ndarray | memoryview
    nodes: np.ndarray | memoryview
    merged: np.ndarray | memoryview
    no_merge: int
    rank: Callable
    minimum: Callable

    def root(self, word: Each) -> Each:
        return self.nodes[2 * self.width * word + 1]

    def can_merge(self, word: Each) -> bool | np.ndarray:
        return self.root(word) < self.no_merge * self.width

    def merge(self, word: Each) -> None:
        """Merge the pair at the root and update the three affected leaves."""
        offset, slots = word * self.width, self.slots
        rank, left = divmod(self.root(word), self.width)
        prev_slot = self.preceding[offset + left]
        right = self.following[offset + left]
        next_slot = self.following[offset + right]
        token = self.merged[rank]
        slots[offset + left], slots[offset + right] = token, _EMPTY
        self.following[offset + left], self.preceding[offset + next_slot] = (
            next_slot,
            left,
        )
        self._update(2 * offset, right, self.no_merge)
        self._update(2 * offset, left, self.rank(token, slots[offset + next_slot]))
        self._update(2 * offset, prev_slot, self.rank(slots[offset + prev_slot], token))

    def _update(self, tree_offset: Each, slot: Each, rank: Each) -> None:
        nodes, minimum = self.nodes, self.minimum
        node = self.width + slot
        value = rank * self.width + slot
        for _ in range(self.width.bit_length() - 1):
            index = tree_offset + node
            nodes[index] = value
            node = node >> 1
            value = minimum(value, nodes[index ^ 1])
        nodes[tree_offset + 1] = value


def _merge_all(slots: np.ndarray, width: int, rules: MergeRules) -> None:
    words = np.arange(len(slots) // width)
    positions = np.tile(np.arange(width), len(words))
    nodes = np.zeros((len(words), 2 * width), np.int64)
    nodes[:, width:] = (
        rules.ranks(slots, np.roll(slots, -1)) * width + positions
    ).reshape(-1, width)
    level = width
    while level := level // 2:
        children = nodes[:, 2 * level : 4 * level]
        nodes[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])

    arrays = (
        slots,
        (positions + 1) % width,
        (positions - 1) % width,
        nodes.ravel(),
        rules.merged,
    )
    forest = _SegmentForest(width, *arrays, rules.no_merge, rules.ranks, np.minimum)
    while len(words := words[forest.can_merge(words)]) >= _MIN_VECTORISED_WORDS:
        forest.merge(words)
    forest = _SegmentForest(
        width, *map(memoryview, arrays), rules.no_merge, rules.rank, min
    )
    for word in words.tolist():
        while forest.can_merge(word):
            forest.merge(word)
