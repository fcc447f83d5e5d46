"""p-stable LSH tables with query-directed probing (Datar et al., 2004; Lv et al., VLDB 2007)."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np

from pricewright.llm.batches import concat_ranges

_MAX_STEPS = 3
_QUERY_BATCH_SIZE = 64
_WIDTH_MULTIPLIERS = 1.1 ** np.arange(48)
_MAX_SLOT = 2.0**62


@dataclass(frozen=True)
class HashTables:
    """LSH tables that each quantise `projections` Gaussian projections into slots of `width`.

    A query probes `probes` buckets per table: its own and the most probable neighbouring ones.
    """

    width: float = 4.0
    tables: int = 32
    projections: int = 10
    probes: int = 48
    seed: int = 0

    def fitted(
        self, sample: np.ndarray, k: int, target_recall: float, num_queries: int = 200
    ) -> "HashTables":
        """Return tables with the smallest slot width that reaches `target_recall` on the sample.

        Recall@k is measured on roughly `num_queries` sample rows. Neighbours are closer in the full
        dataset than in a sample, so recall on the full dataset is higher.
        """
        sample = np.unique(sample, axis=0)
        if len(sample) < 2:
            return self
        queries = sample[:: max(len(sample) // num_queries, 1)]
        distances = np.stack([euclidean_distances(sample, query) for query in queries])
        true_neighbours = np.argsort(distances)[:, 1 : k + 1]
        radius = float(
            np.median(np.take_along_axis(distances, true_neighbours, axis=1))
        )
        for factor in _WIDTH_MULTIPLIERS:
            tables = replace(self, width=radius * factor)
            hits = map(np.isin, true_neighbours, tables.candidates(sample, queries))
            if np.mean(list(hits)) >= target_recall:
                break
        return tables

    def candidates(
        self, vectors: np.ndarray, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Index the vectors and yield each query's distinct candidate rows across all tables."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.projections)
        offsets = rng.random(shape)
        multipliers = rng.integers(1 << 62, size=shape)
        table_keys = rng.integers(1 << 62, size=self.tables)
        directions = rng.standard_normal((vectors.shape[1], *shape)) / self.width

        def hash_vectors(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            projected = np.clip(
                np.tensordot(rows, directions, 1) + offsets, -_MAX_SLOT, _MAX_SLOT
            )
            slots = np.floor(projected)
            return (slots.astype(np.int64) * multipliers).sum(
                -1
            ) + table_keys, projected - slots

        batches = np.array_split(vectors, len(vectors) // 2048 + 1)
        keys = np.concatenate([hash_vectors(batch)[0] for batch in batches]).ravel()
        order = np.argsort(keys)
        keys, row_indices = keys[order], order // self.tables
        perturbations = self._step_sets()
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_keys, fractions = hash_vectors(
                queries[start : start + _QUERY_BATCH_SIZE]
            )
            probe_keys = query_keys[..., None] + self._key_changes(
                fractions, multipliers, perturbations
            )
            for buckets in probe_keys.reshape(len(query_keys), -1):
                lower, upper = (
                    np.searchsorted(keys, buckets, side) for side in ("left", "right")
                )
                is_candidate = np.zeros(len(vectors), bool)
                is_candidate[row_indices[concat_ranges(lower, upper - lower)]] = True
                yield np.flatnonzero(is_candidate)

    def _step_sets(self) -> np.ndarray:
        """Return the most probable perturbation sets as columns of a binary matrix.

        Rows are slot boundaries, ordered by distance from the query. Boundaries `i` and
        `2 * projections - 1 - i` are opposite ends of one slot, so they are mutually exclusive.
        """
        num_boundaries = 2 * self.projections
        perturbations = [
            steps
            for size in range(_MAX_STEPS + 1)
            for steps in combinations(range(num_boundaries), size)
            if not any(num_boundaries - 1 - step in steps for step in steps)
        ]
        perturbations.sort(
            key=lambda steps: sum((step + 1) * (step + 2) for step in steps)
        )
        selected = perturbations[: 4 * self.probes]
        return np.array(
            [[step in steps for steps in selected] for step in range(num_boundaries)],
            int,
        )

    def _key_changes(
        self, fractions: np.ndarray, multipliers: np.ndarray, perturbations: np.ndarray
    ) -> np.ndarray:
        """Return key deltas for the buckets to probe, ordered by probability of a neighbour.

        The probability decreases with the sum of squared distances from the query to the slot
        boundaries crossed.
        """
        distances = np.concatenate([fractions, 1 - fractions], axis=-1)
        deltas = np.broadcast_to(
            np.concatenate([-multipliers, multipliers], axis=-1), distances.shape
        )
        order = np.argsort(distances)
        costs = np.take_along_axis(distances, order, -1) ** 2 @ perturbations
        probe_deltas = np.take_along_axis(deltas, order, -1) @ perturbations
        return np.take_along_axis(
            probe_deltas, np.argsort(costs)[..., : self.probes], -1
        )


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))
