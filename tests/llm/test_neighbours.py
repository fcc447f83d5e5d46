import math

import numpy as np
import pytest

from pricewright.llm.multiprobe import HashTables
from pricewright.llm.neighbours import nearest_neighbours
from pricewright.llm.queries import embedding_neighbours, read_table
from pricewright.sources.literals import create_small_dataframe
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")


def brute_force_neighbours(
    rows: list[tuple], query_ids: list[int], k: int = 10
) -> list[tuple]:
    vectors, result = dict(rows), []
    for query_id in query_ids:
        scored = sorted(
            (math.dist(vectors[query_id], vectors[n]), n)
            for n in vectors
            if n != query_id
        )
        result += [
            (query_id, rank, n, score)
            for rank, (score, n) in enumerate(scored[:k], start=1)
        ]
    return result


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return 1e3 * rng.normal(size=(50, 16))[np.arange(count) % 50] + rng.normal(
        size=(count, 16)
    )


def test_recall_and_exact_scores_on_generated_embeddings(spark, sample_dir):
    rows = collect_rows(
        read_table(spark, sample_dir, "embeddings").select("vec_id", "embedding")
    )
    actual = collect_rows(embedding_neighbours(spark, sample_dir))
    vectors = dict(rows)
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-14
        )


def test_cell_size_does_not_change_the_result(spark):
    rows = list(enumerate(make_clustered_vectors(1500).tolist()))
    vectors = embeddings(spark, rows)
    queries = vectors.where("vec_id % 7 = 0")
    baseline = collect_rows(nearest_neighbours(vectors, queries))
    assert (
        recall(baseline, brute_force_neighbours(rows, list(range(0, 1500, 7)))) >= 0.9
    )
    assert_same_rows(nearest_neighbours(vectors, queries, cell_values=5000), baseline)


def test_multiprobe_adds_candidates_but_stays_selective():
    vectors = make_clustered_vectors(2000)
    tables = HashTables().fitted(vectors, 10, 0.95)

    def mean_candidate_count(hash_tables: HashTables) -> float:
        return np.mean(
            [len(rows) for rows in hash_tables.candidates(vectors, vectors[:50])]
        )

    assert (
        2 * mean_candidate_count(HashTables(tables.width, probes=1))
        < mean_candidate_count(tables)
        <= 40
    )


def test_handles_edge_case_rows_ties_and_too_few_candidates(spark):
    valid_rows = [(0, [1.0, 0.0]), (9, [1e30, 1.0]), (1, [5.0, 5.0])]
    valid_rows += [(n, [1.0, 1.0]) for n in (8, 6, 7)]
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0.0, -0.0]),
        (13, [1.0, None]),
        (14, [math.nan, 1.0]),
    ]
    invalid_rows += [(15, [1.0, -math.inf]), (None, [1.0, 0.0]), (16, [1.0, 0.0, 0.0])]
    vectors = with_conflicting_columns(
        embeddings(spark, valid_rows * 2 + invalid_rows), "score", "rank", "shard"
    )
    for k in (2, 10):
        result = nearest_neighbours(vectors, vectors, k, HashTables(width=20.0))
        assert_same_rows(
            result,
            brute_force_neighbours(valid_rows, [vec_id for vec_id, _ in valid_rows], k),
        )


def test_handles_empty_and_single_row_inputs(spark):
    empty = embeddings(spark, [])
    single_row = embeddings(spark, [(0, [1.0])])
    for vectors, queries in (
        (empty, empty),
        (empty, single_row),
        (single_row, empty),
        (single_row, single_row),
    ):
        assert nearest_neighbours(vectors, queries).count() == 0
