import re
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricewright.llm import hamming_join, joins
from pricewright.llm.components import connected_components
from pricewright.llm.minhash import MinHash
from pricewright.llm.near_duplicates import near_duplicate_components
from pricewright.llm.queries import near_duplicate_groups, read_table
from pricewright.sources.literals import create_small_dataframe
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)


def shingles(text: str | None, shingle_size: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id, _ in rows
    ]


def test_generated_documents_match_brute_force(spark, sample_dir):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = brute_force_near_duplicates(rows, 4)
    assert not all(is_canonical for *_, is_canonical in expected)
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)


def test_transitive_clusters_match_brute_force_with_small_blocks_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    base_words = random_words(1, 150)
    chain_words = random_words(2, 400)
    word_lists = [
        apply_random_edits(base_words, seed, 1 + seed % 5) for seed in range(120)
    ]
    word_lists += [chain_words[start : start + 104] for start in range(0, 290, 10)]
    rows = [
        ((index * 37) % 151, " ".join(words)) for index, words in enumerate(word_lists)
    ]
    result = near_duplicate_components(documents(spark, rows), block_size=7)
    assert_same_rows(result, brute_force_near_duplicates(rows, 5))


def test_documents_that_only_share_a_passage_are_not_tiled(spark, monkeypatch):
    tiles_spy = Mock(wraps=hamming_join._tiles)
    monkeypatch.setattr(hamming_join, "_tiles", tiles_spy)
    passage = random_words(0, 100)
    word_lists = [
        passage + random_words(seed, 40 if seed < 300 else seed % 20)
        for seed in range(1, 312)
    ]
    rows = [(index, " ".join(words)) for index, words in enumerate(word_lists)]
    result = near_duplicate_components(documents(spark, rows), block_size=20)
    assert_same_rows(result, brute_force_near_duplicates(rows, 5))
    assert tiles_spy.call_args.args[1].where("rows > 1").isEmpty()


def test_handles_edge_case_rows(spark):
    words = random_words(3, 104)
    long_doc = random_words(4, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, None),
        (5, "Two  Words"),
        (6, "two\nwords"),
        (7, "words two"),
        (8, "É"),
        (9, "é"),
        (10, " ".join(words)),
        (11, " ".join(words[:84])),
        (12, " ".join(words[21:])),
        (-13, " ".join(long_doc)),
        (14, " ".join(long_doc[:-500])),
        (15, " ".join(long_doc[:100_000])),
        (16, "a a a a a a a"),
        (16, "a a a a a a a"),
        (2**62, "a a a a a"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "two words")]), "kept", "signature", "key"
    )
    expected = brute_force_near_duplicates(rows, 5)
    assert [row[2] for row in expected[9:12]] == [
        10,
        10,
        12,
    ], "80% links, and 79% does not"
    assert_same_rows(
        near_duplicate_components(docs), [*expected, (None, 1, None, True)]
    )


def test_handles_empty_input(spark):
    assert near_duplicate_components(documents(spark, [])).count() == 0


@given(st.data(), st.integers(0, 2))
def test_signatures_within_max_distance_share_a_join_key(data, chunk_errors):
    minhash = MinHash(chunks=4, chunk_symbols=6, chunk_errors=chunk_errors)
    shuffled_positions = data.draw(st.permutations(range(minhash.symbols)))
    differing_positions = set(shuffled_positions[: minhash.max_distance])
    assert any(
        differing_positions.isdisjoint(positions)
        for positions in minhash.key_positions()
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    roots = connected_components(
        create_small_dataframe(spark, edges, "one long, other long")
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in (*range(101, 400), 500)
    ]
    assert_same_rows(roots, expected)


def test_rejects_invalid_minhash_config():
    with pytest.raises(ValueError, match="more symbols"):
        MinHash(chunk_symbols=2, chunk_errors=2)
