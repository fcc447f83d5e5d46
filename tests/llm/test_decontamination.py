import random
import re
from collections import defaultdict
from functools import partial
from hashlib import sha256

import pytest

from pricewright.llm import prefix_join
from pricewright.llm.decontamination import find_contamination
from pricewright.llm.queries import benchmark_overlap, read_table
from pricewright.sources.literals import create_small_dataframe
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import documents, random_words, with_conflicting_columns


@pytest.fixture(params=[1 << 20, -1], ids=["broadcast", "shuffled"])
def find(request):
    """`find_contamination` with a threshold that forces either the broadcast or the shuffle path."""
    return partial(find_contamination, broadcast_bytes=request.param)


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def tokenize_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_decontamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index, result = defaultdict(set), []
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words = tokenize_words(text)
        positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    positions.update(range(start, start + length))
                    matched_ids |= item_ids
        result.append(
            (
                doc_id,
                len(words),
                sorted(positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


def test_generated_documents_match_brute_force(spark, sample_dir):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    reference = brute_force_decontamination(
        rows, collect_rows(read_table(spark, sample_dir, "benchmark"))
    )
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in reference
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, sample_dir), expected)


def test_shuffle_join_is_exact_with_saturated_filter(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(prefix_join, "_MAX_FILTER_CELLS", 64)
    docs, items = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    expected = brute_force_decontamination(
        collect_rows(docs.select("doc_id", "text")), collect_rows(items)
    )
    assert_same_rows(find_contamination(docs, items, broadcast_bytes=0), expected)


def test_edge_cases_match_brute_force(spark, find):
    rng = random.Random(0)
    question = " ".join(random_words(1, 14))
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randint(7, 13)))) for n in range(20, 50)
    ]
    items += [
        (1, question),
        (1, question),
        (10, question),
        (2, "Solo!"),
        (3, "é two"),
        (4, None),
    ]
    items += [(5, "?!"), (None, "an item without id"), (6, "x" * 50 + "1")]
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 25))) for _ in range(60)]
    texts += [
        None,
        "",
        "SOLO, é_two É two",
        "é",
        "two",
        "an item without id",
        "x" * 50 + "2",
    ]
    texts += [
        " ".join([*random_words(2, 250_000), question.upper()]),
        " ".join(question.split()[:9]),
    ]
    rows = [*enumerate(texts), (62, texts[62]), (None, "solo")]
    docs = with_conflicting_columns(
        documents(spark, rows).coalesce(2), "item_id", "n_words", "version"
    )
    assert_same_rows(
        find(docs, benchmark(spark, items)), brute_force_decontamination(rows, items)
    )


def test_lower_containment_threshold_matches_edited_ngram(spark, find):
    words = random_words(3, 10)
    docs = documents(spark, [(1, " ".join(["lead", *words[:5], "other", *words[6:]]))])
    items = benchmark(spark, [(7, " ".join(words))])
    assert collect_rows(find(docs, items)) == [(1, 11, [], [])]
    fuzzy_matches = find(docs, items, min_containment_percent=60)
    assert collect_rows(fuzzy_matches) == [(1, 11, list(range(1, 11)), ["7"])]


def test_empty_tables(spark, find):
    assert find(documents(spark, []), benchmark(spark, [(1, "a")])).count() == 0
    result = find(documents(spark, [(1, "a")]), benchmark(spark, []))
    assert collect_rows(result) == [(1, 1, [], [])]
