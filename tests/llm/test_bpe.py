import os
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricewright.llm import bpe
from pricewright.llm.pair_trees import MergeRules
from pricewright.llm.queries import (
    TOKENIZER_FILE,
    load_vocabulary,
    read_table,
    token_round_trip,
)
from pricewright.sources.literals import create_small_dataframe
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import documents, random_words, with_conflicting_columns

MERGE_RULES = [
    (0, 0, 3),
    (1, 2, 4),
    (3, 0, 5),
    (0, 1, 6),
    (3, 3, 7),
    (4, 4, 8),
    (2, 3, 9),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def encode_with_reference_tokenizer(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, len(ids), np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False))
        for (doc_id, _), ids in zip(rows, (encoding.ids for encoding in encodings))
    ]


def test_generated_documents_match_reference_tokenizer(spark, sample_dir):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, n_tokens, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        for doc_id, n_tokens, ids, text in encode_with_reference_tokenizer(rows)
    ]
    assert_same_rows(token_round_trip(spark, sample_dir), expected)


def test_edge_cases_match_reference_tokenizer(spark, vocabulary):
    code_points = [*range(0x3100), *range(0xE000, 0x20000, 7)]
    texts = [
        None,
        "",
        " \n\t",
        "It's DON'T 'LL'd",
        "a<|endoftext|>b <|ENDOFTEXT|><|startoftext|>",
        "ΟΔΟΣ İstanbul é ́x",
        "\xa0",
        "12.5%",
        "ab" * 20_000,
        "!" * 9_999,
        " ".join(random_words(0, 150_000)),
        " ".join(f"A{chr(code)}b1{chr(code)}" for code in code_points),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens", "token_ids")
    expected = encode_with_reference_tokenizer(rows)
    assert_same_rows(bpe.encode(docs, vocabulary, with_decoded=True), expected)
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert_same_rows(decoded, [(doc_id, text) for doc_id, *_, text in expected])


@pytest.mark.parametrize("texts", [[], [None], [" "]])
def test_empty_or_blank_input_produces_no_tokens(spark, vocabulary, texts):
    result = bpe.encode(
        documents(spark, enumerate(texts)), vocabulary, with_decoded=True
    )
    assert collect_rows(result) == [(0, 0, b"", "")] * len(texts)


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    rows = [(1, np.array([0, 2**31, 1], "<u4").tobytes() + b"\1"), (2, None)]
    encoded = create_small_dataframe(spark, rows, "doc_id long, token_ids binary")
    assert_same_rows(bpe.decode(encoded, vocabulary), [(1, '! "'), (2, "")])


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def apply_merges_naively(word: list[int]) -> list[int]:
    for left, right, token in MERGE_RULES:
        for i in range(len(word) - 1):
            if word[i : i + 2] == [left, right]:
                return apply_merges_naively([*word[:i], token, *word[i + 2 :]])
    return word


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), min_size=1),
    st.integers(1, 40),
)
def test_merges_leftmost_lowest_rank_pair_first(words, copies):
    expected = [apply_merges_naively(word) for word in words] * copies
    lengths = np.array([len(word) for word in words] * copies)
    tokens, counts = MergeRules(np.array(MERGE_RULES)).apply(
        np.concatenate(words * copies), lengths
    )
    assert [
        part.tolist() for part in np.split(tokens, counts.cumsum()[:-1])
    ] == expected
