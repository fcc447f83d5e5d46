"""Encode documents as BPE token ids and decode token ids back to text.

The vocabulary is a `tokenizer.json` for a lowercasing, byte-level BPE with an end-of-word suffix.
Ids are packed as little-endian uint32 so that training data loaders can memory-map them.
"""

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import (
    ASCII_WHITE_SPACE,
    counts_to_offsets,
    concat_ranges,
    split_batches,
    split_words,
)
from pricewright.llm.pair_trees import MergeRules

TOKEN_ID = np.dtype("<u4")

# BPE merges run once per distinct word in a slice, so larger slices reduce repeated work.
_SLICE_BYTES = 4 << 20
_ENCODED_SCHEMA = "doc_id long, n_tokens long, token_ids binary"

# The normalizers that a supported tokenizer file must declare.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Printable Latin characters that are unchanged by NFC normalization and have the same character
# classes and lowercase mappings in every Unicode version.
_STABLE_CHARACTERS = r"\x21-\x7e\xa1-\x{012f}\x{0131}-\x{017f}"


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables loaded from a tokenizer file. Their size does not depend on the corpus."""

    tokens: list[str | None]
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[str, int]
    word_pattern: str

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file on the driver. Executors do not need access to the file."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_supported(spec):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )
        model = spec["model"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = model["vocab"] | special_ids
        tokens = {token_id: token for token, token_id in ids.items()}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            [tokens.get(token_id) for token_id in range(max(tokens) + 1)],
            np.array([ids[char] for char in _byte_level_alphabet()]),
            np.array(
                [
                    ids[char + model["end_of_word_suffix"]]
                    for char in _byte_level_alphabet()
                ]
            ),
            np.array(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
                "i4",
            ),
            special_ids,
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Encode the `text` column, returning `doc_id`, `n_tokens` and packed `token_ids`.

    No tokens are added and there is no padding or truncation, regardless of text or word length.
    Special tokens that appear in the text map to their ids. Merge rank ties go to the leftmost
    pair. `with_decoded` adds the `decoded_text` that `decode` would return, in the same pass.

    Rows are encoded independently, including duplicates and rows with null ids. Null, empty and
    blank texts produce no tokens. Other columns are ignored, and empty input yields empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = (
        f"{_ENCODED_SCHEMA}, decoded_text string" if with_decoded else _ENCODED_SCHEMA
    )
    return texts.mapInArrow(partial(_encode_batches, vocabulary, with_decoded), schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed `token_ids`, returning `doc_id` and `decoded_text` (space-separated tokens).

    Null or empty `token_ids` decode to an empty string. Out-of-vocabulary ids and incomplete
    trailing bytes are skipped. Rows are decoded independently, and other columns are ignored.
    """
    packed = encoded.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("binary")
    )
    return packed.mapInArrow(
        partial(_decode_batches, vocabulary.tokens), "doc_id long, decoded_text string"
    )


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    match_options = ("normalized", "single_word", "lstrip", "rstrip")
    return bool(
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not (
            steps[1]["add_prefix_space"] or steps[1]["use_regex"] or spec["decoder"]
        )
        and not any(
            token[option] for token in spec["added_tokens"] for option in match_options
        )
    )


def _byte_level_alphabet() -> list[str]:
    """Map each byte to a character: visible ones to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


class _Encoder:
    """Splits texts on whitespace, pre-tokenizes the chunks and runs BPE once per distinct word."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._rules = MergeRules(vocabulary.merges)
        special_patterns = [
            re.escape(token) for token in sorted(vocabulary.special_ids, key=len)[::-1]
        ]
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._needs_care = "|".join([f"[^{_STABLE_CHARACTERS}]", *special_patterns])
        self._find_words = regex.compile(vocabulary.word_pattern).findall
        normalizers = tokenizers.normalizers
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(vocabulary.word_pattern), "removed", invert=True
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        chunks = split_words(texts, ASCII_WHITE_SPACE, lower=False)
        distinct_chunks = chunks.strings().dictionary_encode()
        words = self._words(distinct_chunks.dictionary)
        distinct_words = words.flatten().dictionary_encode()
        ids = self._word_ids(distinct_words.dictionary)
        ids = _concat_lists(ids.take(distinct_words.indices), words.offsets.to_numpy())
        ids = _concat_lists(ids.take(distinct_chunks.indices), chunks.offsets)
        offsets = pa.py_buffer(ids.offsets.to_numpy() * TOKEN_ID.itemsize)
        packed = pa.py_buffer(ids.values.to_numpy().astype(TOKEN_ID, copy=False))
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets, packed])

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        needs_fallback = pc.match_substring_regex(chunks, self._needs_care)
        lowercased = pc.if_else(needs_fallback, chunks, pc.utf8_lower(chunks))
        is_single_word = pc.and_not(pc.utf8_is_alpha(chunks), needs_fallback)
        split_indices = pc.indices_nonzero(pc.invert(is_single_word))
        single_word_indices = pc.indices_nonzero(is_single_word)
        split_chunks = [
            self._careful_words(chunk) if use_fallback else self._find_words(chunk)
            for chunk, use_fallback in zip(
                lowercased.take(split_indices).to_numpy(zero_copy_only=False),
                needs_fallback.take(split_indices)
                .to_numpy(zero_copy_only=False)
                .tolist(),
            )
        ]
        single_words = pa.ListArray.from_arrays(
            np.arange(len(single_word_indices) + 1),
            lowercased.take(single_word_indices),
        )
        words = pa.concat_arrays(
            [single_words, pa.array(split_chunks, single_words.type)]
        )
        return words.take(
            pc.sort_indices(pa.concat_arrays([single_word_indices, split_indices]))
        )

    def _careful_words(self, chunk: str) -> list[str]:
        """Pre-tokenize with the `tokenizers` library, whose Unicode tables differ from Python's."""
        words = []
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                words.append(part)
            else:
                pre_tokens = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                words.extend(word for word, _ in pre_tokens)
        return words

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        vocabulary = self._vocabulary
        lengths = pc.binary_length(words).to_numpy().copy()
        starts = counts_to_offsets(lengths)
        data = np.frombuffer(words.buffers()[2], np.uint8, starts[-1])
        tokens = vocabulary.byte_ids[data]
        tokens[starts[1:] - 1] = vocabulary.last_byte_ids[data[starts[1:] - 1]]
        for special_token, token_id in vocabulary.special_ids.items():
            if (word_index := words.index(special_token).as_py()) >= 0:
                tokens[starts[word_index]], lengths[word_index] = token_id, 1
        ids, counts = self._rules.apply(
            tokens[concat_ranges(starts[:-1], lengths)], lengths
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts), ids.astype(np.uint32)
        )


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group delimited by `group_offsets`."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _decode_token_ids(packed: pa.Array, tokens: pa.Array) -> pa.Array:
    rows = [
        np.frombuffer(row, TOKEN_ID, len(row) // TOKEN_ID.itemsize)
        for row in packed.fill_null(b"").to_pylist()
    ]
    ids = np.concatenate(rows)
    offsets = counts_to_offsets([len(row) for row in rows])
    decoded = tokens.take(pa.array(ids, mask=ids >= len(tokens)))
    if decoded.null_count:
        offsets = counts_to_offsets(decoded.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    return pc.binary_join(pa.ListArray.from_arrays(offsets, decoded.drop_null()), " ")


def _encode_batches(
    vocabulary: Vocabulary, with_decoded: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(vocabulary)
    tokens = pa.array(vocabulary.tokens)
    for batch in split_batches(batches, limit=_SLICE_BYTES):
        packed = encoder.encode(batch["text"])
        n_tokens = (
            pc.binary_length(packed).to_numpy().astype(np.int64) // TOKEN_ID.itemsize
        )
        columns = {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "token_ids": packed}
        if with_decoded:
            columns["decoded_text"] = _decode_token_ids(packed, tokens)
        yield pa.record_batch(columns)


def _decode_batches(
    tokens: list[str | None], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    id_to_token = pa.array(tokens)
    for batch in split_batches(batches, "token_ids"):
        decoded = _decode_token_ids(batch["token_ids"], id_to_token)
        yield pa.record_batch({"doc_id": batch["doc_id"], "decoded_text": decoded})
