"""Score toxicity with a positive-unlabelled (PU) classifier, which needs no negative examples.

Moderators confirm toxic documents, but the rest are unlabelled. The classifier is therefore trained
on positives and unlabelled text by minimising the non-negative PU risk. Its features are the
case-insensitive words and word stems that are significantly more frequent in the positives, with
counts normalised by text length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import (
    ASCII_NON_ALPHANUMERIC,
    build_list_array,
    mix64,
    split_batches,
    split_words,
)
from pricewright.llm.positive_unlabelled import SparseRows, fit_non_negative, sigmoid
from pricewright.sources.outputs import materialize

_STEM_BYTES = (4, 6, 8)
# Term counts are normalised per this many words. It is also added to the text length as smoothing.
_LENGTH_UNIT = 50
# Repeats count as evidence for a feature, but are capped so that no single text can get it selected.
_MAX_TERM_COUNT = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits, in distinct texts, and feature selection thresholds.

    A feature must be `min_lift` times as frequent in positives as in unlabelled texts, with a
    log-likelihood ratio of at least `min_evidence`. The top `max_features` by that ratio are used.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 30_000
    max_features: int = 1_000
    min_lift: float = 3.0
    min_evidence: float = 6.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier over hashed features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        positive_ids: DataFrame,
        prior: float,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Fit the model on documents (`doc_id`, `text`), where `positive_ids` lists known toxic ones.

        `prior` is the estimated fraction of toxic documents. Duplicate texts count once. Rows with
        a null text or id are dropped, and other columns are ignored. With no rows, no positives or
        no informative features, every text is scored as the prior, clipped to below 0.5.
        """
        if not 0 <= prior <= 1:
            raise ValueError("the prior is a share from 0 to 1")
        sample = materialize(_sample_training_docs(docs, positive_ids, config))
        class_counts = dict(sample.groupBy("is_positive").count().collect())
        features = (
            _select_features(sample, class_counts, config)
            if len(class_counts) == 2
            else []
        )
        if not len(features) or not prior:
            base_rate = np.clip(prior, 1e-6, 0.49)
            return cls(
                np.zeros(0, np.int64),
                np.zeros(0),
                float(np.log(base_rate / (1 - base_rate))),
            )

        vectors = sample.mapInArrow(
            partial(_vectorise, features),
            "doc_id long, is_positive boolean, columns array<int>, values array<float>",
        )
        vectors = vectors.toArrow().sort_by("doc_id")
        positive, unlabelled = (
            _to_sparse_rows(
                vectors.filter(pc.field("is_positive") == label), len(features)
            )
            for label in (True, False)
        )
        return cls(features, *fit_non_negative(positive, unlabelled, prior))

    def score(self, text: Column) -> Column:
        """Score each text from 0 to 1, without truncation. Higher means more likely toxic.

        The score depends only on the text, so identical texts and duplicate rows tie exactly. Null
        and empty texts get the lowest score.
        """
        # Capture plain values: pickling the instance would need code that executors may not have.
        features = self.features
        weights = self.weights
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            index = pd.Index(features)
            batch = pa.record_batch({"text": texts})
            margins = [
                _build_density_matrix(chunk["text"], index).times(weights)
                for chunk in split_batches([batch])
            ]
            return pa.array(sigmoid(np.concatenate([[], *margins]) + bias))

        return F.arrow_udf(score_batch, "double")(_sanitise_utf8(text))


def _sanitise_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 sequences, which Arrow cannot lowercase."""
    return F.make_valid_utf8(text.cast("string"))


def _sample_training_docs(
    docs: DataFrame, positive_ids: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample both classes deterministically, broadcasting only the bounded lists of sampled ids."""
    texts = docs.select(
        F.col("doc_id").cast("long"), _sanitise_utf8(F.col("text")).alias("text")
    )
    texts = texts.dropna().withColumn("draw", F.xxhash64("text"))
    doc_hashes = materialize(texts.select("doc_id", "draw"))

    def sample_ids(df: DataFrame, size: int, is_positive: bool) -> DataFrame:
        deduplicated = df.groupBy("draw").agg(F.min("doc_id").alias("doc_id"))
        return (
            deduplicated.orderBy("draw")
            .limit(size)
            .withColumn("is_positive", F.lit(is_positive))
        )

    positives = doc_hashes.join(positive_ids.select("doc_id"), "doc_id", "left_semi")
    sampled_ids = sample_ids(positives, config.max_positives, True).unionByName(
        sample_ids(doc_hashes, config.max_unlabelled, False)
    )
    return texts.join(F.broadcast(sampled_ids), ["doc_id", "draw"]).drop("draw")


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, and the word count of each text."""
    words = split_words(pc.utf8_lower(texts), ASCII_NON_ALPHANUMERIC)
    rows, hashes = [words.rows()], [words.hashes()]
    for size in _STEM_BYTES:
        has_stem = words.lengths >= size
        rows.append(rows[0][has_stem])
        hashes.append(mix64(words.prefixes(size)[has_stem]))
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64), words.counts()


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count feature occurrences per class, pre-aggregating each batch slice before the shuffle."""
    for batch in split_batches(batches, limit=4 << 20):
        rows, hashes, _ = _hash_terms(batch["text"])
        codes, features = pd.factorize(hashes)
        packed_keys = np.sort(rows << 32 | codes)
        lagged_keys = np.concatenate([np.full(_MAX_TERM_COUNT, -1), packed_keys])[
            : len(packed_keys)
        ]
        packed_keys = packed_keys[packed_keys != lagged_keys]
        is_positive = batch["is_positive"].to_numpy(zero_copy_only=False)[
            packed_keys >> 32
        ]
        positive, unlabelled = (
            np.bincount(packed_keys[mask] & 0xFFFFFFFF, minlength=len(features))
            for mask in (is_positive, ~is_positive)
        )
        yield pa.record_batch(
            {"feature": features, "positive": positive, "unlabelled": unlabelled}
        )


def _select_features(
    sample: DataFrame, class_counts: dict[bool, int], config: TrainingConfig
) -> np.ndarray:
    observed = F.sum("positive")
    expected = (F.sum("unlabelled") + 1) * (
        class_counts[True] / (class_counts[False] + 1)
    )
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    selected = (
        sample.mapInArrow(
            _count_features, "feature long, positive long, unlabelled long"
        )
        .groupBy("feature")
        .agg(
            (observed / expected).alias("lift"), log_likelihood_ratio.alias("evidence")
        )
        .where(
            (F.col("lift") >= config.min_lift)
            & (F.col("evidence") >= config.min_evidence)
        )
        .orderBy(F.desc("evidence"), "feature")
        .limit(config.max_features)
    )
    return selected.toArrow()["feature"].to_numpy()


def _build_density_matrix(texts: pa.Array, features: pd.Index) -> SparseRows:
    rows, hashes, word_counts = _hash_terms(texts)
    columns = features.get_indexer(hashes)
    packed_keys, counts = np.unique(
        (rows << 32 | columns)[columns >= 0], return_counts=True
    )
    rows = packed_keys >> 32
    columns = packed_keys & 0xFFFFFFFF
    densities = counts / (1 + word_counts[rows] / _LENGTH_UNIT)
    return SparseRows(rows, columns, densities, (len(texts), len(features)))


def _vectorise(
    features: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = pd.Index(features)
    for batch in split_batches(batches):
        rows, columns, values, _ = _build_density_matrix(batch["text"], index)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "is_positive": batch["is_positive"],
                "columns": build_list_array(columns.astype(np.int32), rows, len(batch)),
                "values": build_list_array(values.astype(np.float32), rows, len(batch)),
            }
        )


def _to_sparse_rows(vectors: pa.Table, n_features: int) -> SparseRows:
    columns, values = (vectors[name].combine_chunks() for name in ("columns", "values"))
    return SparseRows(
        pc.list_parent_indices(columns).to_numpy(),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        (len(vectors), n_features),
    )
