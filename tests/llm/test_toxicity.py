"""All insults in these tests are synthetic."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from pricewright.llm.positive_unlabelled import SparseRows, fit_non_negative
from pricewright.llm.queries import (
    fit_toxicity,
    is_held_out,
    read_table,
    toxicity_scores,
)
from pricewright.llm.toxicity import ToxicityModel, TrainingConfig
from tests.helpers import collect_rows
from tests.llm.corpus import documents, random_words, with_conflicting_columns

INSULTS = ["blorthead", "snarfwit", "grubnozzle"]


def make_text(doc_id: int, is_toxic: bool) -> str:
    insults = [INSULTS[doc_id % 3], INSULTS[doc_id % 2]] if is_toxic else []
    return " ".join(random_words(doc_id, 40) + insults)


def scores(model: ToxicityModel, docs) -> list[float]:
    return [score for (score,) in collect_rows(docs.select(model.score(F.col("text"))))]


def test_held_out_accuracy_on_generated_documents(spark, large_sample_dir):
    scored = toxicity_scores(spark, large_sample_dir)
    rows = scored.join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.85
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    model = fit_toxicity(docs, labels)
    flipped_model = fit_toxicity(docs, labels.withColumn("toxic", flipped_label))
    assert (model.weights.tolist(), model.bias) == (
        flipped_model.weights.tolist(),
        flipped_model.bias,
    )


def test_detects_unlabelled_toxic_texts_among_edge_case_rows(spark):
    rows = [(n, make_text(n, n % 5 == 0)) for n in range(1000)]
    rows += [rows[0], (None, make_text(1, True)), (1000, None), (1001, "")]
    long_doc = random_words(0, 200_000)
    rows += [(1002, " ".join(long_doc)), (1003, " ".join(long_doc + INSULTS * 4000))]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "draw", "is_positive"
    )
    positives = docs.where("doc_id % 35 = 0")
    model = ToxicityModel.fit(docs, positives, 0.2, TrainingConfig(max_unlabelled=800))
    predictions = [score >= 0.5 for score in scores(model, docs)]
    assert predictions == [n % 5 == 0 for n in range(1000)] + [
        True,
        True,
        False,
        False,
        False,
        True,
    ]


def test_learns_repeated_insult_from_few_examples_ignoring_case(spark):
    rows = [
        (n, " ".join(random_words(n, 40) + ["örkél"] * 3 * (n % 20 == 0)))
        for n in range(200)
    ]
    docs = documents(spark, rows)
    model = ToxicityModel.fit(docs, docs.where("doc_id IN (0, 20)"), 0.05)
    uppercase_docs = documents(spark, [(n, text.upper()) for n, text in rows[40:42]])
    # Deliberately append a 0xFF byte to make both texts invalid UTF-8.
    invalid_utf8_docs = uppercase_docs.selectExpr(
        "concat(text, ' ', string(X'FF')) AS text"
    )
    assert [score >= 0.5 for score in scores(model, invalid_utf8_docs)] == [True, False]


def test_degenerate_training_data_flags_no_documents(spark):
    empty = documents(spark, [])
    docs = documents(spark, [(1, "a"), (2, None)])
    assert scores(ToxicityModel.fit(empty, empty, 0.1), empty) == []
    for positives in (empty, docs):
        assert max(scores(ToxicityModel.fit(docs, positives, 0.9), docs)) < 0.5


def test_class_prior_determines_whether_feature_predicts_positive():
    def make_sparse_rows(n_nonzero: int, n_rows: int) -> SparseRows:
        return SparseRows(
            np.arange(n_nonzero),
            np.zeros(n_nonzero, int),
            np.ones(n_nonzero),
            (n_rows, 1),
        )

    # All positives and 30% of the unlabelled rows have the feature.
    for prior, is_positive in ((0.25, True), (0.05, False)):
        (weight,), bias = fit_non_negative(
            make_sparse_rows(50, 50), make_sparse_rows(300, 1000), prior
        )
        assert bias < 0 and (weight + bias > 0) == is_positive
