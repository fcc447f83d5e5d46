"""All documents and insults in these tests are synthetic."""

from unittest.mock import Mock

import pytest

import corpus_pipeline
from pricewright.sources.literals import create_small_dataframe
from pricewright.sources.outputs import load_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import apply_random_edits, random_words, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "\n".join(" ".join(random_words(seed, 20)) for seed in (901, 902, 903))
QUESTION = " ".join(random_words(904, 15))
TOXIC_IDS = set(range(0, 200, 8))

TEXTS = {
    n: " ".join(random_words(n, 60) + ["blorthead"] * 3 * (n in TOXIC_IDS))
    for n in range(200)
} | {
    200: f"first\n{PASSAGE}",
    201: f"{' '.join(random_words(201, 30))}\n{PASSAGE}",
    202: PASSAGE,
    203: " ".join(apply_random_edits(random_words(1, 60), 0, 1)),
    204: " ".join(random_words(2, 60)),
    205: f"{' '.join(random_words(205, 200_000))} {QUESTION}",
    206: None,
    207: "",
}
DROPPED_IDS_BY_STAGE = {
    "toxicity": TOXIC_IDS,
    "line_dedup": {202},
    "near_dedup": {203, 204},
    "decontamination": {205},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("corpus")
    rows = [*TEXTS.items(), (5, TEXTS[5]), (None, "without an id")]
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows]
    docs = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    labels = [(n, None if n == 1 else int(n in TOXIC_IDS)) for n in range(150)]
    tables = {
        "documents": with_conflicting_columns(
            docs, "score", "kept", "given", "n_lines_removed", "a.b"
        ),
        "labels": create_small_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_dataframe(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_stages_drop_expected_rows_and_rerun_skips_completed_stages(
    spark, folder, tmp_path, monkeypatch
):
    tokens = corpus_pipeline.run(spark, folder, str(tmp_path))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = [row.doc_id for row in docs.collect()]
    for stage, dropped_ids in DROPPED_IDS_BY_STAGE.items():
        stage_output, ids = load_table(spark, f"{tmp_path}/{stage}"), [
            n for n in ids if n not in dropped_ids
        ]
        assert stage_output.dtypes == docs.dtypes
        assert_same_rows(stage_output.select("doc_id"), [[n] for n in ids])
    deduped = stage_output.where("doc_id = 201").first()
    assert (deduped.text, deduped.n_chars, deduped.given) == (
        " ".join(random_words(201, 30)),
        len(deduped.text),
        "clash",
    )
    expected = [(n, n not in (206, 207)) for n in ids]
    assert_same_rows(tokens.selectExpr("doc_id", "n_tokens > 0"), expected)

    failing_stages = [
        (name, Mock(side_effect=AssertionError)) for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run(spark, folder, str(tmp_path)).count() == len(ids)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_handles_empty_input(spark, folder, name, stage):
    assert (
        stage(
            spark, create_small_dataframe(spark, [], DOCUMENTS_SCHEMA), folder
        ).count()
        == 0
    )
