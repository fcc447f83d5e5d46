"""Five-stage pipeline from raw documents to token ids. Each stage reads the previous one's output.

A stage takes a SparkSession, the current documents and the input table directory. All but the last
preserve the input columns, including any extra ones. Null and empty texts pass through and produce
no tokens, long texts are not truncated, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import quoted
from pricewright.llm import bpe
from pricewright.llm.decontamination import find_contamination
from pricewright.llm.joins import broadcast_if_small
from pricewright.llm.line_dedup import remove_repeated_lines
from pricewright.llm.near_duplicates import near_duplicate_components
from pricewright.llm.queries import (
    TOXICITY_THRESHOLD,
    fit_toxicity,
    load_vocabulary,
    read_table,
)
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.outputs import is_saved, load_table, materialize, save_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on `labels`. Rows are scored independently."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and drop documents that become blank as a result.

    `n_chars` is recomputed for modified texts. Each window is kept in the document with the lowest
    id, and duplicate rows get identical results.
    """
    original_row = F.struct(*map(quoted, docs.columns)).alias("given")
    has_removed_lines = F.col("n_lines_removed") > 0
    columns = {name: F.col("given")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(has_removed_lines, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return (
        remove_repeated_lines(docs.select("doc_id", "text", original_row))
        .where(~has_removed_lines | F.col("text").rlike(r"\S"))
        .select(*(column.alias(name) for name, column in columns.items()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows with the same id are treated as one document. Rows with a null id are kept.
    """
    return _exclude_documents(
        docs, near_duplicate_components(docs).where(~F.col("kept"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a `benchmark` item, or an entire shorter item.

    Rows with the same id are dropped together, and null ids are treated as equal.
    """
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, contamination.where(F.array_size("hit_words") > 0))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, packed `token_ids` and `decoded_text`."""
    return bpe.encode(docs, load_vocabulary(), with_decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each stage's output as Parquet.

    Rerunning with the same `output_dir` resumes after the last completed stage.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_root}/{name}"
        if not is_saved(spark, path):
            save_table(stage(spark, docs, sf_dir), path)
        docs = load_table(spark, path)
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = broadcast_if_small(materialize(excluded_docs.select("doc_id")))
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )
