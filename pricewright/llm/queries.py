"""Queries that run the operators on a folder of corpus tables and return easily compared results.

Each query takes a session and the folder, and summarises large outputs as counts and SHA-256 digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import bpe, warc
from pricewright.llm.decontamination import find_contamination
from pricewright.llm.identifiers import BASE_KINDS
from pricewright.llm.licences import scan_licences
from pricewright.llm.line_dedup import remove_repeated_lines
from pricewright.llm.main_text import extract_main_text
from pricewright.llm.minhash import MinHash
from pricewright.llm.near_duplicates import near_duplicate_components
from pricewright.llm.neighbours import nearest_neighbours
from pricewright.llm.personal_data import find_personal_data
from pricewright.llm.toxicity import ToxicityModel
from pricewright.operators.joins import lookup_join
from pricewright.sources.files import create_scratch_folder
from pricewright.sources.outputs import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the end-of-word BPE vocabulary from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder of {TOKENIZER_FILE}, or name it in TOKENIZER_DIR"
        )
    return bpe.Vocabulary.load(os.path.join(folder, TOKENIZER_FILE))


def is_held_out() -> Column:
    """Flag the 20% of documents that are held out from training, based on a hash of `doc_id`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model on the training split.

    Documents labelled toxic are the positives. Non-toxic labels are only used to estimate the prior.
    """
    train_labels = labels.where(~is_held_out())
    toxic = F.col("toxic").cast("int")
    prior = train_labels.agg(F.avg(toxic)).first()[0] or 0.0
    return ToxicityModel.fit(
        docs.where(~is_held_out()), train_labels.where(toxic == 1), prior
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at 80% similarity of four-word shingles."""
    docs = read_table(spark, folder, "documents")
    return near_duplicate_components(docs, MinHash(shingle_words=4))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and summarise the records read back by offset.

    A revisit record takes its payload size and digest from the response it refers to.
    """
    seekable_dir = create_scratch_folder(spark)
    archives = warc.write_archives(
        read_table(spark, folder, "pages"), create_scratch_folder(spark)
    )
    failure = (
        warc.normalise_archives(archives, seekable_dir).dropna(subset="error").first()
    )
    if failure:
        raise OSError(f"{failure.source} cannot be read back: {failure.error}")

    payload_summary = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    records = materialize(
        warc.read_records(warc.read_index(spark, seekable_dir)).select(
            F.coalesce("refers_to", "record_id").alias("response_id"),
            "page_id",
            "record_type",
            payload_summary.alias("payload"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit).select(
        "response_id", F.col("page_id").alias("response_page"), "payload"
    )
    return lookup_join(
        records.drop("payload"), responses.distinct(), ["response_id"]
    ).select(
        "page_id",
        "payload.*",
        "record_type",
        F.when(is_revisit, F.col("response_page")).alias("refers_to"),
    )


def stated_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document, with the supporting sentences."""
    return scan_licences(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts per fixed-format kind."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.array_size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span.is_base)
    return find_personal_data(read_table(spark, folder, "documents")).documents.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a ten-word benchmark item window."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.array_size("hit_words").cast("long").alias("n_hit"),
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.array_size("hit_words") > 0).alias("contaminated"),
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode(docs, load_vocabulary(tokenizer_dir), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    articles = extract_main_text(read_table(spark, folder, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
