"""Deduplicate sequences of lines across a corpus using built-in Spark functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import quoted
from pricewright.operators.joins import lookup_join

_LINE_PADDING = " \t\v\f\r"
_OUTPUT_COLUMNS = ("doc_id", "text", "n_lines", "n_lines_removed")


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate windows of consecutive lines, keeping the first occurrence in the corpus.

    Lines are split on "\\n" and trimmed for comparison. Windows overlap and skip blank lines.
    Occurrences are ordered by `doc_id`, then line number, so duplicates within a document are also
    removed. All lines from the first to the last of a duplicate window are dropped; repeated
    sequences shorter than a window are kept.

    Returns one row per input row: `doc_id`, the deduplicated `text`, `n_lines`, `n_lines_removed`,
    then any input columns that these four do not replace. A null text stays null and has zero
    lines; a text with all lines removed becomes empty. Long texts are not truncated. Rows with the
    same id and text count as one document and get identical results. Other ties on id are broken
    by a hash of the text, and null ids sort last. Empty input returns no rows.
    """
    if window_lines < 1:
        raise ValueError("a window has at least one line")
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    text = F.col("text").cast("string")
    keyed_docs = docs.select(
        F.isnull("doc_id").alias("unnamed"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.hash(text).alias("version"),
        text.alias("text"),
        F.struct("doc_id", *map(quoted, passthrough_cols)).alias("row"),
    )
    keys = ["unnamed", "id", "version"]
    duplicates = _find_duplicate_lines(
        _hash_line_windows(keyed_docs, keys, window_lines), keys
    )

    lines = F.col("lines")
    removed = F.coalesce("covered", F.array().cast("array<int>"))
    remaining = F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), removed)
    deduped_text = F.array_join(
        F.transform(remaining, lambda index: lines[index]), "\n"
    )
    return (
        keyed_docs.join(duplicates, keys, "left")
        .withColumn("lines", F.split("text", "\n"))
        .select(
            F.col("row")["doc_id"].alias("doc_id"),
            F.when(F.isnull("covered"), F.col("text"))
            .otherwise(deduped_text)
            .alias("text"),
            F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
            F.array_size(removed).cast("long").alias("n_lines_removed"),
            *(F.col("row")[name].alias(name) for name in passthrough_cols),
        )
    )


def _hash_line_windows(docs: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Return each window's `first` and `last` line numbers and its 96-bit hash in two columns."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            (line != "").alias("filled"),
            F.xxhash64(line).alias("wide"),
            F.hash(line).alias("narrow"),
        )

    def hash_window(first_line: Column, start: Column) -> Column:
        window = [F.col("lines")[start + offset] for offset in range(size)]
        return F.struct(
            F.xxhash64(*(line["wide"] for line in window)).alias("wide"),
            F.hash(*(line["narrow"] for line in window)).alias("narrow"),
            first_line["number"].alias("first"),
            window[-1]["number"].alias("last"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_LINE_PADDING))
    )
    non_blank = F.filter(F.transform(trimmed, hash_line), lambda line: line["filled"])
    first_lines = F.slice(
        "lines", 1, F.greatest(F.array_size("lines") - size + 1, F.lit(0))
    )
    return docs.select(*keys, non_blank.alias("lines")).select(
        *keys, F.inline(F.transform(first_lines, hash_window))
    )


def _find_duplicate_lines(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the line numbers covered by duplicate windows, for each document that has any.

    The earliest occurrence is found with min, which is partially aggregated before the shuffle
    regardless of how often a window occurs.
    """
    position = F.struct(*keys, "first")
    duplicate_hashes = (
        windows.groupBy("wide", "narrow")
        .agg(F.min(position).alias("earliest"), F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    line_ranges = F.collect_set(F.sequence("first", "last"))
    return (
        lookup_join(windows, duplicate_hashes, ["wide", "narrow"], "inner")
        .where(position != F.col("earliest"))
        .groupBy(keys)
        .agg(F.array_distinct(F.flatten(line_ranges)).alias("covered"))
    )
