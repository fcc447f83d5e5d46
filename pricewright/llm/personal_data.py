"""Find personal data by bootstrapping from seeds (after Agichtein and Gravano, DL 2000).

Seeds are the valid e-mail addresses, IP addresses, card and phone numbers of the corpus, and any
values that the caller adds. The words around every identifier-like string are its patterns, which
gives a graph of patterns and distinct instances. Each pass scores the patterns by their known
instances, and lets the confident ones pass their kind on to unknown instances.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import slices
from pricewright.llm.identifiers import (
    BASE_KINDS,
    LOOK_ALIKE,
    context_patterns,
    find_identifiers,
)
from pricewright.operators.joins import lookup_join
from pricewright.sources.outputs import materialize

_MENTIONS = "array<struct<kind string, start int, end int, value string, patterns array<string>>>"
_MENTION = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Bootstrap:
    """How far patterns are trusted.

    A pattern's confidence in a kind is the summed confidence of its instances of that kind, over
    its number of instances plus `doubt`. An unknown instance counts as `unknown_weight` there. With
    the defaults it takes about eight distinct seeds and few others, so chance contexts fall short.
    """

    passes: int = 3
    min_confidence: float = 0.7
    doubt: float = 3.0
    unknown_weight: float = 0.2


class Findings(NamedTuple):
    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame, seeds: DataFrame | None = None, bootstrap: Bootstrap = Bootstrap()
) -> Findings:
    """Find personal data in each whole `text`. `seeds` (`kind`, `value`) may add kinds and values.

    `documents` has one row per input row: `doc_id` and `spans`, each with `kind`, `start`, `end`
    (code points, end exclusive), `is_base` and `confidence`, ordered by kind and start. Base spans
    have a fixed format and stay whatever is learned. A discovered value is marked wherever it
    occurs. `patterns` lists the trusted `pattern`s with their `kind` and `confidence`.

    Null and empty texts have no spans; long ones are read whole. Repeated rows and null ids get
    their spans like any other row, and repeats add no evidence. Of equally confident kinds the last
    by name wins. Other columns are ignored; no rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scanned = texts.mapInArrow(_scan, f"doc_id long, mentions {_MENTIONS}")
    # Row numbers are stable because they are stored before anything uses them.
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))
    mentions = scanned.select("row", F.inline("mentions"))
    edges = materialize(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )

    given = mentions.select("kind", "value")
    if seeds is not None:
        given = given.unionByName(seeds.select("kind", "value"))
    given = materialize(
        _strongest(given.dropna().withColumn("confidence", F.lit(1.0)), "value")
    )

    known, known_count = given, given.count()
    for _ in range(max(bootstrap.passes, 1)):
        patterns = materialize(_trusted_patterns(edges, known, bootstrap))
        proposed = edges.join(patterns, "pattern").drop("pattern")
        known = materialize(_strongest(known.unionByName(proposed), "value"))
        if known_count == (known_count := known.count()):
            break
    return Findings(_spans(scanned, mentions, known), patterns)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        mentions = [
            [
                (*span, text[span.start : span.end], context_patterns(text, span))
                for span in find_identifiers(text)
            ]
            for text in batch["text"].fill_null("").to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "mentions": pa.array(mentions, pa.list_(_MENTION)),
            }
        )


def _strongest(claims: DataFrame, key: str) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return claims.groupBy(key).agg(best).select(key, "best.kind", "best.confidence")


def _trusted_patterns(
    edges: DataFrame, known: DataFrame, bootstrap: Bootstrap
) -> DataFrame:
    weight = F.when(F.isnull("kind"), bootstrap.unknown_weight).otherwise(1.0)
    support = F.when(F.col("kind") != LOOK_ALIKE, F.struct("support", "kind"))
    confidence = F.col("best.support") / (F.col("weight") + bootstrap.doubt)
    return (
        edges.join(known, "value", "left")
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("support"), F.sum(weight).alias("weight"))
        .groupBy("pattern")
        .agg(F.max(support).alias("best"), F.sum("weight").alias("weight"))
        # Rounding keeps the order of summation from deciding at the threshold.
        .select("pattern", "best.kind", F.round(confidence, 9).alias("confidence"))
        .where(F.col("confidence") >= bootstrap.min_confidence)
    )


def _spans(scanned: DataFrame, mentions: DataFrame, known: DataFrame) -> DataFrame:
    def span(of: Column, is_base: bool, confidence: Column) -> Column:
        rank = F.array_position(F.lit(list(BASE_KINDS)), of["kind"])
        return F.struct(
            F.when(rank > 0, rank).otherwise(len(BASE_KINDS) + 1).alias("rank"),
            *(of[name].alias(name) for name in ("kind", "start", "end")),
            F.lit(is_base).alias("is_base"),
            confidence.alias("confidence"),
        )

    found = span(F.struct("kind", "start", "end"), False, F.col("confidence"))
    discovered = (
        mentions.where(F.isnull("kind"))
        .drop("kind")
        .join(known.where(F.col("kind") != LOOK_ALIKE), "value")
        .groupBy("row")
        .agg(F.collect_list(found).alias("discovered"))
    )
    base = F.filter("mentions", lambda mention: mention["kind"].isin(*BASE_KINDS))
    base = F.transform(base, lambda mention: span(mention, True, F.lit(1.0)))
    spans = F.sort_array(F.concat(base, F.coalesce("discovered", F.array())))
    return scanned.join(discovered, "row", "left").select(
        "doc_id",
        F.transform(spans, lambda each: each.dropFields("rank")).alias("spans"),
    )
