"""Detect licences in documents using sentence-matching rules and built-in Spark functions only.

Each text is split into sentences, which are normalised and mapped to the ids of the licence
patterns they match. Ordered rules are then applied to the id sequence (based on German, Manabe and
Inoue, ASE 2010). The scan is a single projection and requires no shuffle.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import bind_once
from pricewright.llm.licence_rules import LICENCE_KEYWORDS, RULES, SENTENCE_PATTERNS

# Fallback ids for unrecognised licensing sentences and unrelated sentences, respectively.
UNKNOWN, _OTHER = "unknown", "other"

# Split on terminal punctuation (except in "v." and "ver.") and on blank lines. A single line
# break is treated as line wrapping.
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\bver\.)\s|\n[ \t\r]*+\n"
# Regex replacements applied in order to each lowercased sentence.
_NORMALISATION = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?:spdx-license-identifier|\blicense):", " licensed under "),
    (r"(?<=[0-9])\+", " or later "),
    (r"v(?=[0-9])|(?<=[a-z])(?=[0-9])|[^a-z0-9]+", " "),
    (r"\b(?:the|version|ver|v)\b", ""),
    (" +", " "),
)


def scan_licences(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = RULES,
    keywords: Sequence[str] = LICENCE_KEYWORDS,
) -> DataFrame:
    """Scan the full `text` of each document for licence statements.

    Returns one row per input row: `doc_id`, `licences` (distinct SPDX identifiers in order of
    appearance), `sentence_ids` (the licence sentences found, in order) and `unmatched_ids` (those
    not consumed by any rule, for manual review). A sentence that mentions licensing but matches no
    pattern gets the id "unknown". If two rules match, the earlier rule takes precedence.

    Null and empty texts produce empty arrays. Rows are scanned independently regardless of length,
    including duplicates and null ids. Other columns are ignored. Empty input returns no rows.
    """
    text = F.col("text")
    sentence_labels = F.transform(
        F.split(text, _SENTENCE_END),
        lambda sentence: _classify_sentence(sentence, patterns, keywords),
    )
    sequence = F.when(
        _contains_keyword(text, keywords), F.array_join(sentence_labels, "")
    ).otherwise("")
    replacements = F.lit(
        [[_rule_pattern(spec), f"[{licence}]"] for licence, spec in rules]
    )
    matched = F.aggregate(
        replacements,
        F.col("sequence"),
        lambda acc, rule: F.regexp_replace(acc, rule[0], rule[1]),
    )
    id_pattern = F.lit(f"<(?!{_OTHER}>)([^>]+)>")
    licences = F.regexp_extract_all("matched", F.lit(r"\[([^\]]+)\]"))
    return (
        docs.select("doc_id", F.lower(text.cast("string")).alias("text"))
        .select("doc_id", sequence.alias("sequence"))
        .withColumn("sentence_ids", F.regexp_extract_all("sequence", id_pattern))
        .withColumn(
            "matched", F.when(F.array_size("sentence_ids") > 0, matched).otherwise("")
        )
        .select(
            "doc_id",
            F.array_distinct(licences).alias("licences"),
            "sentence_ids",
            F.regexp_extract_all("matched", id_pattern).alias("unmatched_ids"),
        )
    )


def _contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in keywords))


def _classify_sentence(
    sentence: Column, patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """Return a sentence's ids as `<id1><id2>`, ignoring list numbers and separator lines."""

    def match_patterns(normalised: Column) -> Column:
        positions = [
            F.struct(
                F.regexp_instr(normalised, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
                F.lit(f"<{name}>").alias("id"),
            )
            for name, pattern in patterns.items()
        ]
        matches = F.sort_array(F.filter(F.array(positions), lambda x: x["place"] > 0))
        fallback_id = F.when(normalised.contains("licens"), f"<{UNKNOWN}>").otherwise(
            f"<{_OTHER}>"
        )
        return F.regexp_replace(F.array_join(matches["id"], ""), "^$", fallback_id)

    normalised = reduce(
        lambda text, step: F.regexp_replace(text, *step), _NORMALISATION, sentence
    )
    return (
        F.when(
            _contains_keyword(sentence, keywords), bind_once(normalised, match_patterns)
        )
        .when(sentence.rlike(r"\p{L}{2}"), f"<{_OTHER}>")
        .otherwise("")
    )


def _rule_pattern(spec: str) -> str:
    return "".join(
        f"(?:<{re.escape(token.rstrip('?'))}>){'?' if token.endswith('?') else ''}"
        for token in spec.split()
    )
