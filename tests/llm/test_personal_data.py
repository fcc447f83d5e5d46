"""All addresses, numbers and identifiers in these tests are synthetic."""

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm.identifiers import BASE_KINDS, find_identifiers
from pricewright.llm.personal_data import BootstrapConfig, find_personal_data
from pricewright.llm.queries import personal_data_spans, read_table
from pricewright.sources.literals import create_small_dataframe
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import documents, with_conflicting_columns


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_digits = "".join(
        str(d * (1 + i % 2)) for i, d in enumerate(extract_digits(text)[::-1])
    )
    return (
        16 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "1",
    "25",
    "007",
    "256",
    "1.2.3",
    "4111 1111-1111 1111",
    "+1",
    "a",
    "@b.c",
    "é",
    "😀",
    "٣",
]


def find_pii_with_regex(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def discovered(findings, texts: list[str]) -> set[tuple]:
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in findings.documents.collect()
        for span in row.spans
        if not span.is_base
    }


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, *" .-+@()_\n"]), max_size=25).map(
        "".join
    )
)
def test_base_spans_match_reference_regexes(text):
    base_spans = [span for span in find_identifiers(text) if span.kind in BASE_KINDS]
    assert sorted(base_spans) == sorted(find_pii_with_regex(text))


def test_generated_documents_yield_only_base_spans(spark, sample_dir):
    expected = []
    for doc_id, text, *_ in collect_rows(read_table(spark, sample_dir, "documents")):
        spans = find_pii_with_regex(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
        expected.append(
            (doc_id, *counts, sha256(serialised.encode()).hexdigest(), serialised)
        )
    assert_same_rows(personal_data_spans(spark, sample_dir), expected)


def test_successive_bootstrap_passes_discover_new_formats(spark):
    local_numbers = [f"(020) 555-01{n:02}" for n in range(20)]
    texts = [f"Please ring me on +44 20 5550 {n:04}" for n in range(100)]
    texts += [f"Please ring me on {number}." for number in local_numbers]
    texts += [f"Desk line {number}" for number in [*local_numbers, "555 0199"]]
    texts += [
        "Order number 12345678",
        "Please ring me on Monday",
        "ring me on 4111111111111112",
    ]
    docs = documents(spark, enumerate(texts))
    first_pass = {("phone", number) for number in local_numbers}
    assert (
        discovered(find_personal_data(docs, bootstrap=BootstrapConfig(passes=1)), texts)
        == first_pass
    )
    findings = find_personal_data(docs)
    assert discovered(findings, texts) == first_pass | {("phone", "555 0199")}
    assert {"me on _", "desk line _"} <= {
        row.pattern for row in findings.patterns.collect()
    }


def test_custom_seeds_add_a_pii_kind_and_duplicates_add_no_pattern_support(spark):
    badges = [f"EMP-{n:05}" for n in range(12)]
    texts = [f"staff badge {badge} was used" for badge in badges]
    texts += ["write to a@example.com"] * 50 + ["write to box-123456"]
    seed_rows = [("badge", badge) for badge in badges[:10]]
    seeds = create_small_dataframe(spark, seed_rows, "kind string, value string")
    findings = find_personal_data(documents(spark, enumerate(texts)), seeds)
    assert discovered(findings, texts) == {("badge", badge) for badge in badges}


def test_handles_edge_case_rows(spark):
    long_text = "a" * 500_000 + " " + "7" * 500_000 + ".1.1.1 😀 a@b.c"
    rows = [
        (1, None),
        (2, ""),
        (3, "1.1.1.1"),
        (3, "1.1.1.1"),
        (None, "1.1.1.1"),
        (4, long_text),
    ]
    result = find_personal_data(
        with_conflicting_columns(documents(spark, rows), "spans", "row")
    ).documents
    spans = [(row.doc_id, [span[:3] for span in row.spans]) for row in result.collect()]
    expected = [(1, []), (2, []), (4, [("email", len(long_text) - 5, len(long_text))])]
    assert_same_rows(
        spans, expected + [(doc_id, [("ip", 0, 7)]) for doc_id in (3, 3, None)]
    )
    assert find_personal_data(documents(spark, [])).documents.count() == 0
