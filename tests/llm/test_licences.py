import pytest

from pricewright.llm.licence_rules import RULES, SENTENCE_PATTERNS
from pricewright.llm.licences import scan_licences
from pricewright.llm.queries import read_table, stated_licences
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import documents, uses_python_workers, with_conflicting_columns

BSD_CLAUSES = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of Example nor its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".',
]


def bsd(*clause_indices: int) -> str:
    return "\n *\n * ".join(BSD_CLAUSES[index] for index in clause_indices)


LICENCE_STATEMENTS = {
    "Released under the MIT License.": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
}
CASES = LICENCE_STATEMENTS | {
    "no stop before\nDISTRIBUTED  under the\nMIT licence": ["MIT"],
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as"
    " published by the Free Software Foundation; either version 2 of the License, or (at your"
    " option) any later version.": ["GPL-2.0-or-later"],
    "// SPDX-License-Identifier: LGPL-2.1+": ["LGPL-2.1-or-later"],
    "License: AGPLv3": ["AGPL-3.0-only"],
    "Available under the GPL.": ["GPL"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Shared under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License": [
        "CC-BY-NC-SA-3.0"
    ],
    "Licensed under CC0. Code released under MIT. Licensed under CC0.": [
        "CC0-1.0",
        "MIT",
    ],
    bsd(0, 1, 2, 3, 4): ["BSD-3-Clause"],
    bsd(0, 1, 2, 4): ["BSD-2-Clause"],
    bsd(0, 2, 1, 4): [],
    f"{bsd(0, 1)} You must also wear a hat. {bsd(2, 4)}": [],
    "This is not licensed under the MIT License.": [],
    "They studied at MIT under an Apache elder.": [],
}


@pytest.fixture(scope="module")
def scanned(spark) -> dict:
    rows = scan_licences(documents(spark, enumerate(CASES))).sort("doc_id").collect()
    return dict(zip(CASES, rows, strict=True))


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_identifies_licences(scanned, text):
    assert scanned[text].licences == CASES[text]


def test_out_of_order_sentences_are_reported_as_unmatched(scanned):
    unmatched = scanned[bsd(0, 2, 1, 4)].unmatched_ids
    assert unmatched == ["bsd-permission", "bsd-binary", "bsd-source", "as-is"]


def test_rules_use_only_known_sentences():
    assert {
        step.rstrip("?") for _, steps in RULES for step in steps.split()
    } == SENTENCE_PATTERNS.keys()


def test_scans_generated_documents_without_python_workers(spark, sample_dir):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    result = stated_licences(spark, sample_dir)
    assert not uses_python_workers(result)
    expected = [
        (
            doc_id,
            sorted(
                licence
                for statement, (licence,) in LICENCE_STATEMENTS.items()
                if statement in text
            ),
        )
        for doc_id, text in rows
    ]
    assert any(licences for _, licences in expected)
    assert_same_rows(result.selectExpr("doc_id", "sort_array(licences)"), expected)


def test_handles_edge_case_rows(spark):
    long_text = (
        "Filler under a line. " * 3_000
        + "x" * 1_000_000
        + " Released under the ISC license"
    )
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "A licence of our own."),
        (3, long_text),
    ]
    result = scan_licences(
        with_conflicting_columns(documents(spark, rows), "licences", "sequence")
    )
    expected = [(1, [], [], []), (2, [], [], []), (2, [], [], [])]
    expected += [(None, [], ["unknown"], ["unknown"]), (3, ["ISC"], ["isc-notice"], [])]
    assert_same_rows(result, expected)
    assert scan_licences(documents(spark, [])).count() == 0
